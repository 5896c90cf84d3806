"""Pack documents into training sequences of a fixed length by sum-of-squares bin packing.

Each task packs the documents of its own partition as they come. A document goes to the
partly filled window whose fill level leaves the squared counts of windows per level lowest.
That keeps windows of every fill at hand, so that most later documents find an exact fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lotpanel.llm.tokens import encoder
from lotpanel.llm.workers import map_batches

PIECE_SCHEMA = "sequence_id long, offset long, doc_id long, start long, doc_tokens long, ids binary"
Piece = tuple  # (doc_id, start in the document, tokens of the document, ids)


class Packer:
    """Windows of ``length`` tokens, kept by fill level until they are full."""

    def __init__(self, length: int, max_open: int = 4096):
        self.length, self.max_open = length, max_open
        self.count = np.zeros(length + 1, np.int64)  # open windows by fill
        self.windows: dict[int, list[list[Piece]]] = {}
        self.full: list[list[Piece]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Cut off full windows, then place the rest of the document."""
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            self.full.append([(doc_id, start, len(ids), ids[start:start + self.length])])
        if whole < len(ids):
            self._place([(doc_id, whole, len(ids), ids[whole:])], len(ids) - whole)
            if self.count.sum() > self.max_open:
                self._merge()

    def _place(self, pieces: list[Piece], size: int) -> None:
        # Change of the sum of squares when a window moves from level h to h + size.
        change = self.count[size:] - self.count[:self.length - size + 1]
        # Neither an empty nor a full window is counted, so only one of the two levels changes then:
        # by 2 * count + 1 for the new level, by 1 - 2 * count for the old one.
        change = 2 * change + 2
        change[0] = 2 * self.count[size] + 1 if size < self.length else 0
        if size < self.length:
            change[-1] = 1 - 2 * self.count[self.length - size]
        usable = self.count[:self.length - size + 1] > 0
        usable[0] = True  # a new window
        level = self.length - size - int(np.argmin(np.where(usable, change, np.iinfo(np.int64).max)[::-1]))
        if level:
            self.count[level] -= 1
            pieces = self.windows[level].pop() + pieces
        self._keep(pieces, level + size)

    def _keep(self, pieces: list[Piece], fill: int) -> None:
        if fill == self.length:
            self.full.append(pieces)
        else:
            self.count[fill] += 1
            self.windows.setdefault(fill, []).append(pieces)

    def _merge(self) -> None:
        """Join all open windows end to end, cutting documents where a window gets full."""
        pieces = [piece for fill in sorted(self.windows, reverse=True) for w in self.windows[fill] for piece in w]
        self.count[:], self.windows = 0, {}
        window, fill = [], 0
        for doc_id, start, total, ids in pieces:
            while len(ids):
                part, ids = ids[:self.length - fill], ids[self.length - fill:]
                window.append((doc_id, start, total, part))
                start, fill = start + len(part), fill + len(part)
                if fill == self.length:
                    self.full.append(window)
                    window, fill = [], 0
        if fill:
            self._keep(window, fill)

    def close(self) -> None:
        """End with sequences that need no padding: full ones, then one for each power of two."""
        self._merge()
        rest = [piece for windows in self.windows.values() for w in windows for piece in w]
        left = sum(len(piece[3]) for piece in rest)
        self.count[:], self.windows = 0, {}
        while left:
            room = 1 << left.bit_length() - 1
            left -= room
            window = []
            while room:
                doc_id, start, total, ids = rest.pop(0)
                window.append((doc_id, start, total, ids[:room]))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, total, ids[room:]))
                room -= min(room, len(ids))
            self.full.append(window)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read; the id ``end``
    closes each document. Returns one row per piece: sequence_id, offset in the sequence,
    doc_id, start in the document, doc_tokens (of the whole document, with the end id) and ids
    (little-endian unsigned 32-bit). Every id lies in exactly one piece.

    Sequences are full, except for a last few in each partition whose lengths are powers of
    two, so none needs padding. A document longer than a sequence is cut; others are cut only
    to close the windows left open. Null and empty texts are the end id alone. Rows that repeat
    an id are packed one by one; a null id stays null. An empty table gives an empty result.

    A task holds at most 4096 open windows beside one batch of texts. Its sequence ids follow
    from its partition number, so a task that runs again gives the same rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, packer = encoder(tokenizer), Packer(length)
        sequence = TaskContext.get().partitionId() << 40

        def rows() -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for window in packer.full:
                offset = 0
                for doc_id, start, total, ids in window:
                    out.append((sequence, offset, doc_id, start, total, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
            packer.full = []
            kinds = [pa.int64()] * 5 + [pa.binary()]
            columns = list(zip(*out)) or [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["sequence_id", "offset", "doc_id", "start", "doc_tokens", "ids"])

        for batch in batches:
            for documents in code.documents(batch, end):
                for doc_id, ids in documents:
                    packer.add(doc_id, ids)
                yield rows()
        packer.close()
        yield rows()

    return map_batches(docs.select(docs.doc_id.cast("long"), "text"), run, PIECE_SCHEMA)

"""Token ids of whole texts, encoded inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Unicode white space, which the tokenizer's split pattern treats alike.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200b)))
_GROUP_BYTES = 8_000_000
_MARK = "\x01"  # stands between the pieces of a text
_BEFORE_SPACE = f"([^{SPACES}])([{SPACES}])"
_BEFORE_SIGN = r"(\pL)([!-/:-@\[-`{-~])"


_MARKED = rf"\1{_MARK}\2"


def _before_spaces(texts: pa.Array) -> pa.Array:
    """Mark the borders before white space; texts without two spaces in a row take a faster way."""
    wide = pc.match_substring_regex(texts, f"[{SPACES}][{SPACES}]")
    exact = pc.replace_substring_regex(pc.if_else(wide, texts, ""), _BEFORE_SPACE, _MARKED)
    for space in " \n":
        texts = pc.replace_substring(texts, space, _MARK + space)
    return pc.if_else(wide, exact, texts)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, every distinct word of a batch once.

    Such a tokenizer splits a text before any white space that follows another character and
    before any ASCII sign that follows a letter, and encodes the pieces one by one. So the ids of a text are those of its pieces in turn. A text
    with the string of a special token is encoded as a whole, as the library treats it apart.

    The ids of pieces are remembered between batches. Beyond ``memo`` of them, only those that
    came in several batches are kept. Tasks get their encoder from ``encoder``, so that
    later tasks of a Python worker know the pieces of earlier ones.
    """

    def __init__(self, path: str, memo: int = 400_000):
        self.tokenizer = _tokenizer(path)
        self.special = [_MARK, *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]
        self.memo = memo
        self.known: dict[str, int] = {}
        self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")
        self.uses = np.empty(0, np.int32)  # batches with the piece

    def _forget(self) -> None:
        """Keep only the pieces that came more than once since the last time."""
        at = np.flatnonzero(self.uses > 1)
        pieces = list(self.known)  # in the order of their places
        self.sizes, self.ids, self.uses = self.sizes[at], self._ids_at(at), np.zeros(len(at), np.int32)
        self.known = {pieces[i]: place for place, i in enumerate(at.tolist())}

    def _ids_at(self, at: np.ndarray) -> np.ndarray:
        """Ids of the pieces kept at these places, one after the other."""
        sizes = self.sizes[at]
        firsts = (np.cumsum(self.sizes) - self.sizes)[at]
        until = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(firsts - until + sizes, sizes)]

    def encode(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """Ids of each text (null: empty) followed by ``end``, as unsigned 32-bit integers."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        apart = np.zeros(len(texts), bool)
        for special in self.special:
            apart |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(apart), "", texts) if apart.any() else texts
        split = pc.split_pattern(pc.replace_substring_regex(_before_spaces(plain), _BEFORE_SIGN, _MARKED), _MARK)
        pieces = split.flatten().dictionary_encode()
        at = self._learn(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]

        ids = self._ids_at(at)
        until = np.concatenate([[0], np.cumsum(self.sizes[at])])
        ends = until[split.offsets.to_numpy() - split.offsets[0].as_py()]
        tail = np.array([end], "<u4")
        return [np.concatenate([self._whole(texts[i].as_py()) if apart[i] else ids[a:b], tail])
                for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist()))]

    def documents(self, batch: pa.RecordBatch, end: int) -> Iterator[list[tuple[int | None, np.ndarray]]]:
        """Documents of a batch (doc_id, text) with their ids, in groups of bounded size."""
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).cumsum() // _GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            part = batch.slice(first, last - first)
            yield list(zip(part.column(0).to_pylist(), self.encode(part.column(1), end)))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, found: list[str]) -> np.ndarray:
        """Where the ids of each piece are kept; pieces not known yet are encoded."""
        if len(self.known) > self.memo:
            self._forget()
        new = [piece for piece in found if piece not in self.known]
        for i in range(0, len(new), 20_000):
            some = new[i:i + 20_000]
            coded = [c.ids for c in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.known.update(zip(some, range(len(self.known), len(self.known) + len(some))))
            self.sizes = np.concatenate([self.sizes, np.array([len(ids) for ids in coded], np.int64)])
            self.ids = np.concatenate([self.ids, np.array([x for ids in coded for x in ids], "<u4")])
        self.uses = np.concatenate([self.uses, np.zeros(len(self.known) - len(self.uses), np.int32)])
        at = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        self.uses[at] += 1
        return at


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file; it stays with the Python worker."""
    return TextEncoder(path)


def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_file(path)

"""Remove passages that repeat from earlier documents, exact to the byte.

No suffix array is built: it would need a row for every byte, many times the size of the text.
Equal strings are brought together by hashes instead, so the result is exact unless two hashes
collide. The smallest of the hashes inside a string of ``length`` bytes is its anchor, and the
string is filed under the anchor and the bytes beside it, on the side where it reaches further.
So equal strings share a key wherever they stand.

Spark's external sort brings neighbouring strings of a key together as one run, earliest document
first; they may outgrow memory. Most runs equal an earlier one as a whole, which their hashes
tell. Only where runs of a key differ are their bytes fetched and compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpanel.llm.staging import stage
from lotpanel.llm.words import mix
from lotpanel.llm.workers import map_batches

ANCHOR = 8
_SIZE_BITS = 16  # a place is the first byte of a stretch, then its size in so many bits
_GROUP_BYTES = 2_000_000


def _eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one integer."""
    out = np.empty(max(len(data) - 7, 0), np.uint64)
    for k in range(min(8, len(out))):
        part = data[k:]
        out[k::8] = part[:len(part) // 8 * 8].view("<u8")
    return out


def _string_hashes(eights: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each of ``begins`` on."""
    out = mix(eights[begins])
    for at in [*range(8, length - 8, 8), length - 8]:
        out = mix(out ^ eights[begins + at])
    return out


class Runs:
    """Neighbouring strings of some texts that share a key: text, place in it, key, hash of the content."""

    def __init__(self, texts: list[bytes], length: int):
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.text = self.place = np.empty(0, np.int64)
        self.key = self.content = np.empty(0, np.uint64)
        if len(data) < length:
            return
        eights = _eights(data)
        hashes = mix(eights)
        least, at, width = hashes, np.arange(len(hashes), dtype=np.int32), 1
        while width < length - ANCHOR + 1:  # smallest hash and its place, over windows of doubling width
            step = min(width, length - ANCHOR + 1 - width)
            lower = least[step:] < least[:-step]
            least, at = np.where(lower, least[step:], least[:-step]), np.where(lower, at[step:], at[:-step])
            width += step
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        whole = owner[:len(at)] == owner[length - 1:]
        at, starts = at[whole], np.flatnonzero(whole)
        owner = owner[starts]
        beside = (length - ANCHOR) // 2
        left = at - starts >= beside
        new = np.flatnonzero(np.concatenate([[len(at) > 0], (at[1:] != at[:-1]) | (left[1:] != left[:-1])
                                             | (owner[1:] != owner[:-1])])[:len(at)])
        first, more = starts[new], np.diff(np.append(new, len(at))) - 1
        self.text = owner[new]
        self.place = first - (np.cumsum(sizes) - sizes)[self.text] << _SIZE_BITS | more + length
        self.key = _string_hashes(eights, at[new] - beside * left[new], ANCHOR + beside)
        self.content = mix(_string_hashes(eights, first, length) + more.astype(np.uint64)) ^ _string_hashes(
            eights, first + more, length)  # the first and the last string cover the run


def _runs_of(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, Runs]]:
    """Runs of a batch (doc_id, text), in groups of texts of bounded size, with the texts' ids."""
    texts, ids = batch.column(1).cast(pa.binary()).to_pylist(), batch.column(0).to_numpy()
    first = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= _GROUP_BYTES or i == len(texts):
            yield ids[first:i], Runs(texts[first:i], length)
            first, size = i, 0


def _compare_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs that an earlier document holds as a whole (key null), and those to compare byte by byte.

    Columns are doc_id, place and key. The latter are the first of each content under a key
    that has several.
    """
    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, runs in _runs_of(batch, length):
                yield pa.RecordBatch.from_arrays([
                    pa.array(runs.key.view(np.int64)), pa.array(runs.content.view(np.int64)),
                    pa.array(ids[runs.text]), pa.array(runs.place)], ["key", "content", "doc_id", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # First runs of each content under the key that goes on into the next batch; whether they are told already.
        open_rows, told = np.empty((4, 0), np.int64), False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([column.to_numpy() for column in batch.columns])
            if open_rows.shape[1] and open_rows[0, 0] != rows[0, 0]:
                open_rows, told = open_rows[:, :0], False
            new = np.arange(open_rows.shape[1] + rows.shape[1]) >= open_rows.shape[1]
            key, content, doc_id, place = rows = np.concatenate([open_rows, rows], 1)
            _, first, back = np.unique(content, return_index=True, return_inverse=True)
            repeated = doc_id[first][back] < doc_id
            group = np.cumsum(np.diff(key, prepend=key[0]) != 0)
            several = np.bincount(group[first])[group] > 1
            out = np.flatnonzero(new & repeated | several & ~repeated & (new | (not told)))
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[out]), pa.array(place[out]),
                                              pa.array(key[out], mask=repeated[out])], ["doc_id", "place", "key"])
            told = bool(several[-1])
            kept = (group == group[-1]) & ~repeated
            if told:
                kept &= np.isin(np.arange(len(key)), first)
            open_rows = rows[:, kept]

    runs = map_batches(docs, find_runs, "key long, content long, doc_id long, place long")
    return map_batches(runs.repartition("key").sortWithinPartitions("key", "doc_id"), compare,
                       "doc_id long, place long, key long")


def _compare_strings(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Stretches of ``runs`` made of strings that an earlier document holds: doc_id, place."""
    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                parts = some.column(2).flatten()
                owner = np.repeat(np.arange(some.num_rows), some.column(2).value_lengths().to_numpy())
                key, place = (parts.field(k) for k in range(2))
                texts, at = some.column(1).cast(pa.binary()).to_pylist(), place.to_numpy()
                begin, size = at >> _SIZE_BITS, at & (1 << _SIZE_BITS) - 1
                pieces = [texts[o][a:b] for o, a, b in zip(owner.tolist(), begin.tolist(), (begin + size).tolist())]
                yield pa.RecordBatch.from_arrays([key, some.column(0).take(pa.array(owner)), pa.array(begin),
                                                  pa.array(pieces, pa.binary())], ["key", "doc_id", "begin", "bytes"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Strings seen under the key that goes on into the next batch, and their first documents.
        seen, seen_in, open_key = np.empty(0, np.uint64), np.empty(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, ids, begins = (batch.column(i).to_numpy() for i in range(3))
            texts = batch.column(3).to_pylist()
            sizes = np.array([len(t) for t in texts])
            strings = sizes - length + 1
            row = np.repeat(np.arange(len(texts)), strings)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            hashes = _string_hashes(_eights(np.frombuffer(b"".join(texts), np.uint8)),
                                    np.repeat(np.cumsum(sizes) - sizes, strings) + inside, length)
            if keys[0] != open_key:
                seen, seen_in = seen[:0], seen_in[:0]
            owners = np.concatenate([seen_in, ids[row]])
            known, first, back = np.unique(np.concatenate([seen, hashes]), return_index=True, return_inverse=True)
            repeated = owners[first][back[len(seen):]] < ids[row]
            open_key = keys[-1]
            last = np.concatenate([np.full(len(seen), keys[0] == open_key), keys[row] == open_key])
            seen, seen_in = known[last[first]], owners[first][last[first]]
            hit = np.flatnonzero(repeated)
            edge = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)])) if len(hit) else hit
            low, high = hit[edge], hit[np.append(edge[1:], len(hit)) - 1] if len(hit) else hit
            begin = begins[row[low]] + inside[low]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[row[low]]), pa.array(begin << _SIZE_BITS | high - low + length)], ["doc_id", "place"])

    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("runs"))
    pieces = map_batches(docs.join(wanted, "doc_id").select("doc_id", "text", "runs"), cut_out,
                         "key long, doc_id long, begin long, bytes binary")
    return map_batches(pieces.repartition("key").sortWithinPartitions("key", "doc_id"), find, "doc_id long, place long")


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that an earlier document holds too.

    Texts are UTF-8 bytes; earlier means a smaller doc_id. Strings are judged on the input, not
    on what is left. Returns one row per input row: doc_id, kept (the remaining bytes), n_bytes,
    n_removed and n_spans, the number of separate stretches removed.

    Null and empty texts come back empty. A null doc_id is smaller than any other; the smallest
    long stands for it and comes back as null. Rows that repeat an id are one document and must
    repeat its text. An empty table gives an empty result. Other columns are not read. ``length`` is from 24 to 30,000.
    """
    lowest = F.lit(-2 ** 63).cast("long")
    docs = docs.select(F.coalesce(docs.doc_id.cast("long"), lowest).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    runs = stage(_compare_runs(docs.where(F.octet_length("text") >= length), length), "repeated-runs")
    # Both joins shuffle the same columns of ``docs``, so that Spark does it once.
    places = runs.where("key is null").select("doc_id", "place").unionAll(
        _compare_strings(docs, runs.where("key is not null"), length))
    places = places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                kept, at, removed, stretches = [], 0, 0, 0
                last = None
                for place in sorted(places or []):
                    begin = place >> _SIZE_BITS
                    end = min(begin + (place & (1 << _SIZE_BITS) - 1), len(text))
                    if last is None or begin > last:
                        kept.append(text[at:begin])
                        stretches += 1
                        at = begin
                    removed += max(end - at, 0)
                    at = last = max(at, end)
                kept.append(text[at:])
                rows.append((b"".join(kept), len(text), removed, stretches))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(c, k) for c, k in zip(zip(*rows), [pa.binary()] + [pa.int64()] * 3)]],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.join(places, "doc_id", "left").select("doc_id", "text", "places")
    return map_batches(joined, cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumn(
        "doc_id", F.nullif("doc_id", lowest))

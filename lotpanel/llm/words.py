"""Words of many texts at once, as 64-bit hashes computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_GROUP_BYTES = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(2024).integers(1, 2 ** 63, 256, np.uint64) | np.uint64(1)

#: Which bytes belong to words: everything but ASCII white space; or letters, digits and non-ASCII only.
NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
WORD_LIKE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Word hashes of consecutive documents; those of document i are hashes[offsets[i]:offsets[i + 1]]."""

    doc_ids: list[int | None]
    hashes: np.ndarray
    offsets: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * _ODD


def hash_spans(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words data[starts[i]:ends[i]]; ``inside`` marks the bytes of all words."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    power = np.cumprod(np.full(sizes.max(), _ODD))
    return mix(np.add.reduceat(_BYTE[data[inside]] * power[place], firsts))


def hash_words(texts: list[bytes], in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the offset of each text's first word."""
    data = np.frombuffer(b" ".join(texts).lower() + b" ", np.uint8)
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    offsets = np.searchsorted(starts, begins)
    return hash_spans(data, inside, starts, ends), offsets


def words_of(batch: pa.RecordBatch, in_word: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """Words of a batch (doc_id, text), in groups of documents of bounded size; null reads as empty."""
    texts = [t if t is not None else b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
    doc_ids, first, size = batch.column(0).to_pylist(), 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text) + 1
        if size >= _GROUP_BYTES or i == len(texts):
            yield Words(doc_ids[first:i], *hash_words(texts[first:i], in_word))
            first, size = i, 0

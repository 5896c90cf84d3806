"""Sets of 64-bit keys of any number as a table of bits of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpanel.llm.words import mix
from lotpanel.llm.workers import map_batches

_CHUNK_BITS = 6  # the table is built in 64 chunks


def _slots(keys: np.ndarray, bits: int, probe: int) -> np.ndarray:
    """Places of one of the three bits that stand for a key, all in the chunk that its first bits name."""
    inner = np.uint64((1 << bits - _CHUNK_BITS) - 1)
    chunk = keys >> np.uint64(64 - _CHUNK_BITS) << np.uint64(bits - _CHUNK_BITS)
    return chunk | (mix(keys) >> np.uint64(32 * (probe - 1)) if probe else keys) & inner


class BitTable:
    """Says of a key whether it may be in the set: never no for one that is.

    The table has 16 bits for each of the ``keys`` (column key), but 2**``most_bits`` bits at
    most, so it can go to every task whatever their number. When it fills up, more keys that
    are not in the set pass as well.
    """

    def __init__(self, keys: DataFrame, most_bits: int = 29):
        self.bits = bits = min(max((16 * keys.count()).bit_length(), 16), most_bits)
        chunk_bytes = 1 << bits - _CHUNK_BITS - 3

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks: dict[int, np.ndarray] = {}
            for batch in batches:
                keys = batch.column(0).to_numpy().astype(np.uint64)
                for probe in range(3):
                    slots = np.sort(_slots(keys, bits, probe))
                    places = slots >> np.uint64(3)
                    for chunk in np.unique(places // np.uint64(chunk_bytes)).tolist():
                        here = slice(*np.searchsorted(places, np.array([chunk, chunk + 1], np.uint64) * np.uint64(chunk_bytes)))
                        np.bitwise_or.at(chunks.setdefault(chunk, np.zeros(chunk_bytes, np.uint8)),
                                         (places[here] % np.uint64(chunk_bytes)).astype(np.int64),
                                         np.uint8(1) << (slots[here] & np.uint64(7)).astype(np.uint8))
            for chunk, held in chunks.items():
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([held.tobytes()])], ["chunk", "held"])

        dealt = keys.select("key").repartition(F.shiftrightunsigned("key", 64 - _CHUNK_BITS))
        self.table = np.zeros(1 << bits - 3, np.uint8)
        for row in map_batches(dealt, run, "chunk long, held binary").toLocalIterator():
            self.table[row["chunk"] * chunk_bytes:(row["chunk"] + 1) * chunk_bytes] = np.frombuffer(row["held"], np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        held = np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for probe in range(3):
            slots = _slots(keys[left], self.bits, probe)
            left = left[self.table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1]
        held[left] = True
        return held

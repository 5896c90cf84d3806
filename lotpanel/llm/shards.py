"""Deal a corpus into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a hash of their text, then by id. Boundaries of the shards are
found by counting the exact bytes below candidate keys over all partitions, and looking
closer only where a boundary is still off by more than the tolerance. The documents then
move once, straight to their place.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.llm.staging import stage

#: A key is two longs, (hash of the text, doc_id), read as one number of 128 bits.
KEY_BITS, STEP_BITS, LEAST = 128, 12, -2 ** 63


def _number(hi: int, lo: int) -> int:
    return (hi << 64) + lo - LEAST


def _longs(key: int) -> tuple[int, int]:
    return key >> 64, (key & 2 ** 64 - 1) + LEAST


def _leading(hi: Column, lo: Column, bits: int) -> list[Column]:
    """The key with all but its first ``bits`` cleared: the start of its interval."""
    def cleared(word: Column, kept: int) -> Column:
        if kept <= 0:
            return F.lit(LEAST).cast("long")
        return word if kept >= 64 else F.shiftleft(F.shiftright(word, 64 - kept), 64 - kept)
    return [cleared(hi, bits), cleared(lo, bits - 64)]


def find_boundaries(keys: DataFrame, parts: int, tolerance: float) -> list[int]:
    """The ``parts - 1`` keys that split the bytes of ``keys`` (hi, lo, size) into equal parts.

    Each pass sums the bytes between candidate keys in one aggregation over all rows near an
    open boundary. At most ``parts * 2**STEP_BITS`` sums come back, whatever the table's size.
    A boundary is settled once the bytes below it are within ``tolerance`` of one part's
    share, or when the key is resolved to its last bit; so a hot group of equal texts is cut
    between its ids.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / parts for i in range(1, parts)]
    settled: list[int] = []
    bits, near = 0, {_number(LEAST, LEAST): (0, goals)}  # start of an interval: bytes below it, goals in it
    while near and total:
        rows = keys
        if bits:
            starts = keys.sparkSession.createDataFrame([_longs(k) for k in near], "start_hi long, start_lo long")
            hi, lo = _leading(F.col("hi"), F.col("lo"), bits)
            rows = keys.join(F.broadcast(starts), (hi == F.col("start_hi")) & (lo == F.col("start_lo")), "left_semi")
        bits = min(bits + STEP_BITS, KEY_BITS)
        hi, lo = _leading(F.col("hi"), F.col("lo"), bits)
        sums = sorted((_number(r[0], r[1]), r[2]) for r in
                      rows.groupBy(hi.alias("at_hi"), lo.alias("at_lo")).agg(F.sum("size")).collect())
        order, still_open = sorted(near), {}
        inside: dict[int, list[tuple[int, int]]] = {k: [] for k in order}
        for key, size in sums:
            inside[order[bisect_right(order, key) - 1]].append((key, size))
        for start, (below, wanted) in near.items():
            at = iter(inside[start])
            key, size = next(at)
            for goal in wanted:
                while below + size < goal:
                    below += size
                    key, size = next(at)
                off = {key: abs(below - goal), key + (1 << KEY_BITS - bits): abs(below + size - goal)}
                best = min(off, key=off.get)
                if off[best] <= tolerance * total / parts or bits == KEY_BITS:
                    settled.append(best)
                else:
                    still_open.setdefault(key, (below, []))[1].append(goal)
        near = still_open
    return sorted(settled)


def _part(boundaries: list[int], first: int = 0) -> Column:
    """How many boundaries are at or below the row's key, as a binary search."""
    if not boundaries:
        return F.lit(first)
    middle = len(boundaries) // 2
    hi, lo = _longs(boundaries[middle])
    below = (F.col("hi") < hi) | ((F.col("hi") == hi) & (F.col("lo") < lo))
    return F.when(below, _part(boundaries[:middle], first)).otherwise(
        _part(boundaries[middle + 1:], first + middle + 1))


def shard_by_bytes(docs: DataFrame, shards: int = 8, runs: int = 16, tolerance: float = 0.01) -> DataFrame:
    """Deal all rows of ``docs`` into ``shards`` shards of nearly equal bytes.

    Returns doc_id, text, size (UTF-8 bytes plus one for a separator), shard and slot, the
    row's place in its shard, without gaps from 0. A shard is made of ``runs`` sorted runs of
    equal bytes, so that no task holds a whole shard; raise it with the corpus.

    Equal texts lie side by side, and in one shard unless they alone outweigh the tolerance.
    A null text has size 1, a null doc_id sorts as 0. Rows that repeat an id keep places of
    their own. An empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    docs = docs.select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64("text").alias("hi"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("lo"))
    keys = stage(docs.select("hi", "lo", "size"), "shard-keys")
    run = _part(find_boundaries(keys, shards * runs, tolerance)).alias("run")
    counts = {r["run"]: r["count"] for r in keys.groupBy(run).count().collect()}
    before = [sum(counts.get(j, 0) for j in range(i - i % runs, i)) for i in range(shards * runs)]
    place = F.row_number().over(Window.partitionBy("run").orderBy("hi", "lo")) - 1
    return (docs.withColumn("run", run)
            .select("doc_id", "text", "size", F.floor(F.col("run") / runs).cast("int").alias("shard"),
                    (F.element_at(F.array(*map(F.lit, before)), F.col("run") + 1) + place).cast("long").alias("slot")))

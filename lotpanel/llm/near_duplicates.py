"""Group near-duplicate documents by an exact Jaccard join on word 5-grams.

Texts with equal shingle sets are one class, and only one of them takes part in the join. Two
sets as alike as asked must share one of their rarest shingles, so only these few are
joined. Sizes, positions and a coarse partition of the rest rule out most pairs before the
sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.llm.components import components
from lotpanel.llm.staging import stage
from lotpanel.llm.words import mix, words_of
from lotpanel.llm.workers import map_batches

WORDS = 5
_COUNT_GROUP = 2_000_000
_PAIR_GROUP = 64
SLOT_BITS = 24
_DESCRIPTION = "doc_id long, n int, sign1 long, sign2 long, quarters long, prefix array<long>"


def shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document with its sorted distinct shingle hashes; a text under five words is one shingle."""
    for words in words_of(batch):
        h = words.hashes
        grams = h[:max(len(h) - WORDS + 1, 0)]
        for k in range(1, WORDS):
            grams = mix(grams) + h[k:k + len(grams)]
        for doc_id, a, b in zip(words.doc_ids, words.offsets.tolist(), words.offsets[1:].tolist()):
            if b - a >= WORDS:
                yield doc_id, np.unique(grams[a:b - WORDS + 1])
            else:
                short = h[a:min(a + 1, b)]
                for k in range(a + 1, b):
                    short = mix(short) + h[k]
                yield doc_id, short


def _common_shingles(docs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most widespread shingles, ``most`` at most, and how many documents hold them.

    They only set the order in which shingles are joined, rare ones first. Shingles found once
    among some thousand documents in a row count as rare.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[n > 1].astype(np.int64)), pa.array(n[n > 1])],
                                              ["shingle", "n"])
        held, size = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for _, shingles in shingle_sets(batch):
                held.append(shingles)
                size += len(shingles)
                if size >= _COUNT_GROUP:
                    yield repeated()
                    held, size = [np.empty(0, np.uint64)], 0
        yield repeated()

    counted = stage(map_batches(docs, run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")),
                    "shingle-counts")
    floor, total = 2, 0
    for level in counted.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect():
        total += level["count"]
        if total > most:
            floor = 2 ** (level["level"] + 1)
            break
    table = counted.where(F.col("n") >= floor).orderBy("shingle").toArrow()
    shingles = table["shingle"].to_numpy().astype(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table["n"].to_numpy()[order]


def _describe(docs: DataFrame, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Size, signature and rarest shingles of every document's set."""
    known, spread = common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, s in shingle_sets(batch):
                n = len(s)
                held_by = np.ones(n, np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    held_by = np.where(known[at] == s, spread[at], 1)
                reach = n - -(-percent * n // 100) + 1 if n else 0
                prefix = s[np.lexsort((s, held_by))[:reach]].astype(np.int64)
                quarters = np.minimum(np.bincount((s >> np.uint64(62)).astype(np.int64), minlength=4), 0x7FFF)
                signs = np.array([mix(s).sum(), np.bitwise_xor.reduce(mix(s + np.uint64(1)))], np.uint64).astype(np.int64)
                rows.append((doc_id, n, *signs.tolist(), sum(int(q) << 16 * i for i, q in enumerate(quarters)), prefix))
                if len(rows) == 2000:
                    yield _rows(rows)
                    rows = []
            if rows:
                yield _rows(rows)

    return map_batches(docs, run, _DESCRIPTION)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["doc_id", "n", "sign1", "sign2", "quarters", "prefix"])


def _could_link(percent: int) -> Column:
    """Length, positional and suffix filter for a joined shingle of documents x and y.

    The positional filter takes the shingle for the first one that both share in the common
    order; for a pair that links, it passes there.
    """
    x, y = (lambda name: F.col(f"x.{name}")), (lambda name: F.col(f"y.{name}"))
    needed = F.ceil(percent * (x("n") + y("n")) / F.lit(100 + percent) - 1e-9)
    rest = F.least(x("n") - x("at"), y("n") - y("at"))
    quarter = [F.least(*[F.shiftright(side("quarters"), 16 * i).bitwiseAND(0xFFFF) for side in (x, y)]) for i in range(4)]
    large = F.greatest(x("n"), y("n")) >= 0x7FFF  # their quarters are not exact
    return ((100 * F.least(x("n"), y("n")) >= percent * F.greatest(x("n"), y("n")))
            & (rest >= needed) & (large | (sum(quarter[1:], quarter[0]) >= needed)))


def _texts_of(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Compressed texts of the documents in ``doc_ids`` (and of a few others).

    The ids are sent to the tasks as a table of 2**SLOT_BITS bits, whatever their number, so
    that no text has to be shuffled to find them.
    """
    slot = F.xxhash64("doc_id").bitwiseAND((1 << SLOT_BITS) - 1)
    words = (doc_ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << SLOT_BITS - 5, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            slots = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(bits[slots >> 5] >> (slots & 31) & 1 == 1))
            packed = [packer.compress(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return map_batches(docs.withColumn("slot", slot), run, "doc_id long, packed binary")


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are alike enough.

    Compressed texts travel to the pairs, as they take a fraction of the bytes of their sets.
    """
    texts = stage(_texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "candidate-texts")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("packed").alias(f"of_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(0, batch.num_rows, _PAIR_GROUP):
                rows = batch.slice(i, _PAIR_GROUP)
                of_a, of_b = ([s for _, s in shingle_sets(pa.RecordBatch.from_arrays(
                    [rows[name], pa.array([unpacker.decompress(t) for t in rows[f"of_{name}"].to_pylist()], pa.binary())],
                    ["doc_id", "text"]))] for name in ("a", "b"))
                both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(of_a, of_b)]
                alike = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(both, of_a, of_b)]
                yield rows.select(["a", "b"]).filter(pa.array(alike))

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b"),
                       run, "a long, b long")


def _groups(postings: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Component of each document in ``postings`` that links with another: node, component.

    A shingle shared by m documents stands for m * m / 2 pairs. Most of them are settled by
    comparing all m with the one that meets most others: what links is one component, and pairs
    inside it need no look. This is repeated with other documents in the lead while it pays;
    then every pair between different components is compared, so that no link is missed.
    """
    links = postings.sparkSession.createDataFrame([], "a long, b long")
    groups = postings.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).limit(0)
    open_before = None
    for lead in count():
        owned = postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        sizes = owned.groupBy("shingle", "component").count().groupBy("shingle").agg(
            F.sum("count").alias("all"), F.sum(F.col("count") * F.col("count")).alias("inside"),
            F.max_by("component", "count").alias("main")).where("inside < all * all")
        open_rows = stage(owned.join(sizes.select("shingle", "main"), "shingle"), "open-postings")
        size, pairs_left = (lambda r: (r[0] or 0, r[1] or 0))(
            sizes.agg(F.sum("all"), F.sum((F.col("all") * F.col("all") - F.col("inside")) / 2)).first())
        last = open_before is not None and (pairs_left <= 4 * size or pairs_left > open_before / 2)
        open_before = pairs_left
        if not size:
            break
        fields = ["doc_id", "n", "at", "quarters", "component"]
        if last:
            one = open_rows.where(F.col("component") != F.col("main"))
            apart = (F.col("x.component") != F.col("y.component")) & (
                (F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
        else:
            order = F.struct(-F.col("met"), "doc_id") if not lead else F.xxhash64("doc_id", F.lit(lead))
            one = open_rows.groupBy("shingle").agg(F.min_by(F.struct(*fields), order).alias("first")).select(
                "shingle", "first.*")
            apart = F.col("x.component") != F.col("y.component")
        pairs = stage(one.alias("x").join(open_rows.alias("y"), F.col("x.shingle") == F.col("y.shingle"))
                 .where(apart & _could_link(percent))
                 .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
                 .distinct(), "candidate-pairs")
        links = stage(links.unionByName(_verified(pairs, docs, percent)), "links")
        groups = components(links)
        if last:
            break
    return groups


def group_near_duplicates(docs: DataFrame, percent: int = 80, most_common: int = 1_000_000) -> DataFrame:
    """Component of each document among links of Jaccard similarity ``percent`` / 100 or more.

    Words are separated by ASCII white space, with A-Z lower-cased; a document's set holds its
    distinct 5-word shingles, or its whole sequence if it has fewer words. Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable by links; one row per input row.

    Null and empty texts have no shingles and link with nothing. Rows that repeat an id are
    compared by their own texts. An empty table gives an empty result. Other columns are not
    read. The result is exact up to collisions of 64-bit hashes.
    """
    docs = docs.select(docs.doc_id.cast("long"), "text")
    described = stage(_describe(docs, percent, _common_shingles(docs, most_common)), "shingle-sets")
    sign = ["n", "sign1", "sign2"]
    classes = stage(described.where("n > 0").groupBy(*sign).agg(F.min("doc_id").alias("first")), "set-classes")
    one_each = described.where("n > 0").join(classes.select(F.col("first").alias("doc_id"), *sign), ["doc_id", *sign],
                                             "left_semi")
    rows = one_each.select("doc_id", F.posexplode("prefix").alias("at", "shingle"))
    held_by = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    met = F.sum("held_by").over(Window.partitionBy("doc_id"))
    postings = stage(rows.withColumn("held_by", held_by).where("held_by > 1").withColumn("met", met).drop("held_by")
                     .join(described.select("doc_id", "n", "quarters"), "doc_id"), "postings")
    found = _groups(postings, docs, percent).select(F.col("node").alias("first"), "component")
    return (described.select("doc_id", *sign).join(classes, sign, "left").join(found, "first", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "first", "doc_id").alias("component_id")))

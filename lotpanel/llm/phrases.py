"""Find the phrases of each language whose words stand together more often than their parts explain.

The corpus is mined in shards that fit a task. Each shard counts its phrases completely and
reports those that reach a local support, lowered in proportion to its share of the corpus. Only
phrases that the reports leave possible are then counted over all texts, this time exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.llm.bits import BitTable
from lotpanel.llm.staging import stage
from lotpanel.llm.words import hash_spans, mix
from lotpanel.llm.workers import map_batches

NO_LANGUAGE = "und"
_GROUP_BYTES = 2_000_000
_SHARD_WORDS = 1_000_000
_MOST_HELD = 100_000
_BREAK = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), [*b" \t"])


class Group(NamedTuple):
    """Words of some texts. keys[k - 1][i] stands for the language and the k words from word i on."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    langs: list[str]
    lang_of: np.ndarray  # per word, an index into langs
    keys: list[np.ndarray]
    whole: list[np.ndarray]  # whether these k words lie in one piece of text


def _groups(batch: pa.RecordBatch, longest: int) -> Iterator[Group]:
    """Texts of a batch (lang, text), A-Z lower-cased, in groups of bounded size."""
    texts = [t if t is not None else b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
    langs, first, size = batch.column(0).to_pylist(), 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text) + 1
        if size >= _GROUP_BYTES or i == len(texts):
            yield _group(langs[first:i], texts[first:i], longest)
            first, size = i, 0


def _group(langs: list[str], texts: list[bytes], longest: int) -> Group:
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([len(t) + 1 for t in texts])
    names = sorted(set(langs))
    lang_of = np.array([names.index(x) for x in langs])[np.searchsorted(begins, starts, "right")]
    salt = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in names], np.uint64)
    piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
    words = hash_spans(data, inside, starts, ends)
    keys, whole = [mix(words + salt[lang_of])], [np.ones(len(words), bool)]
    for k in range(1, longest):
        keys.append(mix(keys[-1][:-1] + words[k:]) if len(words) > k else np.empty(0, np.uint64))
        whole.append(piece[k:] == piece[:-k])
    return Group(data, starts, ends, names, lang_of, keys, whole)


def _count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word: lang, key, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch, 1):
                for i, lang in enumerate(group.langs):
                    keys, n = np.unique(group.keys[0][group.lang_of == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()),
                                                      pa.array(keys.astype(np.int64)), pa.array(n)], ["lang", "key", "n"])

    return map_batches(texts, run, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _possible_phrases(texts: DataFrame, totals: dict[str, int], parts: BitTable, min_count: int,
                      shortest: int, longest: int) -> DataFrame:
    """Keys of all phrases of these lengths that may occur ``min_count`` times, and some others.

    All parts of a frequent phrase are frequent, so only phrases count whose parts of one word
    less than ``shortest`` are all in ``parts``.
    A shard with a share s of a language's words reports what occurs there more than
    s * min_count / 4 times, less that allowance. The allowances of all shards add up to
    min_count / 4 at most, so a frequent phrase still reaches the other three quarters.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}

        def report() -> Iterator[pa.RecordBatch]:
            for lang, found in shard.items():
                allowance = min_count * sizes[lang] // (4 * totals[lang])
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                told = n > allowance
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[told].astype(np.int64)), pa.array(n[told] - allowance)], ["key", "n"])
            shard.clear()
            sizes.clear()

        for batch in batches:
            for group in _groups(batch, longest):
                frequent = parts.may_hold(group.keys[shortest - 2]) & group.whole[shortest - 2]
                usable = frequent
                for k in range(shortest - 1, longest):
                    usable = usable[:-1] & frequent[k - shortest + 2:]
                    taken = usable & group.whole[k]
                    for i, lang in enumerate(group.langs):
                        shard.setdefault(lang, []).append(group.keys[k][taken & (group.lang_of[:len(taken)] == i)])
                for lang, n in zip(group.langs, np.bincount(group.lang_of, minlength=len(group.langs)).tolist()):
                    sizes[lang] = sizes.get(lang, 0) + n
                if sum(sizes.values()) >= _SHARD_WORDS:
                    yield from report()
        yield from report()

    reports = map_batches(texts, run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return reports.where(F.col("n") >= min_count - min_count // 4).select("key")


def _count_exactly(texts: DataFrame, wanted: BitTable, min_count: int, longest: int) -> DataFrame:
    """Phrases of up to ``longest`` words with at least ``min_count`` occurrences: lang, phrase, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, tuple[str, str]] = {}
        counts: dict[int, int] = {}

        def counted() -> pa.RecordBatch:
            langs, phrases = zip(*names.values()) if names else ((), ())
            out = pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()),
                                              pa.array(counts.values(), pa.int64())], ["lang", "phrase", "n"])
            names.clear()
            counts.clear()
            return out

        for batch in batches:
            for group in _groups(batch, longest):
                for k in range(longest):
                    at = np.flatnonzero(wanted.may_hold(group.keys[k]) & group.whole[k])
                    keys, firsts, n = np.unique(group.keys[k][at], return_index=True, return_counts=True)
                    for key, i, times in zip(keys.tolist(), at[firsts].tolist(), n.tolist()):
                        if key not in names:
                            text = group.data[group.starts[i]:group.ends[i + k]].tobytes()
                            names[key] = group.langs[group.lang_of[i]], b" ".join(text.split()).decode()
                            counts[key] = 0
                        counts[key] += times
                if len(names) >= _MOST_HELD:
                    yield counted()
        yield counted()

    return (map_batches(texts, run, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _part(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase with the cut that tells least for it: lang, phrase, a, l, r, score."""
    words = F.split("phrase", " ")
    cuts = (counts.where(F.instr("phrase", " ") > 0)
            .select("lang", "phrase", F.col("n").alias("a"), words.alias("words"),
                    F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", _part(F.col("words"), F.lit(1), F.col("cut")).alias("left"),
                    _part(F.col("words"), F.col("cut") + 1, F.size("words")).alias("right")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "a")).alias("weakest")
    return cuts.groupBy("lang", "phrase").agg(weakest).select(
        "lang", "phrase", "weakest.a", "weakest.l", "weakest.r", "weakest.score")


def _largest_around(counts: DataFrame) -> DataFrame:
    """Count of the most frequent longer phrase around each phrase that has one: lang, phrase, around."""
    words = F.split("phrase", " ")
    size = F.size(words)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda first: _part(words, first, n))))
    return (counts.where(size >= 3).select("lang", F.explode(inner).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("around")))


def mine_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000,
                 absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are separated by spaces and tabs and never cross one of . , ; : ! ? or a line end; A-Z
    count as a-z. Phrases have 2 to ``longest`` words and ``min_count`` occurrences (a), overlapping
    ones included. l and r count the two parts of the phrase where it is cut, n all words of the
    language. The score, 2,000,000 * a / (l + r) rounded down, is that of the weakest cut. A phrase
    goes if a longer one around it occurs at least ``absorbed_percent`` % as often.

    Rows without a language count as ``und``; null and empty texts hold no words. Every row counts,
    also repeated ones. Equal scores are ordered by a, then by the phrase's bytes. An empty table
    gives an empty result. Other columns are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = stage(_count_words(texts), "phrase-words")
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    found = words.where(F.col("n") >= min_count).select("key")
    for shortest, most in ((2, 2), (3, longest)):  # pairs rule out most longer phrases
        possible = _possible_phrases(texts, totals, BitTable(found), min_count, shortest, most)
        found = found.unionByName(stage(possible, "phrases-possible"))
    counts = stage(_count_exactly(texts, BitTable(found), min_count, longest), "phrase-counts")

    left = (_scored(counts).join(_largest_around(counts), ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("a"))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of each of its parts, which several tasks find.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    n = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.where(F.col("rank") <= top).join(n, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Identify languages by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order. A text is given to the
language whose order differs least from its own, summing for each n-gram how many places
it is out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.llm.workers import map_batches

UNKNOWN = "und"
_SPACE = np.uint64(32)


class Profiles(NamedTuple):
    """For sorted ``grams``, their place in each language's profile (``size`` if not in it)."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a lower-cased text and their counts.

    Everything between words is one space; n-grams may begin or end with it, not cross it.
    """
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[chars]
    chars = np.where(letter, chars, 32).astype(np.uint64)
    kept = letter | np.concatenate([[True], letter[:-1]])
    c = np.concatenate([[_SPACE], chars[kept], [_SPACE]])
    inner = c != _SPACE
    two = c[:-1] | c[1:] << np.uint64(21)
    three = two[:-1] | c[2:] << np.uint64(42)
    return np.unique(np.concatenate([c[inner], two[inner[:-1] | inner[1:]], three[inner[1:-1]]]), return_counts=True)


def top_grams(text: str, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams of a text, most frequent first, ties by code."""
    grams, counts = count_grams(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = 400, texts_per_language: int = 3000) -> Profiles:
    """Profiles of ``size`` n-grams for each language in ``labelled`` (doc_id, text, lang).

    About ``texts_per_language`` texts of each language are read, chosen by a hash of doc_id;
    a language with fewer is read in full. Rows without text or language teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", "doc_id")
    many = labelled.groupBy("lang").count().where(F.col("count") > texts_per_language).collect()  # a row a language
    part = F.lit(1.0)
    for row in many:
        part = F.when(F.col("lang") == row["lang"], texts_per_language / row["count"]).otherwise(part)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                grams, counts = count_grams("\n".join(texts))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()),
                                                  pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))],
                                                 ["lang", "gram", "n"])

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (map_batches(sample.select("text", "lang"), run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
            .select("lang", "gram", "place").collect())  # size rows a language
    languages = sorted({r["lang"] for r in rows})
    grams = np.unique(np.array([r["gram"] for r in rows], np.uint64))
    places = np.full((len(grams), len(languages)), size, np.int32)
    for r in rows:
        places[np.searchsorted(grams, np.uint64(r["gram"])), languages.index(r["lang"])] = r["place"]
    return Profiles(languages, grams, places, size)


def closest(text: str | None, profiles: Profiles) -> tuple[str | None, float]:
    """The language of a text, and how alike the orders are (1: the same, 0: nothing in common)."""
    own = top_grams(text or "", profiles.size)
    if not len(own):
        return UNKNOWN, 0.0
    if not profiles.languages:
        return None, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    places = np.where((profiles.grams[at] == own)[:, None], profiles.places[at], profiles.size)
    out_of_place = np.where(places < profiles.size, np.abs(places - np.arange(len(own))[:, None]), profiles.size).sum(0)
    best = int(np.argmin(out_of_place))
    return profiles.languages[best], 1 - float(out_of_place[best]) / (profiles.size * len(own))


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Language of each whole text: doc_id, lang_pred, score (0 to 1), one row per input row.

    A text that is null or has no letter is ``und`` with score 0. If no language was learned, the
    others have none (null). Equal distances go to the language first in the alphabet. Rows that
    repeat an id are judged one by one; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [closest(text, profiles) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(docs.doc_id.cast("long"), "text"), run, "doc_id long, lang_pred string, score double")

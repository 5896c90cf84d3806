"""From raw documents to training sequences, in five steps.

Every step reads the documents that the step before it wrote, and hands on documents with the
same columns; the last one returns packed sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpanel.llm import decontamination, language, line_dedup, near_duplicates, packing
from lotpanel.session import new_work_dir


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``docs`` without the given ids (one column, null never matches); other columns stay as they are."""
    out = doc_ids.toDF("rejected_doc_id")
    return docs.join(out, docs["doc_id"] == out["rejected_doc_id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a language, that is, without letters; a corpus without labels keeps all others.

    A low score alone rejects nothing: short texts in a large alphabet share few n-grams with
    the profile of their own language.
    """
    labelled = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
    found = language.identify(docs, language.learn_profiles(labelled))
    return _without(docs, found.where(F.col("lang_pred") == language.UNKNOWN).select("doc_id"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one; no document goes."""
    shared = line_dedup.shared_lines(docs).toDF("shared_from_doc", "shared_gone")
    text = F.array_join(line_dedup.kept_lines(docs["text"], F.col("shared_gone")), "\n")
    joined = docs.join(shared, docs["doc_id"].eqNullSafe(F.col("shared_from_doc")), "left")
    changed = {"text": text, "n_chars": F.when(F.col("shared_gone").isNull(), F.col("n_chars")).otherwise(
        F.char_length(text).cast(docs.schema["n_chars"].dataType))} if "n_chars" in docs.columns else {"text": text}
    return joined.select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_leaks(docs, items).select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all steps to ``documents``, each written to the shared folder before the next."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, step in STAGES:
        path = new_work_dir(spark, "corpus-" + name.replace(" ", "-"))
        step(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

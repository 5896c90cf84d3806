"""The corpus operators applied to the ``documents`` of a folder of tables.

Every function takes (spark, base_dir) and works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpanel.llm import (decontamination, language, line_dedup, manifest, near_duplicates, packing, passages, phrases,
                          quality, secrets, shards, token_files, toxicity)
from lotpanel.session import new_work_dir


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(doc_id: Column, folds: int) -> Column:
    """A stable share of the documents, to keep some out of training."""
    return F.crc32(doc_id.cast("string")) % folds


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that at least three documents share, removed from all but one; per document."""
    return line_dedup.drop_shared_lines(_documents(spark, base_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether rules and their votes keep it."""
    return quality.judge(_documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")


def byte_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt into eight shards of nearly equal bytes."""
    return shards.shard_by_bytes(_documents(spark, base_dir)).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents encoded to token files and read back: place, length and checksum of each."""
    path = new_work_dir(spark, "token-files")
    token_files.write_tokens(_documents(spark, base_dir), path, _tokenizer())
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: one row per piece."""
    return packing.pack(_documents(spark, base_dir), _tokenizer()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, base_dir)
    held_out = _fold(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _documents(spark, base_dir)
    held_out = _fold(F.col("doc_id"), 3) == 1
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.find_leaks(_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count of every document and the group of near duplicates that it belongs to."""
    return near_duplicates.group_near_duplicates(_documents(spark, base_dir))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of every document that repeat 50 bytes or more of an earlier one, and what is left."""
    return passages.drop_repeated_passages(_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def verified_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle manifest of all documents, checked against a copy with a fifth of its texts lower-cased."""
    docs = _documents(spark, base_dir)
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = manifest.row_digest(*about, F.col("text"))
    copy = F.when(_fold(F.col("doc_id"), 5) == 0, manifest.row_digest(*about, line_dedup.ascii_lower(F.col("text"))))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    return manifest.prove_rows(docs, digest, offered=F.coalesce(copy, digest)).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.folded(F.col("offered"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language that stand together most firmly, over all documents."""
    return phrases.mine_phrases(_documents(spark, base_dir))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the patterns, and the places of all that was found."""
    docs = _documents(spark, base_dir)
    found = secrets.find_secrets(docs, secrets.learn_randomness(secrets.sample_strings(docs)))
    counts = [F.size(F.filter("base", lambda x: x["kind"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(secrets.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(secrets.written(F.col("base")), 256).alias("base_sha256"),
                        secrets.written(F.array_sort(F.concat("base", "added"))).alias("spans"))

"""Drop lines that many documents share: page furniture, licence lines, cookie notices.

Lines are normalised, hashed and counted over the whole corpus. A line found in enough
documents is kept in one of them, the one with the largest id, and removed from the rest.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z to a-z and nothing else; pure ASCII takes the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def line_key(line: Column) -> Column:
    """What makes two lines the same: ASCII white space stripped at the ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Hashes of the lines that each document loses: from_doc, gone; documents without any are left out.

    A line that a third of all documents share is counted per task before the shuffle; in the
    join that follows, adaptive execution splits its partition.
    """
    keys = F.array_distinct(F.transform(F.split("text", "\n", -1), line_key))
    held = (docs.where("text is not null").select("doc_id", F.explode(keys).alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("doc_id", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = (held.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper"))
    return (held.join(shared, ["h1", "h2"]).where(F.col("doc_id").isNull() | (F.col("doc_id") < F.col("keeper")))
            .groupBy(F.col("doc_id").alias("from_doc")).agg(F.collect_set("h1").alias("gone")))


def kept_lines(text: Column, gone: Column, min_chars: int = 20) -> Column:
    """The lines of ``text`` in their order, without those whose hash is in ``gone`` (null: none)."""
    lines = F.split(text, "\n", -1)

    def stays(line: Column) -> Column:
        key = line_key(line)
        return (F.char_length(key) < min_chars) | ~F.array_contains(gone, F.xxhash64(key))
    return F.when(gone.isNull(), lines).otherwise(F.filter(lines, stays))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Remove lines whose key has ``min_chars`` code points and occurs in ``min_docs`` documents.

    Returns one row per input row: doc_id, kept_text, n_lines (before), n_dropped.

    * A null or empty text is one empty line and comes back as an empty text.
    * A line repeated inside one document counts once; if it goes, all its copies go.
    * The document with the largest doc_id that holds a line keeps it. Rows that repeat a
      doc_id count as documents of their own but share one decision; a null doc_id is
      smaller than any other.
    * An empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.size(F.split("text", "\n", -1)).cast("long")
    return (docs.join(shared_lines(docs, min_chars, min_docs), F.col("doc_id").eqNullSafe(F.col("from_doc")), "left")
            .select("doc_id", lines.alias("n_lines"), kept_lines(F.col("text"), F.col("gone"), min_chars).alias("kept"))
            .select("doc_id", F.array_join("kept", "\n").alias("kept_text"), "n_lines",
                    (F.col("n_lines") - F.size("kept")).alias("n_dropped")))

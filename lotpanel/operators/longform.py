"""Stack several small result tables into one long report table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["section", "item", "metric", "value", "text"]


def as_long(df: DataFrame, section: str, labels: list[str], values: list[str],
            texts: list[str] | None = None) -> DataFrame:
    """One row per (input row, numeric metric); text metrics go to ``text``."""
    item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in labels]) \
        if labels else F.lit("")
    parts = []
    if values:
        num = df.select(item.alias("item"), *[F.col(v).cast("double").alias(v) for v in values])
        parts.append(num.unpivot("item", values, "metric", "value")
                     .select(F.lit(section).alias("section"), "item", "metric", "value",
                             F.lit(None).cast("string").alias("text")))
    for t in texts or []:
        parts.append(df.select(F.lit(section).alias("section"), item.alias("item"), F.lit(t).alias("metric"),
                               F.lit(None).cast("double").alias("value"), F.col(t).cast("string").alias("text")))
    return reduce(DataFrame.unionByName, parts)


def stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)

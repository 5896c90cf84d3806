"""Popularity tiers: quartiles of an entity's mean weight, over all its rows or earlier ones only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.operators.quantiles import exact_quantiles, quantile_values

TIERS = ["low", "medium", "high", "very_high"]
QUARTILES = [0.25, 0.5, 0.75]


def add_course_avg(rows: DataFrame, key: str = "course_key", value: str = "cutoff_weight") -> DataFrame:
    """Entity mean over all its rows; shares the entity partitioning of history windows."""
    return rows.withColumn("course_avg", F.avg(value).over(Window.partitionBy(key)))


def tier_of(value: F.Column, edges: list[float | None]) -> F.Column:
    """Tier of a value between three quartile edges; a value on an edge belongs to the lower tier."""
    q = [F.lit(edge).cast("double") for edge in edges]
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value <= q[0], TIERS[0]).when(value <= q[1], TIERS[1]).when(value <= q[2], TIERS[2])
            .otherwise(TIERS[3]))


def prior_tier_edges(train_rows: DataFrame, value: str = "avg_weight_all") -> list[float | None]:
    """Quartiles of the offerings' mean earlier weight over the training rows; null without any."""
    return quantile_values(train_rows, value, QUARTILES)


def popularity_edges(rows: DataFrame, key: str = "course_key", value: str = "cutoff_weight") -> list[float | None]:
    """Quartiles of the entities' mean weight over their rows, from one mean and row count per entity."""
    means = rows.groupBy(key).agg(F.avg(value).alias("course_avg"), F.count(F.lit(1)).alias("rows"))
    names = [f"q{i}" for i in range(len(QUARTILES))]
    row = exact_quantiles(means, "course_avg", QUARTILES, names, weight="rows").first()
    return [None if row is None else row[name] for name in names]


def add_popularity_tier(rows: DataFrame, key: str = "course_key",
                        value: str = "cutoff_weight") -> DataFrame:
    """Add ``course_avg`` (entity mean over all its rows) and ``popularity_tier``.

    Quartiles are exact linear-interpolation quantiles of course_avg taken over rows
    (each row counts once), computed in parallel (course_avg has about one distinct
    value per entity). The bounds are right-closed: avg <= q25 is 'low'.
    """
    with_avg = rows if "course_avg" in rows.columns else add_course_avg(rows, key, value)
    edges = quantile_values(with_avg, "course_avg", QUARTILES)
    return with_avg.withColumn("popularity_tier", tier_of(F.col("course_avg"), edges))

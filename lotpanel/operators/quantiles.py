"""Exact linear-interpolation quantiles, computed in parallel with bounded tasks.

Spark's exact ``percentile`` merges a value-to-count map of every distinct value of
a group in one task. Here values are first counted per (group, value), the counts
are range-partitioned in (group, value) order and checkpointed, each partition
numbers its rows, and every partition's offset comes from a small table with one row
per (partition, group). Each distinct value then knows the span of ranks it covers,
and the two order statistics around (n - 1) * p are picked by a normal grouped
aggregation. No task ever holds more than one range partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.session import materialize


def exact_quantiles(df: DataFrame, value: str, probs: list[float], names: list[str],
                    group: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """One row per group: the linear-interpolation quantiles ``probs`` of ``value``
    (NULL values skipped), as columns ``names``. ``weight`` gives each row an integer
    multiplicity (default 1). Groups without a value are absent."""
    group = group or []
    v = F.col(value)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    counts = df.filter(v.isNotNull() & (w > 0)).groupBy(*group, value).agg(F.sum(w).alias("_c"))
    staged = materialize(counts.orderBy(*group, value).withColumn("_pid", F.spark_partition_id()))
    per_part = staged.groupBy("_pid", *group).agg(F.sum("_c").alias("_s"))
    in_group = Window.partitionBy(*group)
    offsets = per_part.select(
        "_pid", *group,
        (F.sum("_s").over(in_group.orderBy("_pid")) - F.col("_s")).alias("_off"),
        F.sum("_s").over(in_group).alias("_n"))
    local = staged.withColumn(
        "_cum", F.sum("_c").over(Window.partitionBy("_pid", *group).orderBy(value)
                                 .rowsBetween(Window.unboundedPreceding, 0)))
    spans = local.join(offsets, ["_pid", *group]).select(
        *group, value, "_n",
        (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_lo"),
        (F.col("_off") + F.col("_cum") - 1).alias("_hi"))
    aggs = [F.max("_n").alias("_n")]
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * p
        for tag, k in (("a", F.floor(h)), ("b", F.ceil(h))):
            aggs.append(F.max(F.when((F.col("_lo") <= k) & (k <= F.col("_hi")), v)).alias(f"_{tag}{i}"))
    picked = spans.groupBy(*group).agg(*aggs)
    outs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        h = (F.col("_n") - 1) * p
        a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
        outs.append((a + (h - F.floor(h)) * (b - a)).alias(name))
    return picked.select(*group, *outs)


def quantile_values(df: DataFrame, value: str, probs: list[float]) -> list[float | None]:
    """Ungrouped exact quantiles as Python numbers (a handful of scalars)."""
    names = [f"q{i}" for i in range(len(probs))]
    row = exact_quantiles(df, value, probs, names).first()
    return [None if row is None else row[n] for n in names]


"""Point-in-time peer statistics: what an instructor's earlier offerings looked like.

A row's peers are all rows of the same instructor in strictly earlier periods. The
statistics are computed on a compact (instructor, period) table first, so a very
busy instructor (or the multi-teacher placeholder) never forms one huge window
partition: each instructor has at most one row per calendar period there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.functions.text import ustrip


def instructor_prior_stats(rows: DataFrame, instructor: str = "instructor",
                           order: str = "semester_ordinal", key: str = "course_key",
                           value: str = "cutoff_weight") -> DataFrame:
    """Add ``instructor_avg_cutoff`` and ``instructor_course_count`` to every row.

    Mean of peers' non-null values and number of distinct entities among peers; both
    NULL without an instructor or without peers. Empty names count as no instructor.
    """
    name = ustrip(instructor)
    base = rows.withColumn("_inst", F.when(name != "", name))
    known = base.filter(F.col("_inst").isNotNull() & F.col(order).isNotNull())
    per_period = known.groupBy("_inst", order).agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_cnt"))
    firsts = (known.groupBy("_inst", key).agg(F.min(order).alias(order))
              .groupBy("_inst", order).agg(F.count(F.lit(1)).alias("_new")))
    table = per_period.join(firsts, ["_inst", order], "left")
    earlier = Window.partitionBy("_inst").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    stats = table.select(
        "_inst", order,
        F.try_divide(F.sum("_sum").over(earlier), F.sum("_cnt").over(earlier)).alias("instructor_avg_cutoff"),
        F.nullif(F.coalesce(F.sum("_new").over(earlier), F.lit(0)), F.lit(0)).cast("long")
        .alias("instructor_course_count"),
    )
    # Rows without an instructor match nothing; a place of their own keeps them from meeting in one task.
    nobody = F.concat(F.lit("\n"), F.col(key))
    return (base.withColumn("_inst", F.coalesce("_inst", nobody))
            .join(stats, ["_inst", order], "left").drop("_inst"))


def instructor_history(rows: DataFrame, instructor: str = "instructor", order: str = "semester_ordinal",
                       key: str = "course_key", value: str = "cutoff_weight") -> DataFrame:
    """Per instructor and period: offerings taught, their mean weight, distinct
    offerings taught so far (this period included) and the mean weight over strictly
    earlier periods (the point-in-time statistic used as a feature)."""
    name = ustrip(instructor)
    known = rows.withColumn("_inst", F.when(name != "", name)).filter(
        F.col("_inst").isNotNull() & F.col(order).isNotNull())
    per_period = known.groupBy("_inst", "semester_code", order).agg(
        F.count(F.lit(1)).alias("offerings"), F.avg(value).alias("mean_weight"),
        F.sum(value).alias("_sum"), F.count(value).alias("_cnt"))
    firsts = (known.groupBy("_inst", key).agg(F.min(order).alias(order))
              .groupBy("_inst", order).agg(F.count(F.lit(1)).alias("_new")))
    table = per_period.join(firsts, ["_inst", order], "left")
    w = Window.partitionBy("_inst").orderBy(order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return table.select(
        F.col("_inst").alias("instructor"), "semester_code", order, "offerings", "mean_weight",
        F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(upto).cast("long").alias("courses_so_far"),
        F.try_divide(F.sum("_sum").over(earlier), F.sum("_cnt").over(earlier)).alias("prior_mean_weight"))

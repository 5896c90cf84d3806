"""Which shares of the tuned, two-stage and last-value forecasts predict best together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 10


def blend_weight_search(preds: DataFrame) -> DataFrame:
    """Validation and test error of every blend in whole tenths, all scored in one pass.

    The best one has the lowest validation error; ties go to the larger tuned, then the larger
    two-stage share. Without validation rows there is no best one.
    """
    spark = preds.sparkSession
    grid = spark.createDataFrame([(t, s, PARTS - t - s) for t in range(PARTS + 1) for s in range(PARTS + 1 - t)],
                                 "tuned int, twostage int, baseline int")
    shares = F.array(*[F.struct(F.lit(t).alias("tuned"), F.lit(s).alias("twostage"))
                       for t in range(PARTS + 1) for s in range(PARTS + 1 - t)])
    blend = (F.col("tuned") * F.col("lgb_v2_pred") + F.col("twostage") * F.col("twostage_pred")
             + (PARTS - F.col("tuned") - F.col("twostage")) * F.col("baseline_pred")) / PARTS
    error = F.abs(F.col("cutoff_weight") - F.greatest(F.lit(0.0), blend))
    errors = (preds.where(F.col("split").isin("val", "test")).select("*", F.inline(shares))
              .groupBy("tuned", "twostage").agg(F.avg(F.when(F.col("split") == "val", error)).alias("val_mae"),
                                                F.avg(F.when(F.col("split") == "test", error)).alias("test_mae")))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("val_mae"), F.desc("tuned"), F.desc("twostage")))
    return grid.join(errors, ["tuned", "twostage"], "left").select(  # the window sees one row per blend
        "tuned", "twostage", "baseline", "val_mae", "test_mae",
        ((place == 1) & F.col("val_mae").isNotNull()).alias("is_best"))


BLEND_WEIGHT_SEARCH_SQL = """
WITH g AS (SELECT CAST(t AS INT) AS tuned, CAST(s AS INT) AS twostage, CAST(10 - t - s AS INT) AS baseline
           FROM range(0, 11) a(t), range(0, 11) b(s) WHERE t + s <= 10),
e AS (SELECT tuned, twostage, baseline, split, abs(cutoff_weight - greatest(0, (tuned * lgb_v2_pred + twostage * twostage_pred
             + baseline * baseline_pred) / 10)) AS error FROM g CROSS JOIN pred_scores),
m AS (SELECT tuned, twostage, baseline, avg(error) FILTER (WHERE split = 'val') AS val_mae,
             avg(error) FILTER (WHERE split = 'test') AS test_mae FROM e GROUP BY ALL)
SELECT g.*, val_mae, test_mae, coalesce(val_mae IS NOT NULL AND row_number() OVER (
         ORDER BY val_mae NULLS LAST, tuned DESC, twostage DESC) = 1, false) AS is_best
FROM g LEFT JOIN m USING (tuned, twostage, baseline)
"""

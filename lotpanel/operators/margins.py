"""Safe bids: how many points above the forecast would have been enough in nine of ten cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Forecast bands: upper bounds (exclusive) and labels.
FORECAST_BANDS = [(1, "none"), (15, "low"), (35, "some"), (60, "mid_high")]
TOP_FORECAST_BAND = "very_high"
COVERED_TENTHS = 9


def forecast_band(prediction: Column) -> Column:
    expr = F
    for below, label in FORECAST_BANDS:
        expr = expr.when(prediction < below, label)
    return expr.otherwise(TOP_FORECAST_BAND)


def _with_band(preds: DataFrame, split: str) -> DataFrame:
    predicted = F.rint("twostage_pred").cast("int")
    return preds.where(F.col("split") == split).select(
        "semester_code", "course_key", "cutoff_weight", "twostage_pred", predicted.alias("predicted_weight"),
        forecast_band(predicted).alias("band"))


def band_margins(held_out: DataFrame) -> DataFrame:
    """Smallest margin per band that covers nine tenths of the rows; the row without a band covers all bands.

    Rows are counted by the margin they need, so no task ever sorts them.
    """
    need = F.greatest(F.ceil(F.col("cutoff_weight") - F.col("predicted_weight")), F.lit(0)).cast("int")
    counts = (held_out.select(F.explode(F.array(F.col("band"), F.lit(None))).alias("band"), need.alias("margin"))
              .groupBy("band", "margin").agg(F.count(F.lit(1)).alias("n")))
    within = Window.partitionBy("band")
    counts = counts.select("band", "margin", F.sum("n").over(within.orderBy("margin")).alias("covered"),
                           F.sum("n").over(within).alias("n"))
    return counts.where(10 * F.col("covered") >= COVERED_TENTHS * F.col("n")).groupBy("band").agg(
        F.min("margin").alias("margin"))


def safe_weights(preds: DataFrame) -> DataFrame:
    """Test rows with their forecast, its usual error and a bid that nine of ten validation rows would have won with.

    Margins come from the validation rows alone. A band without any takes the margin of all.
    """
    margins = band_margins(_with_band(preds, "val"))
    overall = margins.where(F.col("band").isNull()).select("margin").scalar()
    test = _with_band(preds, "test")
    error = test.agg(F.avg(F.abs(F.col("cutoff_weight") - F.col("twostage_pred")))).scalar()
    label = F.when(F.col("predicted_weight") <= 0, "—").otherwise(
        F.concat(F.lit("±"), F.rint(error).cast("int").cast("string")))
    safe = (F.col("predicted_weight") + F.coalesce("margin", overall)).cast("int")
    return test.join(margins, "band", "left").select(
        "semester_code", "course_key", "cutoff_weight", "predicted_weight", "band", label.alias("error_label"),
        safe.alias("safe_weight"), (F.col("cutoff_weight") <= safe).alias("sufficient"))


SAFE_WEIGHTS_SQL = """
WITH p AS (SELECT *, CAST(round_even(twostage_pred, 0) AS INT) AS predicted_weight FROM pred_scores),
b AS (SELECT *, CASE WHEN predicted_weight = 0 THEN 'none' WHEN predicted_weight < 15 THEN 'low'
                     WHEN predicted_weight < 35 THEN 'some' WHEN predicted_weight < 60 THEN 'mid_high' ELSE 'very_high' END AS band
      FROM p),
m AS (SELECT band, m, avg(CASE WHEN cutoff_weight <= predicted_weight + m THEN 1 ELSE 0 END) AS share
      FROM b, range(0, 400) r(m) WHERE split = 'val' GROUP BY GROUPING SETS ((band, m), (m))),
margin AS (SELECT band, min(m) AS margin FROM m WHERE share >= 0.9 GROUP BY band),
e AS (SELECT avg(abs(cutoff_weight - twostage_pred)) AS mae FROM b WHERE split = 'test')
SELECT semester_code, course_key, cutoff_weight, predicted_weight, b.band,
       CASE WHEN predicted_weight <= 0 THEN '—' ELSE '±' || CAST(CAST(round_even(mae, 0) AS INT) AS VARCHAR) END AS error_label,
       CAST(predicted_weight + coalesce(margin, (SELECT margin FROM margin WHERE band IS NULL)) AS INT) AS safe_weight,
       cutoff_weight <= predicted_weight + coalesce(margin, (SELECT margin FROM margin WHERE band IS NULL)) AS sufficient
FROM b CROSS JOIN e LEFT JOIN margin ON margin.band = b.band WHERE split = 'test'
"""

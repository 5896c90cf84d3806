"""Evaluation jobs over stored hold-out predictions and their segment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpanel.operators import blending as bl
from lotpanel.operators import evaluation as ev
from lotpanel.operators import margins as mg
from lotpanel.operators.longform import as_long, stack
from lotpanel.sources.tables import read_table


def preds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pred_scores")


def meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "split_meta")


def metric_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.metric_table(preds(spark, base_dir))


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.best_model(ev.metric_table(preds(spark, base_dir)))


def improvement_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.improvement_level(best_model(spark, base_dir))


def segment_error_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.segment_error_by_cluster(preds(spark, base_dir), meta(spark, base_dir))


def segment_error_by_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.segment_error_by_history(preds(spark, base_dir), meta(spark, base_dir))


def segment_error_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.segment_error_by_tier(preds(spark, base_dir), meta(spark, base_dir))


def segment_error_by_weight_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.segment_error_by_weight_range(preds(spark, base_dir))


def zero_class_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.zero_class_confusion(preds(spark, base_dir))


def error_by_history_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.error_by_history_length(preds(spark, base_dir), meta(spark, base_dir))


def safe_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.safe_weights(preds(spark, base_dir))


def safe_weight_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of test rows per band for which the safe weight was enough."""
    return safe_weights(spark, base_dir).groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("sufficient").cast("double")).alias("sufficient_share"))


def blend_weight_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.blend_weight_search(preds(spark, base_dir))


def residual_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.residual_histogram(preds(spark, base_dir))


def legacy_eval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.legacy_eval_join(preds(spark, base_dir), meta(spark, base_dir))


def ensemble_blend(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.ensemble_blend(preds(spark, base_dir))


def segment_rows(segments: DataFrame) -> DataFrame:
    """Long report rows of stacked segment errors, one section per breakdown."""
    cols = ["n", "mae", "medae"]
    wide = segments.select(F.concat(F.lit("segment_"), F.col("segment")).alias("section"),
                           F.concat_ws("|", "split", "model", "label").alias("item"),
                           *[F.col(c).cast("double").alias(c) for c in cols])
    long = wide.unpivot(["section", "item"], cols, "metric", "value")
    return long.withColumn("text", F.lit(None).cast("string"))


def evaluation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All evaluation numbers as one long table: metrics, best model, improvement,
    segment errors and zero-class confusion for both splits."""
    p, m = preds(spark, base_dir), meta(spark, base_dir)
    metrics = ev.metric_table(p)
    best = ev.best_model(metrics)
    seg = ["n", "mae", "medae"]
    parts = [
        as_long(metrics, "metrics", ["split", "model"], ["n", "mae", "rmse", "r2", "medae"]),
        as_long(best, "best_model", [], ["best_mae", "baseline_mae"], ["best", "overall_best"]),
        as_long(ev.improvement_level(best), "improvement", ["best"], ["improvement_pct"], ["level"]),
        segment_rows(ev.all_segment_errors(p, m)),
        as_long(ev.zero_class_confusion(p), "zero_class", ["split", "model"],
                ["tp", "fp", "fn", "tn", "accuracy", "precision", "recall"]),
    ]
    return stack(parts)


# --- SQL statements of the same results (DuckDB), used as test oracles -------------

LONG_PREDS_SQL = " UNION ALL ".join(
    f"SELECT split, semester_code, course_key, cutoff_weight, '{m}' AS model, {m}_pred AS prediction FROM pred_scores"
    for m in ev.MODELS)

METRIC_TABLE_SQL = f"""
SELECT split, model, count(*) AS n, avg(abs(cutoff_weight - prediction)) AS mae,
       sqrt(avg((cutoff_weight - prediction) ^ 2)) AS rmse,
       1 - sum((cutoff_weight - prediction) ^ 2) / nullif(var_pop(cutoff_weight) * count(cutoff_weight), 0) AS r2,
       quantile_cont(abs(cutoff_weight - prediction), 0.5) AS medae
FROM ({LONG_PREDS_SQL}) GROUP BY split, model
"""

BEST_MODEL_SQL = f"""
WITH t AS (SELECT * FROM ({METRIC_TABLE_SQL}) WHERE split = 'test')
SELECT (SELECT model FROM t WHERE model <> 'baseline' ORDER BY mae, model LIMIT 1) AS best,
       (SELECT mae FROM t WHERE model <> 'baseline' ORDER BY mae, model LIMIT 1) AS best_mae,
       (SELECT max(mae) FROM t WHERE model = 'baseline') AS baseline_mae,
       (SELECT model FROM t ORDER BY mae, model LIMIT 1) AS overall_best
"""

IMPROVEMENT_LEVEL_SQL = f"""
SELECT best, (1 - best_mae / nullif(baseline_mae, 0)) * 100 AS improvement_pct,
       CASE WHEN best_mae < 5 THEN 'excellent' WHEN best_mae < 8 THEN 'great'
            WHEN best_mae > baseline_mae THEN 'fail' WHEN abs(best_mae - baseline_mae) <= 2 THEN 'ok'
            WHEN baseline_mae - best_mae >= 3 THEN 'good' ELSE 'unrated' END AS level
FROM ({BEST_MODEL_SQL})
"""

_J = f"""(SELECT p.*, m.dept_cluster, m.semesters_offered, m.popularity_tier
         FROM ({LONG_PREDS_SQL}) p JOIN split_meta m
         ON p.split = m.split AND p.semester_code = m.semester_code AND p.course_key = m.course_key
            AND p.cutoff_weight = m.cutoff_weight)"""


def _segment_sql(label_expr: str, name: str) -> str:
    return f"""
SELECT split, model, lab AS {name}, count(*) AS n, avg(abs(cutoff_weight - prediction)) AS mae,
       quantile_cont(abs(cutoff_weight - prediction), 0.5) AS medae
FROM (SELECT *, {label_expr} AS lab FROM {_J}) WHERE lab IS NOT NULL GROUP BY split, model, lab
"""


def _case(col: str, buckets) -> str:
    return "CASE " + " ".join(f"WHEN {col} BETWEEN {lo} AND {hi} THEN '{lab}'" for lab, lo, hi in buckets) + " END"


SEGMENT_ERROR_BY_CLUSTER_SQL = _segment_sql("dept_cluster", "dept_cluster")
SEGMENT_ERROR_BY_HISTORY_SQL = _segment_sql(_case("semesters_offered", ev.HISTORY_BUCKETS), "bucket")
SEGMENT_ERROR_BY_TIER_SQL = _segment_sql(
    "CASE WHEN popularity_tier IN ('low', 'medium', 'high', 'very_high') THEN popularity_tier END", "popularity_tier")

SEGMENT_ERROR_BY_WEIGHT_RANGE_SQL = f"""
SELECT split, model, range, count(*) AS n, avg(abs(cutoff_weight - prediction)) AS mae,
       quantile_cont(abs(cutoff_weight - prediction), 0.5) AS medae
FROM (SELECT *, {_case('cutoff_weight', ev.WEIGHT_RANGES)} AS range FROM ({LONG_PREDS_SQL}))
WHERE range IS NOT NULL GROUP BY split, model, range
"""

ERROR_BY_HISTORY_LENGTH_SQL = f"""
SELECT split, model, semesters_offered, count(*) AS n, avg(abs(cutoff_weight - prediction)) AS mae
FROM {_J} GROUP BY split, model, semesters_offered HAVING count(*) >= 3
"""

ZERO_CLASS_CONFUSION_SQL = f"""
WITH c AS (SELECT split, model,
    count(*) FILTER (WHERE cutoff_weight = 0 AND prediction < 0.5) AS tp,
    count(*) FILTER (WHERE cutoff_weight <> 0 AND prediction < 0.5) AS fp,
    count(*) FILTER (WHERE cutoff_weight = 0 AND NOT prediction < 0.5) AS fn,
    count(*) FILTER (WHERE cutoff_weight <> 0 AND NOT prediction < 0.5) AS tn
  FROM ({LONG_PREDS_SQL}) GROUP BY split, model)
SELECT split, model, tp, fp, fn, tn,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM c
"""

RESIDUAL_HISTOGRAM_SQL = f"""
WITH r AS (SELECT split, model, cutoff_weight - prediction AS x FROM ({LONG_PREDS_SQL})),
b AS (SELECT split, model, min(x) AS m, max(x) AS mx, avg(x) AS mean FROM r GROUP BY split, model),
c AS (SELECT r.split, r.model,
             CASE WHEN mx = m THEN 1 ELSE least(floor((x - m) / ((mx - m) / 50)) + 1, 50) END AS bin, count(*) AS cnt
      FROM r JOIN b USING (split, model) GROUP BY 1, 2, 3)
SELECT b.split, b.model, CAST(g.bin AS INT) AS bin, m + (g.bin - 1) * ((mx - m) / 50) AS lower,
       m + g.bin * ((mx - m) / 50) AS upper, coalesce(cnt, 0) AS count, mean AS mean_residual
FROM b CROSS JOIN range(1, 51) g(bin)
LEFT JOIN c ON c.split = b.split AND c.model = b.model AND c.bin = g.bin
"""

LEGACY_EVAL_JOIN_SQL = """
WITH p AS (SELECT split, count(*) AS pred_rows FROM pred_scores GROUP BY split),
l AS (SELECT a.split, count(*) AS legacy_rows FROM pred_scores a JOIN split_meta b
      ON a.split = b.split AND a.course_key = b.course_key AND a.cutoff_weight = b.cutoff_weight GROUP BY a.split),
e AS (SELECT a.split, count(*) AS exact_rows FROM pred_scores a JOIN split_meta b
      ON a.split = b.split AND a.semester_code = b.semester_code AND a.course_key = b.course_key
         AND a.cutoff_weight = b.cutoff_weight GROUP BY a.split)
SELECT p.split, pred_rows, coalesce(legacy_rows, 0) AS legacy_rows, coalesce(exact_rows, 0) AS exact_rows,
       coalesce(legacy_rows, 0) - coalesce(exact_rows, 0) AS fanout
FROM p LEFT JOIN l USING (split) LEFT JOIN e USING (split)
"""

ENSEMBLE_BLEND_SQL = """
SELECT split, semester_code, course_key, cutoff_weight,
       greatest(0.0, 0.5 * lgb_v2_pred + 0.3 * twostage_pred + 0.2 * baseline_pred) AS blend
FROM pred_scores
"""

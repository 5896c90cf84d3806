"""Evaluation of hold-out predictions: metric table, model choice, segment errors,
zero-class confusion, residual histograms and the legacy-join fan-out.

Predictions are turned long (one row per model) with ``unpivot`` so every metric is
one grouped aggregate over (split, model); median errors use the parallel exact
quantiles, since errors are continuous values. Joins to segment labels count matches
instead of emitting every matching pair: the label side is pre-aggregated to
(join key, label, multiplicity) and statistics are weighted by multiplicity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpanel.operators.profile import equal_width_histogram
from lotpanel.operators.quantiles import exact_quantiles

MODELS = ["baseline", "lgb_v1", "lgb_v2", "twostage", "ensemble"]
ID_COLUMNS = ["split", "semester_code", "course_key", "cutoff_weight"]
EXACT_KEY = ["split", "semester_code", "course_key", "cutoff_weight"]
LEGACY_KEY = ["split", "course_key", "cutoff_weight"]
BLEND_WEIGHTS = (0.5, 0.3, 0.2)

# History-length buckets (inclusive bounds) and actual-weight ranges (inclusive bounds).
HISTORY_BUCKETS = [("1", 1, 1), ("2-3", 2, 3), ("4-6", 4, 6), ("7-10", 7, 10), ("11+", 11, 999)]
WEIGHT_RANGES = [("zero", 0, 0), ("1-20", 1, 20), ("21-50", 21, 50), ("51-130", 51, 130)]
TIER_ORDER = ["low", "medium", "high", "very_high"]


def long_predictions(preds: DataFrame, models: list[str] = MODELS) -> DataFrame:
    """(split, semester_code, course_key, cutoff_weight, model, prediction) rows."""
    cols = [f"{m}_pred" for m in models]
    long = preds.select(*ID_COLUMNS, *cols).unpivot(ID_COLUMNS, cols, "model", "prediction")
    return long.withColumn("model", F.regexp_replace("model", "_pred$", ""))


def metric_table(preds: DataFrame) -> DataFrame:
    """n, MAE, RMSE, R-squared and median absolute error per (split, model)."""
    long = long_predictions(preds)
    y = F.col("cutoff_weight")
    e = y - F.col("prediction")
    g = long.groupBy("split", "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"), (F.var_pop(y) * F.count(y)).alias("_sst"))
    med = exact_quantiles(long.withColumn("_ae", F.abs(e)), "_ae", [0.5], ["medae"], ["split", "model"])
    g = g.join(med, ["split", "model"], "left")
    return g.select("split", "model", "n", "mae", "rmse",
                    (F.lit(1.0) - F.try_divide(F.col("_sse"), F.nullif(F.col("_sst"), F.lit(0.0)))).alias("r2"),
                    "medae")


def best_model(metrics: DataFrame, split: str = "test", baseline: str = "baseline") -> DataFrame:
    """Lowest-MAE model without and with the baseline (ties by model name)."""
    t = metrics.filter(F.col("split") == split)
    order = F.struct("mae", "model")
    return t.agg(
        F.min_by(F.when(F.col("model") != baseline, F.col("model")),
                 F.when(F.col("model") != baseline, order)).alias("best"),
        F.min_by(F.when(F.col("model") != baseline, F.col("mae")),
                 F.when(F.col("model") != baseline, order)).alias("best_mae"),
        F.max(F.when(F.col("model") == baseline, F.col("mae"))).alias("baseline_mae"),
        F.min_by("model", order).alias("overall_best"))


def improvement_level(best: DataFrame) -> DataFrame:
    """Improvement percentage over the baseline and a quality level."""
    b, l = F.col("best_mae"), F.col("baseline_mae")
    pct = (F.lit(1.0) - F.try_divide(b, F.nullif(l, F.lit(0.0)))) * 100
    level = (F.when(b < 5, "excellent").when(b < 8, "great").when(b > l, "fail")
             .when(F.abs(b - l) <= 2, "ok").when(l - b >= 3, "good").otherwise("unrated"))
    return best.select("best", pct.alias("improvement_pct"), level.alias("level"))


def label_counts(meta: DataFrame, label: F.Column, name: str) -> DataFrame:
    """Multiplicity of each (join key, label) on the label side."""
    return meta.groupBy(*EXACT_KEY, label.alias(name)).agg(F.count(F.lit(1)).alias("_m"))


def weighted_errors(joined: DataFrame, group: list[str]) -> DataFrame:
    """n, mae and linear median of |e| over rows weighted by ``_m``."""
    e = F.abs(F.col("cutoff_weight") - F.col("prediction"))
    m = F.col("_m")
    g = joined.groupBy(*group).agg(F.sum(m).alias("n"), F.try_divide(F.sum(e * m), F.sum(m)).alias("mae"))
    med = exact_quantiles(joined.withColumn("_ae", e), "_ae", [0.5], ["medae"], group, weight="_m")
    return g.join(med, group, "left")


def segment_errors(preds: DataFrame, meta: DataFrame, label: F.Column, name: str) -> DataFrame:
    """Error of every model per (split, label) over the exact prediction-label join."""
    counts = label_counts(meta, label, name).filter(F.col(name).isNotNull())
    joined = long_predictions(preds).join(counts, EXACT_KEY, "inner")
    return weighted_errors(joined, ["split", "model", name])


def _bucket(col: F.Column, buckets) -> F.Column:
    expr = None
    for label, lo, hi in buckets:
        cond = col.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def history_bucket(col: F.Column) -> F.Column:
    return _bucket(col, HISTORY_BUCKETS)


def weight_range(col: F.Column) -> F.Column:
    return _bucket(col, WEIGHT_RANGES)


def segment_error_by_cluster(preds: DataFrame, meta: DataFrame) -> DataFrame:
    return segment_errors(preds, meta, F.col("dept_cluster"), "dept_cluster")


def segment_error_by_history(preds: DataFrame, meta: DataFrame) -> DataFrame:
    return segment_errors(preds, meta, history_bucket(F.col("semesters_offered")), "bucket")


def segment_error_by_tier(preds: DataFrame, meta: DataFrame) -> DataFrame:
    tier = F.when(F.col("popularity_tier").isin(TIER_ORDER), F.col("popularity_tier"))
    return segment_errors(preds, meta, tier, "popularity_tier")


def segment_error_by_weight_range(preds: DataFrame) -> DataFrame:
    long = long_predictions(preds).withColumn("range", weight_range(F.col("cutoff_weight")))
    long = long.filter(F.col("range").isNotNull()).withColumn("_m", F.lit(1))
    return weighted_errors(long, ["split", "model", "range"])


def all_segment_errors(preds: DataFrame, meta: DataFrame) -> DataFrame:
    """Every segment breakdown stacked (segment, split, model, label, n, mae, medae),
    computed in one weighted pass instead of one pass per breakdown."""
    tier = F.when(F.col("popularity_tier").isin(TIER_ORDER), F.col("popularity_tier"))
    labels = [("cluster", F.col("dept_cluster")), ("history", history_bucket(F.col("semesters_offered"))),
              ("tier", tier)]
    counts = None
    for name, label in labels:
        c = label_counts(meta, label, "label").filter(F.col("label").isNotNull()).withColumn("segment", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    joined = long_predictions(preds).join(counts, EXACT_KEY, "inner")
    by_range = (long_predictions(preds).withColumn("label", weight_range(F.col("cutoff_weight")))
                .filter(F.col("label").isNotNull()).withColumn("_m", F.lit(1).cast("long"))
                .withColumn("segment", F.lit("weight_range")))
    rows = joined.select("segment", "split", "model", "label", "cutoff_weight", "prediction", "_m").unionByName(
        by_range.select("segment", "split", "model", "label", "cutoff_weight", "prediction", "_m"))
    return weighted_errors(rows, ["segment", "split", "model", "label"])


def error_by_history_length(preds: DataFrame, meta: DataFrame, min_n: int = 3) -> DataFrame:
    g = segment_errors(preds, meta, F.col("semesters_offered"), "semesters_offered")
    return g.filter(F.col("n") >= min_n).select("split", "model", "semesters_offered", "n", "mae")


def zero_class_confusion(preds: DataFrame, zero_cut: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of the zero (lottery-free) class."""
    long = long_predictions(preds)
    a = F.col("cutoff_weight") == 0
    p = F.col("prediction") < zero_cut
    g = long.groupBy("split", "model").agg(
        F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0))), F.lit(0.0))

    return g.select("split", "model", "tp", "fp", "fn", "tn",
                    ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"))


def residual_histogram(preds: DataFrame, bins: int = 50) -> DataFrame:
    long = long_predictions(preds).withColumn("residual", F.col("cutoff_weight") - F.col("prediction"))
    h = equal_width_histogram(long, "residual", bins, ["split", "model"])
    return h.select("split", "model", "bin", "lower", "upper", "count", F.col("mean").alias("mean_residual"))


def legacy_eval_join(preds: DataFrame, meta: DataFrame) -> DataFrame:
    """Rows of the legacy (key, weight) join versus the period-aware join, per split.

    Both joins are counted from per-key multiplicities, so a key shared by many rows
    never expands into its full cross product.
    """
    def pair_count(key: list[str], name: str) -> DataFrame:
        a = preds.groupBy(*key).agg(F.count(F.lit(1)).alias("_a"))
        b = meta.groupBy(*key).agg(F.count(F.lit(1)).alias("_b"))
        return a.join(b, key).groupBy("split").agg(F.sum(F.col("_a") * F.col("_b")).alias(name))

    rows = preds.groupBy("split").agg(F.count(F.lit(1)).alias("pred_rows"))
    out = (rows.join(pair_count(LEGACY_KEY, "legacy_rows"), "split", "left")
           .join(pair_count(EXACT_KEY, "exact_rows"), "split", "left"))
    legacy = F.coalesce(F.col("legacy_rows"), F.lit(0)).cast("long")
    exact = F.coalesce(F.col("exact_rows"), F.lit(0)).cast("long")
    return out.select("split", "pred_rows", legacy.alias("legacy_rows"), exact.alias("exact_rows"),
                      (legacy - exact).alias("fanout"))


def ensemble_blend(preds: DataFrame, weights: tuple[float, float, float] = BLEND_WEIGHTS) -> DataFrame:
    wt, ws, wb = weights
    blend = F.greatest(F.lit(0.0), wt * F.col("lgb_v2_pred") + ws * F.col("twostage_pred")
                       + wb * F.col("baseline_pred"))
    return preds.select("split", "semester_code", "course_key", "cutoff_weight", blend.alias("blend"))

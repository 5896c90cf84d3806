"""Model jobs: temporal split, baseline, boosted trees, search, two-stage, ensemble,
importances and scoring with persisted models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpanel.functions.labels import trend_label
from lotpanel.functions.periods import CALENDAR, TEST_CODES, VALIDATION_CODES
from lotpanel.models import store
from lotpanel.models import training as tr
from lotpanel.operators import asof as ao
from lotpanel.operators import splits as sp
from lotpanel.operators.history import add_weight_history
from lotpanel.operators.panel import HISTORY_ROWS_SQL, OFFER_CLEAN_SQL
from lotpanel.operators.ranking import global_rank
from lotpanel.operators.tiers import prior_tier_edges, tier_of
from lotpanel.plans.app_jobs import joined_history
from lotpanel.plans.panel_jobs import WEIGHT_COLUMNS, WEIGHT_HISTORY_SQL, feature_mart, history, panel
from lotpanel.plans.table_jobs import tables_dir
from lotpanel.session import materialize
from lotpanel.sources.published import Load, publish, read_published

DEFAULT_TARGET = CALENDAR[-1]


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.temporal_split(panel(spark, base_dir)).select("semester_code", "course_key", "split")


def baseline_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = sp.temporal_split(panel(spark, base_dir))
    return sp.baseline_predict(rows, add_weight_history(history(spark, base_dir)))


def models(spark: SparkSession, base_dir: str) -> str:
    """Folder of the models trained on ``base_dir`` (trained on first use)."""
    return store.ensure_trained(spark, feature_mart, base_dir)


def train_compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation and test rows scored by every model trained on the train periods."""
    return store.predictions(spark, models(spark, base_dir)).select(
        "split", "semester_code", "course_key", "cutoff_weight", "baseline_pred", "gbt_pred", "tuned_pred",
        "twostage_pred", "ensemble_pred")


def gbt_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out rows scored by boosted trees with default settings; only these are trained."""
    run = store.ensure_part(spark, feature_mart, base_dir, "gbt")
    return spark.read.parquet(f"{run}/held_out").select(
        "split", "semester_code", "course_key", "cutoff_weight", tr.clipped("prediction").alias("gbt_pred"))


def two_stage_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out rows scored by the two-stage model; only its two models are trained."""
    run = store.ensure_part(spark, feature_mart, base_dir, "two_stage")
    return tr.two_stage_scores(spark.read.parquet(f"{run}/held_out")).select(
        "split", "semester_code", "course_key", "cutoff_weight", "p_positive", "twostage_pred")


def hyperparam_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every setting tried and its validation error; trains the tuned model alone."""
    return spark.read.parquet(f"{store.ensure_part(spark, feature_mart, base_dir, 'tuned')}/trials")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{store.ensure_part(spark, feature_mart, base_dir, 'tuned')}/importances")


def model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{models(spark, base_dir)}/metrics")


def prior_popularity_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier of every offering by its earlier weights alone, between quartiles of the training rows.

    The quartiles are stored next to the other tables, for scoring later rows.
    """
    rows = materialize(add_weight_history(history(spark, base_dir, WEIGHT_COLUMNS)))
    edges = prior_tier_edges(sp.temporal_split(rows).where("split = 'train'"))
    stored = spark.createDataFrame([tuple(edges)], "q25 double, q50 double, q75 double")
    publish(spark, tables_dir(spark, base_dir), {"prior_tier_edges": Load(stored)})
    prior = F.col("avg_weight_all")
    return rows.select("semester_code", "course_key", prior.alias("prior_avg"), tier_of(prior, edges).alias("prior_tier"))


def retrain_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-stage model as it would have run: before each held-out semester, retrained on all earlier ones."""
    rows = store.labelled_rows(spark, feature_mart, base_dir)
    base = f"{store.default_model_dir(spark, base_dir)}/backtest"
    codes = VALIDATION_CODES + TEST_CODES
    with ThreadPoolExecutor(max_workers=tr.fits_at_once(rows, len(codes))) as pool:
        return reduce(DataFrame.unionByName, pool.map(lambda code: store.backtest(spark, rows, base, code), codes))


def retrain_backtest_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute and root mean squared error of both predictions, per retrained semester."""
    error = {name: F.col("cutoff_weight") - F.col(f"{name}_pred") for name in ("baseline", "twostage")}
    return retrain_backtest(spark, base_dir).groupBy("semester_code").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.abs(e)).alias(f"{name}_mae") for name, e in error.items()],
        *[F.sqrt(F.avg(e * e)).alias(f"{name}_rmse") for name, e in error.items()])


STORED_MODELS = {"baseline": (baseline_predict, "baseline_pred"), "lgb_v1": (gbt_regressor, "gbt_pred"),
                 "twostage": (two_stage_model, "twostage_pred")}


def prediction_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out predictions with their segment labels, stored model by model as soon as each is fitted.

    Storing a model again replaces its rows alone. If a fit fails, what was stored before stays.
    """
    root = tables_dir(spark, base_dir)
    labels = store.labelled_rows(spark, feature_mart, base_dir).where("split IN ('val', 'test')").select(
        "split", "semester_code", "course_key", "course_name", "cutoff_weight", "dept_cluster", "semesters_offered",
        "popularity_tier", "is_required")
    for model, (predict, column) in STORED_MODELS.items():
        scores = predict(spark, base_dir).select(
            "semester_code", "course_key", F.greatest(F.lit(0.0), F.col(column)).alias("prediction"))
        rows = labels.join(scores, ["semester_code", "course_key"]).select(
            "split", F.lit(model).alias("model"), "semester_code", "course_key", "course_name", "cutoff_weight",
            "prediction", "dept_cluster", "semesters_offered", "popularity_tier", "is_required")
        replaced = spark.createDataFrame([(model,)], "model string")
        publish(spark, root, {"predictions": Load(rows, by="model", replaces=replaced)})
    return read_published(spark, root, "predictions")


def prediction_store_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors per split and model, from the stored predictions."""
    error = F.col("cutoff_weight") - F.col("prediction")
    return prediction_store(spark, base_dir).groupBy("split", "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))


def score_with_saved_model(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Feature rows of one period scored with the persisted models (no refitting)."""
    d = models(spark, base_dir)
    rows = feature_mart(spark, base_dir).filter(F.col("semester_code") == target)
    scored = tr.score(d, rows, store.train_median(spark, d))
    return scored.select("semester_code", "course_key", "baseline_pred", "tuned_pred", "twostage_pred",
                         "ensemble_pred")


def asof_score_listing(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET,
                       model_dir: str | None = None) -> DataFrame:
    """Every known offering scored for a target period with the persisted two-stage
    model, ranked by predicted weight."""
    d = model_dir or store.ensure_part(spark, feature_mart, base_dir, "two_stage")
    scored = tr.two_stage_of(d, ao.asof_features(joined_history(spark, base_dir), target, with_model_inputs=True))
    pred = F.rint(F.col("twostage_pred")).cast("int")
    listed = scored.select("course_key", "course_name", pred.alias("predicted_weight"), "actual_weight",
                           (pred - F.col("actual_weight")).alias("error"),
                           trend_label(F.col("weight_trend")).alias("trend_label"))
    ranked = global_rank(listed, [F.col("predicted_weight").desc(), F.col("course_key").asc()])
    return ranked.select("rank", "course_key", "course_name", "predicted_weight", "actual_weight", "error",
                         "trend_label")


# --- SQL statements of the same results (DuckDB), used as test oracles -------------

TEMPORAL_SPLIT_SQL = f"""
SELECT semester_code, course_key,
       CASE WHEN semester_code IN ('1131', '1132') THEN 'val' WHEN semester_code IN ('1141', '1142') THEN 'test'
            ELSE 'train' END AS split
FROM ({OFFER_CLEAN_SQL}) WHERE cutoff_weight IS NOT NULL
"""

BASELINE_PREDICT_SQL = f"""
WITH s AS (SELECT c.*, t.split FROM ({OFFER_CLEAN_SQL}) c JOIN ({TEMPORAL_SPLIT_SQL}) t USING (semester_code, course_key)),
m AS (SELECT quantile_cont(cutoff_weight, 0.5) AS med FROM s WHERE split = 'train'),
l AS (SELECT semester_code, course_key,
             lag(cutoff_weight) OVER (PARTITION BY course_key ORDER BY semester_ordinal) AS prev_1_weight
      FROM ({HISTORY_ROWS_SQL}))
SELECT s.split, s.semester_code, s.course_key, s.cutoff_weight, coalesce(l.prev_1_weight, m.med) AS baseline_pred
FROM s CROSS JOIN m LEFT JOIN l USING (semester_code, course_key) WHERE s.split IN ('val', 'test')
"""

PRIOR_POPULARITY_TIER_SQL = f"""
WITH r AS (SELECT semester_code, course_key, avg_weight_all AS prior_avg FROM ({WEIGHT_HISTORY_SQL})),
e AS (SELECT quantile_cont(prior_avg, 0.25) AS q25, quantile_cont(prior_avg, 0.5) AS q50, quantile_cont(prior_avg, 0.75) AS q75
      FROM r JOIN ({TEMPORAL_SPLIT_SQL}) USING (semester_code, course_key) WHERE split = 'train')
SELECT semester_code, course_key, prior_avg, CASE WHEN prior_avg IS NULL THEN NULL WHEN prior_avg <= q25 THEN 'low'
       WHEN prior_avg <= q50 THEN 'medium' WHEN prior_avg <= q75 THEN 'high' ELSE 'very_high' END AS prior_tier
FROM r CROSS JOIN e
"""

"""Jobs that watch and steer the forecasts, against SQL, plain Python versions and their laws."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same
from lotpanel.operators import blending, drift, margins
from lotpanel.plans import eval_jobs as ej
from lotpanel.plans import model_jobs as mj
from lotpanel.plans import panel_jobs as pj


PRED = "split string, semester_code string, course_key string, cutoff_weight double, twostage_pred double"


def test_safe_weights_ignore_test_weights_and_cover_validation_rows(spark):
    val = [("val", "1131", f"k{i}", float(w), float(p)) for i, (w, p) in enumerate([(3, 0), (0, 0), (9, 0)] * 7 + [(20, 8), (10, 8)] * 5)]
    test = [("test", "1141", "a", 99.0, 0.4), ("test", "1141", "b", 1.0, 8.5), ("test", "1141", "c", 5.0, 70.0)]
    got = {r.course_key: r for r in margins.safe_weights(spark.createDataFrame(val + test, PRED)).collect()}
    # 9 of 10 rows: 'none' needs 9 points more, 'low' 12; 'very_high' has no rows and takes the margin of all.
    assert (got["a"].safe_weight, got["b"].safe_weight, got["c"].safe_weight) == (9, 20, 82)
    assert got["a"].error_label == "—" and not got["a"].sufficient
    changed = [(s, c, k, 0.0, p) for s, c, k, _, p in test]
    again = {r.course_key: r.safe_weight for r in margins.safe_weights(spark.createDataFrame(val + changed, PRED)).collect()}
    assert again == {k: r.safe_weight for k, r in got.items()}
    alone = margins.safe_weights(spark.createDataFrame(test, PRED)).collect()
    assert [r.safe_weight for r in alone] == [None] * 3


def test_blend_of_fixed_shares_equals_the_ensemble(spark, sf_dir):
    row = ej.blend_weight_search(spark, sf_dir).where("tuned = 5 AND twostage = 3").first()
    blend = ej.ensemble_blend(spark, sf_dir)
    name = next(c for c in blend.columns if c.startswith("ensemble") or c.startswith("blend"))
    error = blend.where("split = 'test'").agg(F.avg(F.abs(F.col("cutoff_weight") - F.col(name)))).first()[0]
    assert row.test_mae == pytest.approx(error)
    empty = blending.blend_weight_search(ej.preds(spark, sf_dir).limit(0))
    assert empty.count() == 66 and empty.where("is_best").count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_feature_drift(spark, sf_dir, odd_dir, which):
    rows = pj.feature_mart(spark, sf_dir if which == "sf" else odd_dir)
    table = rows.toPandas()
    train = table[table.cutoff_weight.notna() & ~table.semester_code.isin(drift.HELD_OUT)]
    expected = []
    for code in drift.HELD_OUT:
        held = table[table.semester_code == code]
        for name in drift.DRIFT_FEATURES if len(held) else []:
            text = name in ("dept_cluster", "popularity_tier", "domain_category")
            shift = None if text else (held[name].astype(float).mean() - train[name].astype(float).mean()) / train[name].astype(float).std()
            unseen = (held[name].notna() & ~held[name].isin(set(train[name].dropna()))).mean() if text else None
            expected.append((code, name, held[name].isna().mean(), train[name].isna().mean(), shift, unseen))
    columns = ["semester_code", "feature", "null_share", "train_null_share", "shift", "unseen_share"]
    assert_same(drift.feature_drift(rows), pd.DataFrame(expected, columns=columns), ["semester_code", "feature"])


def test_drift_finds_values_that_training_never_saw(spark, sf_dir):
    rows = pj.feature_mart(spark, sf_dir)
    # A made-up department group in one semester only.
    odd = rows.withColumn("dept_cluster", F.when(F.col("semester_code") == "1142", "made-up").otherwise(F.col("dept_cluster")))
    got = {r.semester_code: r.unseen_share for r in drift.feature_drift(odd).where("feature = 'dept_cluster'").collect()}
    assert got == {"1131": 0.0, "1132": 0.0, "1141": 0.0, "1142": 1.0}


# --- retraining and stored predictions ------------------------------------------------------

@pytest.fixture(scope="module")
def small_dir(sf_dir):
    return os.path.join(os.path.dirname(sf_dir), "sf0.001")


def test_retrained_model_beats_the_last_value(spark, sf_dir):
    errors = mj.retrain_backtest_errors(spark, sf_dir).toPandas()
    assert sorted(errors.semester_code) == ["1131", "1132", "1141", "1142"]
    squares = (errors[["baseline_rmse", "twostage_rmse"]] ** 2).mul(errors.n, axis=0).sum()
    assert squares.twostage_rmse < squares.baseline_rmse


def test_stored_predictions(spark, sf_dir, monkeypatch):
    errors = mj.prediction_store_errors(spark, sf_dir).where("split = 'test'").toPandas().set_index("model")
    assert errors.rmse["lgb_v1"] < errors.rmse["baseline"] and errors.rmse["twostage"] < errors.rmse["baseline"]
    stored = mj.prediction_store(spark, sf_dir)
    held = mj.temporal_split(spark, sf_dir).where("split IN ('val', 'test')").count()
    assert {r["model"]: r["count"] for r in stored.groupBy("model").count().collect()} == {
        "baseline": held, "lgb_v1": held, "twostage": held}

    def fails(spark, base_dir):
        raise RuntimeError("no fit")
    monkeypatch.setitem(mj.STORED_MODELS, "lgb_v1", (fails, "gbt_pred"))
    with pytest.raises(RuntimeError):
        mj.prediction_store(spark, sf_dir)
    assert mj.read_published(spark, mj.tables_dir(spark, sf_dir), "predictions").count() == 3 * held

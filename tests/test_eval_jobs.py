"""Evaluation jobs against independent SQL statements."""

import pytest
from pyspark.sql import functions as F

from frames import assert_same
from lotpanel.plans import eval_jobs as ej

CASES = [
    ("metric_table", ej.metric_table, ej.METRIC_TABLE_SQL, ["split", "model"]),
    ("best_model", ej.best_model, ej.BEST_MODEL_SQL, None),
    ("improvement_level", ej.improvement_level, ej.IMPROVEMENT_LEVEL_SQL, None),
    ("segment_error_by_cluster", ej.segment_error_by_cluster, ej.SEGMENT_ERROR_BY_CLUSTER_SQL,
     ["split", "model", "dept_cluster"]),
    ("segment_error_by_history", ej.segment_error_by_history, ej.SEGMENT_ERROR_BY_HISTORY_SQL,
     ["split", "model", "bucket"]),
    ("segment_error_by_tier", ej.segment_error_by_tier, ej.SEGMENT_ERROR_BY_TIER_SQL,
     ["split", "model", "popularity_tier"]),
    ("segment_error_by_weight_range", ej.segment_error_by_weight_range, ej.SEGMENT_ERROR_BY_WEIGHT_RANGE_SQL,
     ["split", "model", "range"]),
    ("zero_class_confusion", ej.zero_class_confusion, ej.ZERO_CLASS_CONFUSION_SQL, ["split", "model"]),
    ("error_by_history_length", ej.error_by_history_length, ej.ERROR_BY_HISTORY_LENGTH_SQL,
     ["split", "model", "semesters_offered"]),
    ("residual_histogram", ej.residual_histogram, ej.RESIDUAL_HISTOGRAM_SQL, ["split", "model", "bin"]),
    ("legacy_eval_join", ej.legacy_eval_join, ej.LEGACY_EVAL_JOIN_SQL, ["split"]),
    ("ensemble_blend", ej.ensemble_blend, ej.ENSEMBLE_BLEND_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql, keys):
    assert_same(job(spark, sf_dir), duck.execute(sql).fetchdf(), keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql, keys):
    assert_same(job(spark, odd_dir), duck_odd.execute(sql).fetchdf(), keys)


def test_report_has_every_section(spark, sf_dir):
    sections = {r.section for r in ej.evaluation_report(spark, sf_dir).select("section").distinct().collect()}
    assert {"metrics", "best_model", "improvement", "segment_cluster", "segment_history", "segment_tier",
            "segment_weight_range", "zero_class"} <= sections


def test_stacked_segments_equal_single_breakdowns(spark, sf_dir):
    from lotpanel.operators import evaluation as ev
    p, m = ej.preds(spark, sf_dir), ej.meta(spark, sf_dir)
    stacked = ev.all_segment_errors(p, m)
    for seg, single, label in [("cluster", ev.segment_error_by_cluster(p, m), "dept_cluster"),
                               ("history", ev.segment_error_by_history(p, m), "bucket"),
                               ("tier", ev.segment_error_by_tier(p, m), "popularity_tier"),
                               ("weight_range", ev.segment_error_by_weight_range(p), "range")]:
        got = stacked.filter(f"segment = '{seg}'").select("split", "model", F.col("label").alias(label),
                                                          "n", "mae", "medae")
        assert_same(got, single.toPandas(), ["split", "model", label])

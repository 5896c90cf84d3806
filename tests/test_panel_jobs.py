"""Panel, demand and history-feature jobs against independent SQL statements."""

import pytest

from frames import assert_same
from lotpanel.operators import demand as dm
from lotpanel.operators import panel as pn
from lotpanel.plans import panel_jobs as pj

CASES = [
    ("offer_clean", pj.offer_clean, pn.OFFER_CLEAN_SQL, ["semester_code", "course_key"]),
    ("offer_corrections", pj.offer_corrections, pn.OFFER_CORRECTIONS_SQL, ["semester_code", "course_key"]),
    ("period_decode", pj.period_decode, pj.PERIOD_DECODE_SQL, ["semester_code"]),
    ("dept_cluster", pj.dept_cluster_map, pj.DEPT_CLUSTER_SQL, ["department"]),
    ("demand_mart", pj.demand_mart, dm.DEMAND_MART_SQL, ["semester_code", "course_id", "target_unit"]),
    ("demand_period_counts", pj.demand_period_counts, dm.DEMAND_PERIOD_COUNTS_SQL, ["semester_code"]),
    ("offer_demand_join", pj.offer_demand_join, pj.OFFER_DEMAND_JOIN_SQL, ["semester_code", "course_key"]),
    ("weight_lags", pj.weight_lags, pj.WEIGHT_LAGS_SQL, ["semester_code", "course_key"]),
    ("rolling_history_stats", pj.rolling_history_stats, pj.ROLLING_HISTORY_STATS_SQL, ["semester_code", "course_key"]),
    ("weight_trend_slope", pj.weight_trend_slope, pj.WEIGHT_TREND_SLOPE_SQL, ["semester_code", "course_key"]),
    ("demand_history_features", pj.demand_history_features, pj.DEMAND_HISTORY_SQL, ["semester_code", "course_key"]),
    ("instructor_prior_stats", pj.instructor_stats, pj.INSTRUCTOR_PRIOR_STATS_SQL, ["semester_code", "course_key"]),
    ("instructor_history", pj.instructor_history, pj.INSTRUCTOR_HISTORY_SQL,
     ["instructor", "semester_code"]),
    ("popularity_tier", pj.popularity_tier, pj.POPULARITY_TIER_SQL, ["semester_code", "course_key"]),
    ("time_slot_features", pj.time_slot_features, pj.TIME_SLOT_FEATURES_SQL, ["semester_code", "course_key"]),
    ("feature_mart", pj.feature_mart, pj.FEATURE_MART_SQL, ["semester_code", "course_key"]),
    ("offer_clean_counts", pj.offer_clean_counts, pj.OFFER_CLEAN_COUNTS_SQL, None),
    ("demand_mart_counts", pj.demand_mart_counts, pj.DEMAND_MART_COUNTS_SQL, None),
    ("offer_demand_match_counts", pj.offer_demand_match_counts, pj.OFFER_DEMAND_MATCH_COUNTS_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql, keys):
    assert_same(job(spark, sf_dir), duck.execute(sql).fetchdf(), keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql, keys):
    assert_same(job(spark, odd_dir), duck_odd.execute(sql).fetchdf(), keys)

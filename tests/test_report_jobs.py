"""Exploratory report jobs against independent SQL statements."""

import pytest

from frames import assert_same
from lotpanel.operators import panel as pn
from lotpanel.plans import report_jobs as rj

CASES = [
    ("dataset_overview", rj.dataset_overview, rj.DATASET_OVERVIEW_SQL, None),
    ("column_profile", rj.column_profile, rj.COLUMN_PROFILE_SQL, ["column_name"]),
    ("target_summary", rj.target_summary, rj.TARGET_SUMMARY_SQL, None),
    ("period_stats", rj.period_stats, rj.PERIOD_STATS_SQL, ["semester_code"]),
    ("top_courses_by_weight", rj.top_courses_by_weight, rj.TOP_COURSES_BY_WEIGHT_SQL, ["rank"]),
    ("most_volatile_courses", rj.most_volatile_courses, rj.MOST_VOLATILE_COURSES_SQL, ["rank"]),
    ("cluster_stats", rj.cluster_stats, rj.CLUSTER_STATS_SQL, ["dept_cluster"]),
    ("cluster_period_std", rj.cluster_period_std, rj.CLUSTER_PERIOD_STD_SQL, ["dept_cluster", "semester_ordinal"]),
    ("top_name_period_max", rj.top_name_period_max, rj.TOP_NAME_PERIOD_MAX_SQL, ["course_name", "semester_ordinal"]),
    ("weight_by_credits", rj.weight_by_credits, rj.WEIGHT_BY_CREDITS_SQL, ["credits"]),
    ("weight_by_course_type", rj.weight_by_course_type, rj.WEIGHT_BY_COURSE_TYPE_SQL, ["course_type"]),
    ("period_growth", rj.period_growth, rj.PERIOD_GROWTH_SQL, ["semester_ordinal"]),
    ("correlation_matrix", rj.correlation_matrix, rj.CORRELATION_MATRIX_SQL, ["var_a", "var_b"]),
    ("lag_correlation", rj.lag_correlation, rj.LAG_CORRELATION_SQL, None),
    ("early_recent_shift", rj.early_recent_shift, rj.EARLY_RECENT_SHIFT_SQL, None),
    ("name_period_pivot", rj.name_period_pivot, rj.NAME_PERIOD_PIVOT_SQL, ["course_name"]),
    ("cluster_recent_pivot", rj.cluster_recent_pivot, rj.CLUSTER_RECENT_PIVOT_SQL, ["dept_cluster"]),
    ("weight_histogram", rj.weight_histogram, rj.WEIGHT_HISTOGRAM_SQL, ["bin"]),
    ("weight_density", rj.weight_density, rj.WEIGHT_DENSITY_SQL, ["k"]),
    ("weight_frequency", rj.weight_frequency, rj.WEIGHT_FREQUENCY_SQL, ["cutoff_weight"]),
    ("rising_falling_courses", rj.rising_falling_courses, rj.RISING_FALLING_COURSES_SQL, ["list", "rank"]),
    ("top_latest_period", rj.top_latest_period, rj.TOP_LATEST_PERIOD_SQL, ["rank"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql, keys):
    assert_same(job(spark, sf_dir), duck.execute(sql).fetchdf(), keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql, keys):
    assert_same(job(spark, odd_dir), duck_odd.execute(sql).fetchdf(), keys)


def test_approx_quantiles_within_rank_error(spark, sf_dir, duck):
    got = rj.approx_weight_quantiles(spark, sf_dir).toPandas()
    vals = duck.execute(f"SELECT semester_code, cutoff_weight FROM ({pn.OFFER_CLEAN_SQL}) "
                        "WHERE cutoff_weight IS NOT NULL").fetchdf()
    groups = {k: sorted(g.cutoff_weight) for k, g in vals.groupby("semester_code")}
    assert set(got.semester_code) == set(groups)
    for _, row in got.iterrows():
        xs = groups[row.semester_code]
        n = len(xs)
        assert row.n == n
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (row.semester_code, col, v)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_tolerance(spark, sf_dir, duck):
    got = rj.approx_distinct_per_period(spark, sf_dir).toPandas().set_index("semester_code")
    exact = duck.execute(rj.APPROX_DISTINCT_EXACT_SQL).fetchdf().set_index("semester_code")
    assert set(got.index) == set(exact.index)
    for col in ["keys", "courses", "instructors"]:
        for code in exact.index:
            e, a = exact.loc[code, col], got.loc[code, col]
            if e < 100:
                assert a == e, (code, col, a, e)
            else:
                assert abs(a - e) <= 0.05 * e, (code, col, a, e)

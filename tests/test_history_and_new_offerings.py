"""Versions of panel rows and weights of first-time offerings, against SQL and their laws."""

import pytest

from frames import assert_same
from lotpanel.operators.new_offerings import estimate_new_offerings
from lotpanel.operators.panel import offer_panel, panel_versions
from lotpanel.plans import panel_jobs as pj


def test_versions_give_back_the_panel_of_any_day(spark, odd_dir):
    raw = pj.offers(spark, odd_dir)
    versions = panel_versions(raw.unionByName(raw.limit(500))).cache()
    times = [r[0] for r in raw.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    for at in (times[0], times[len(times) // 2], times[-1]):
        then = offer_panel(raw.where(raw.fetched_at <= at)).drop("fetched_at")
        held = versions.where((versions.valid_from <= at) & (versions.valid_to.isNull() | (versions.valid_to > at)))
        assert_same(held.select(*then.columns), then.toPandas())


def test_own_and_later_weights_never_count(spark):
    columns = ("semester_code string, course_key string, semester_ordinal int, course_id string, semesters_offered int, "
               "instructor_avg_cutoff double, cutoff_weight double")
    rows = [("1", "a|1", 1, "a", 1, None, 4.0), ("2", "a|2", 2, "a", 1, 9.0, 50.0), ("2", "a|3", 2, "a", 1, None, None),
            ("2", "b|1", 2, "b", 1, 7.0, 10.0), ("3", "c|1", 3, "c", 1, None, 1.0), ("3", "b|1", 3, "b", 2, 7.0, 90.0)]

    def estimates(table):
        found = estimate_new_offerings(spark.createDataFrame(table, columns)).collect()
        return {r.course_key: (r.estimate, r.basis) for r in found}

    expected = {"a|1": (None, None), "a|2": (4.0, "course"), "a|3": (4.0, "course"), "b|1": (7.0, "instructor"),
                "c|1": (10.0, "overall")}
    assert estimates(rows) == expected
    assert estimates([(*r[:6], 77.0) if r[2] == 3 else r for r in rows]) == expected
    assert estimates([]) == {}

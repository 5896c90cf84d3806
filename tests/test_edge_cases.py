"""Hand-worked cases at the edges: equal weights, clock changes, wide categories, changed inputs."""

import datetime as dt
from lotpanel.operators import profile
from lotpanel.operators.panel import scrape_preference


def test_density_of_equal_weights_is_null(spark):
    panel = spark.createDataFrame([("1141", 20.0)] * 3, "semester_code string, cutoff_weight double")
    rows = profile.weight_density(panel).collect()
    assert len(rows) == profile.DENSITY_POINTS and all(r.density is None and r.grid == 20 for r in rows)


def test_latest_scrape_wins_when_clocks_change(spark):
    rows = [(dt.datetime(2024, 3, 10, 2, 50), "a", 1), (dt.datetime(2024, 3, 10, 3, 10), "b", 1), (None, "c", 1)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = spark.createDataFrame(rows, "fetched_at timestamp_ntz, snapshot_file string, line_no int")
        assert [r.snapshot_file for r in table.orderBy(scrape_preference()).collect()] == ["b", "a", "c"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

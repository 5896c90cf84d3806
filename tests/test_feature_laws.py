"""Laws of the feature table: no leakage from the same or later periods, and results
independent of partitioning and input order."""

import pytest
from pyspark.sql import functions as F

from frames import assert_same
from lotpanel.operators.demand import demand_mart
from lotpanel.operators.features import feature_table
from lotpanel.operators.panel import history_rows
from lotpanel.sources.tables import read_table

LAGGED = ["prev_1_weight", "prev_2_weight", "avg_weight_3sem", "avg_weight_all", "weight_volatility",
          "semesters_offered", "weight_trend", "prev_1_oversub_ratio", "prev_2_oversub_ratio",
          "avg_oversub_ratio_3sem", "prev_1_remaining_spots", "demand_trend", "instructor_avg_cutoff",
          "instructor_course_count"]
CUT = "1101"


def features(spark, offers, sheet):
    return feature_table(history_rows(offers), demand_mart(sheet))


@pytest.fixture(scope="module")
def small(spark, sf_dir):
    return read_table(spark, sf_dir, "offer_rows"), read_table(spark, sf_dir, "enroll_sheet")


def test_later_rows_never_change_earlier_features(spark, small):
    offers, sheet = small
    base = features(spark, offers, sheet)
    # Weights and demand at and after the cut are overwritten with made-up values.
    code = F.btrim(F.col("semester_code"))
    changed_offers = offers.withColumn(
        "cutoff_weight", F.when(code >= CUT, F.lit("299")).otherwise(F.col("cutoff_weight")))
    changed_sheet = sheet.withColumn(
        "total_enrollment", F.when(code >= CUT, F.col("total_enrollment") * 7 + 3).otherwise(F.col("total_enrollment")))
    changed = features(spark, changed_offers, changed_sheet)
    cut_ordinal = base.filter(F.col("semester_code") == CUT).select("semester_ordinal").first()[0]
    cols = ["semester_code", "course_key"] + LAGGED
    before = base.filter(F.col("semester_ordinal") <= cut_ordinal).select(*cols)
    after = changed.filter(F.col("semester_ordinal") <= cut_ordinal).select(*cols)
    assert_same(after, before.toPandas(), ["semester_code", "course_key"])
    later = changed.filter(F.col("semester_ordinal") > cut_ordinal + 1).select("prev_1_weight").distinct().collect()
    assert {r.prev_1_weight for r in later} & {299.0}


def test_independent_of_partitioning_and_order(spark, small):
    offers, sheet = small
    a = features(spark, offers, sheet)
    expected = a.toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = features(spark, offers.orderBy(F.rand(5)).repartition(5), sheet.orderBy(F.rand(6)).repartition(3))
        assert_same(b, expected, ["semester_code", "course_key"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)

"""What the feature table costs as tables grow: shuffles of the panel."""

from pyspark.sql import functions as F

from frames import assert_same
from lotpanel.operators.demand import demand_mart, offer_demand_join
from lotpanel.operators.features import feature_inputs, feature_table, non_null_share, without_wording
from lotpanel.operators.panel import history_rows
from lotpanel.sources.tables import ENROLL_SHEET, OFFER_ROWS

KEYS = ["semester_code", "course_key"]


def made_up(spark):
    """Made-up scraped rows, one of them a later scrape, some without a course id, and their sheet."""
    offer = dict.fromkeys(OFFER_ROWS.fieldNames()) | {"semester_code": "1121", "snapshot_file": "a.html"}
    offers = [offer | {"course_id": c, "section": "", "target_unit": u, "cutoff_weight": w, "line_no": i}
              for i, (c, u, w) in enumerate([("01", "x", "3"), ("01", "x", "4"), ("01 ", "　y", "5"), (None, "x", "6"),
                                             (None, "y", "7"), ("02", None, "8")])]
    line = dict.fromkeys(ENROLL_SHEET.fieldNames()) | {"semester_code": "1121", "capacity_limit": 10, "total_enrollment": 5}
    sheet = [line | {"sheet_row": i, "course_id": c, "target_unit": u, "instructor": f"teacher {i}"}
             for i, (c, u) in enumerate([("01", "x"), ("01", "y"), ("02", None)])]
    return spark.createDataFrame(offers, OFFER_ROWS), spark.createDataFrame(sheet, ENROLL_SHEET)


def test_demand_join_needs_no_second_shuffle_of_the_panel(spark):
    offers, sheet = made_up(spark)
    joined = offer_demand_join(history_rows(offers, for_demand=True), demand_mart(sheet))
    plain = offer_demand_join(history_rows(offers), demand_mart(sheet))
    assert_same(joined.select(plain.columns), plain.toPandas(), KEYS)
    assert joined.where("instructor is not null").count() == 3
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        again = offer_demand_join(history_rows(offers, for_demand=True), demand_mart(sheet))
        plan = again._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2


def test_coverage_counts_what_the_feature_table_holds(spark):
    offers, sheet = made_up(spark)
    features = feature_table(history_rows(offers, for_demand=True), demand_mart(sheet)).toPandas()
    share = non_null_share(feature_inputs(history_rows(without_wording(offers), for_demand=True), demand_mart(sheet)))
    counted = {r["column_name"]: (r["non_null"], r["non_null_share"]) for r in share.collect()}
    assert counted == {c: (n, n / len(features)) for c, n in features.drop(columns=KEYS).count().items()}


def test_coverage_shuffles_no_column_that_is_only_counted(spark):
    offers, sheet = made_up(spark)
    named = offers.withColumn("course_name", F.lit("a made-up name"))
    assert without_wording(named).select("course_name").distinct().collect() == [("",)]
    share = non_null_share(feature_inputs(history_rows(named, for_demand=True), demand_mart(sheet)))
    plan = share._jdf.queryExecution().optimizedPlan().toString()
    windows = plan[plan.index("Window"):]
    assert "instructor" in windows and "course_name" not in windows.split("Relation")[0]

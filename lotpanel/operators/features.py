"""The feature table: panel rows with history, demand, instructor, slot and
category features; same-period demand values are not output (they would leak).

Plan shape: scraped rows are dealt out by the demand table's key, which serves both the
choice of the latest scrape and the demand join. The joined rows are staged while they
are narrow. Instructor statistics, computed on a compact per-period table, are attached
with one exchange on (instructor, period); then weight history, demand history and the
mean of an offering share one exchange and one sort on course_key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpanel.functions.clusters import dept_cluster
from lotpanel.functions.periods import decode
from lotpanel.functions.slots import is_prime_time, num_time_slots
from lotpanel.functions.text import ustrip
from lotpanel.operators.demand import offer_demand_join
from lotpanel.operators.history import add_demand_history, add_weight_history
from lotpanel.operators.panel import PANEL_COLUMNS
from lotpanel.operators.peers import instructor_prior_stats
from lotpanel.operators.tiers import add_course_avg, popularity_edges, tier_of
from lotpanel.session import stage

REQUIRED_TYPE = "必修"
MISSING_DOMAIN = "N/A"

FEATURE_COLUMNS = [
    "semester_code", "course_key", "semester_ordinal", "year_roc", "semester", "year_ad",
    "department", "course_id", "section", "course_name", "target_unit", "grade_level",
    "course_type", "credits", "cutoff_weight", "prev_1_weight", "prev_2_weight",
    "avg_weight_3sem", "avg_weight_all", "weight_volatility", "semesters_offered",
    "weight_trend", "is_required", "dept_cluster", "popularity_tier", "prev_1_oversub_ratio",
    "prev_2_oversub_ratio", "avg_oversub_ratio_3sem", "prev_1_remaining_spots", "demand_trend",
    "instructor_avg_cutoff", "instructor_course_count", "is_prime_time", "num_time_slots",
    "domain_category",
]

# What the feature table needs of the panel and of the demand table.
PANEL_INPUTS = [c for c in PANEL_COLUMNS if c != "fetched_at"]
DEMAND_INPUTS = ["instructor", "time_slots", "domain_category", "oversubscription_ratio", "remaining_spots"]

# Texts of scraped rows that are only passed on, or read by features that are never missing.
DESCRIPTIVE_TEXTS = ["department", "course_name", "course_type"]

# Same-period demand values that must never be model inputs.
SAME_PERIOD_COLUMNS = ["instructor", "time_slots", "oversubscription_ratio", "fill_rate",
                       "remaining_spots", "total_enrollment", "internal_enrollment", "matched"]


def attach_demand(history: DataFrame, demand: DataFrame | None) -> DataFrame:
    """Panel rows with their demand record; without demand input the columns are NULL."""
    if demand is not None:
        return offer_demand_join(history, demand)
    return history.select(
        "*", F.lit(0).alias("matched"),
        F.lit(None).cast("string").alias("instructor"),
        F.lit(None).cast("string").alias("time_slots"),
        F.lit(None).cast("string").alias("domain_category"),
        F.lit(None).cast("double").alias("oversubscription_ratio"),
        F.lit(None).cast("double").alias("fill_rate"),
        F.lit(None).cast("long").alias("remaining_spots"),
        F.lit(None).cast("long").alias("total_enrollment"))


def domain_or_missing(col: str = "domain_category") -> F.Column:
    d = ustrip(col)
    return F.when(d.isNull() | d.isin("", "nan"), F.lit(MISSING_DOMAIN)).otherwise(d)


def feature_table(history: DataFrame, demand: DataFrame | None) -> DataFrame:
    """Build the feature table from calendar panel rows and (optionally) demand rows."""
    return add_features(feature_inputs(history, demand))


def feature_inputs(history: DataFrame, demand: DataFrame | None, carried: tuple[str, ...] = ()) -> DataFrame:
    """Panel rows with what the features need of their demand record, staged.

    ``carried`` names further panel columns to keep for other uses of the staged rows.
    """
    slots = F.col("time_slots")
    j = attach_demand(history, demand).select(
        *PANEL_INPUTS, *carried, "instructor", domain_or_missing().alias("domain_category"), "oversubscription_ratio",
        "remaining_spots", is_prime_time(slots).alias("is_prime_time"), num_time_slots(slots).alias("num_time_slots"))
    return stage(j, "features")


def add_features(j: DataFrame) -> DataFrame:
    """The feature table of staged inputs, one row for each of them."""
    edges = popularity_edges(j)
    j = instructor_prior_stats(j).drop("instructor")
    j = add_course_avg(add_demand_history(add_weight_history(j)))
    j = j.withColumn("popularity_tier", tier_of(F.col("course_avg"), edges))
    year_roc, semester, year_ad = decode("semester_code")
    out = j.select(
        "*",
        year_roc.alias("year_roc"), semester.alias("semester"), year_ad.alias("year_ad"),
        F.coalesce(F.col("course_type") == REQUIRED_TYPE, F.lit(False)).cast("int").alias("is_required"),
        dept_cluster("department").alias("dept_cluster"),
    )
    return out.select(*FEATURE_COLUMNS)


def without_wording(scraped: DataFrame) -> DataFrame:
    """Scraped rows whose descriptive texts are emptied where they are present.

    The feature table of these rows has a value wherever that of the full rows has one, so its
    coverage is the same, and long names need not be shuffled and stored to be counted.
    """
    return scraped.withColumns({c: F.when(F.col(c).isNotNull(), F.lit("")) for c in DESCRIPTIVE_TEXTS})


def non_null_share(inputs: DataFrame) -> DataFrame:
    """Non-null share (0..1) of every feature column, one row per column.

    Columns that the feature table takes over from its ``inputs`` are counted there, so that only
    what the features themselves need is shuffled for them.
    """
    cols = [c for c in FEATURE_COLUMNS if c not in ("semester_code", "course_key")]
    taken, built = [c for c in cols if c in inputs.columns], [c for c in cols if c not in inputs.columns]
    wide = inputs.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in taken]).crossJoin(
        add_features(inputs).agg(*[F.count(c).alias(c) for c in built]))
    long = wide.unpivot("_n", cols, "column_name", "non_null")
    return long.select("column_name", "non_null",
                       F.try_divide(F.col("non_null").cast("double"), F.col("_n")).alias("non_null_share"))

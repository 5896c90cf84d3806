"""The demand table built from enrollment sheets, and its join to the panel.

One demand row per (semester_code, course_id, target_unit): extra sections of an
offering share it, so the panel join is many-to-one on those three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpanel.functions import sqltext as q
from lotpanel.functions.text import strip_or_empty, ustrip
from lotpanel.operators.quantiles import exact_quantiles
from lotpanel.session import materialize

DEMAND_KEY = ["semester_code", "course_id", "target_unit"]
DEMAND_COLUMNS = ["semester_code", "course_id", "section", "target_unit", "domain_category",
                  "instructor", "time_slots", "internal_enrollment", "total_enrollment",
                  "capacity_limit", "lottery_capacity", "remaining_spots", "min_enrollment",
                  "oversubscription_ratio", "fill_rate", "is_oversubscribed"]

# What the panel takes from the demand table.
JOINED_COLUMNS = ["instructor", "time_slots", "domain_category", "oversubscription_ratio", "fill_rate",
                  "remaining_spots", "total_enrollment"]

# Sheet headers that differ from the demand-table names.
SHEET_RENAMES = {
    "enroll_department": "department",
    "enroll_course_name": "course_name",
    "enroll_grade_level": "grade_level",
    "enroll_credits": "credits",
    "enroll_course_type": "course_type",
}


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Renamed, stripped sheet rows with ratios and flag, before filter and dedup."""
    s = sheet.withColumnsRenamed(SHEET_RENAMES)
    lottery = F.col("lottery_capacity")
    limit = F.col("capacity_limit")
    effective = F.when(lottery > 0, lottery).otherwise(limit)
    total = F.col("total_enrollment").cast("double")
    return s.select(
        "sheet_row",
        ustrip("semester_code").alias("semester_code"),
        ustrip("course_id").alias("course_id"),
        strip_or_empty("section").alias("section"),
        strip_or_empty("target_unit").alias("target_unit"),
        F.coalesce(ustrip("domain_category"), F.lit("N/A")).alias("domain_category"),
        strip_or_empty("instructor").alias("instructor"),
        strip_or_empty("time_slots").alias("time_slots"),
        "internal_enrollment", "total_enrollment", "capacity_limit", "lottery_capacity",
        "remaining_spots", "min_enrollment",
        F.try_divide(total, effective.cast("double")).alias("oversubscription_ratio"),
        F.try_divide(total, limit.cast("double")).alias("fill_rate"),
        F.coalesce(F.col("remaining_spots") == 0, F.lit(False)).cast("int").alias("is_oversubscribed"),
    )


def demand_mart(sheet: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Held offerings (capacity > 0), first sheet line per (period, course id, unit).

    ``columns`` limits what is carried besides the key.
    """
    held = clean_sheet(sheet).filter(F.col("capacity_limit") > 0)
    wanted = [c for c in DEMAND_COLUMNS if columns is None or c in DEMAND_KEY or c in columns]
    payload = [c for c in wanted if c not in DEMAND_KEY]
    first = held.groupBy(*DEMAND_KEY).agg(F.min_by(F.struct(*payload), F.col("sheet_row")).alias("r"))
    return first.select(*[F.col(c) if c in DEMAND_KEY else F.col(f"r.{c}").alias(c)
                          for c in wanted])


def demand_mart_counts(sheet: DataFrame) -> DataFrame:
    """sheet_rows, removed_by_capacity, removed_by_dedup and kept rows, as one row."""
    c = clean_sheet(sheet)
    held = c.filter(F.col("capacity_limit") > 0)
    kept = held.select(*DEMAND_KEY).distinct()
    n_held = held.select(F.count(F.lit(1))).scalar()
    n_kept = kept.select(F.count(F.lit(1))).scalar()
    base = c.agg(F.count(F.lit(1)).alias("sheet_rows"),
                 F.count_if(~F.coalesce(F.col("capacity_limit") > 0, F.lit(False))).alias("removed_by_capacity"))
    return base.select("*", (n_held - n_kept).alias("removed_by_dedup"), n_kept.alias("kept"))


def demand_period_counts(sheet: DataFrame) -> DataFrame:
    """Per period: rows kept, oversubscribed count, mean ratio, median fill, sheet rows."""
    mart = materialize(demand_mart(sheet))
    counts = mart.groupBy("semester_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_oversubscribed") == 1).alias("oversubscribed"),
        F.avg("oversubscription_ratio").alias("mean_ratio"))
    med = exact_quantiles(mart, "fill_rate", [0.5], ["median_fill"], ["semester_code"])
    mart = counts.join(med, "semester_code", "left")
    raw = sheet.groupBy(ustrip("semester_code").alias("semester_code")).agg(
        F.count(F.lit(1)).alias("sheet_rows"))
    return mart.join(raw, "semester_code", "left").select(
        "semester_code", "rows", "oversubscribed", "mean_ratio", "median_fill", "sheet_rows")


def offer_demand_join(panel: DataFrame, demand: DataFrame) -> DataFrame:
    """Left-join each panel row to its demand row; ``matched`` flags a hit."""
    unit = "demand_unit" if "demand_unit" in panel.columns else "target_unit"
    d = demand.select("semester_code", "course_id", F.col("target_unit").alias(unit), F.lit(1).alias("matched"),
                      *[c for c in JOINED_COLUMNS if c in demand.columns])
    j = panel.join(d, ["semester_code", "course_id", unit], "left").drop("demand_unit")
    return j.withColumn("matched", F.coalesce(F.col("matched"), F.lit(0)))


def join_match_counts(joined: DataFrame) -> DataFrame:
    """matched and total rows of a panel-to-demand join, as one row."""
    return joined.agg(F.sum("matched").cast("long").alias("matched"),
                      F.count(F.lit(1)).alias("total"))


# --- SQL statements of the same results (DuckDB), used as test oracles -------------

CLEAN_SHEET_SQL = f"""
SELECT sheet_row,
       {q.strip('semester_code')} AS semester_code,
       {q.strip('course_id')} AS course_id,
       coalesce({q.strip('section')}, '') AS section,
       coalesce({q.strip('target_unit')}, '') AS target_unit,
       coalesce({q.strip('domain_category')}, 'N/A') AS domain_category,
       coalesce({q.strip('instructor')}, '') AS instructor,
       coalesce({q.strip('time_slots')}, '') AS time_slots,
       internal_enrollment, total_enrollment, capacity_limit, lottery_capacity,
       remaining_spots, min_enrollment,
       total_enrollment::DOUBLE / (CASE WHEN lottery_capacity > 0 THEN lottery_capacity
                                        ELSE capacity_limit END) AS oversubscription_ratio,
       total_enrollment::DOUBLE / capacity_limit AS fill_rate,
       CASE WHEN remaining_spots = 0 THEN 1 ELSE 0 END AS is_oversubscribed
FROM enroll_sheet
"""

DEMAND_MART_SQL = f"""
SELECT {', '.join(DEMAND_COLUMNS)} FROM ({CLEAN_SHEET_SQL})
WHERE capacity_limit > 0
QUALIFY row_number() OVER (PARTITION BY semester_code, course_id, target_unit ORDER BY sheet_row) = 1
"""

DEMAND_PERIOD_COUNTS_SQL = f"""
WITH m AS ({DEMAND_MART_SQL}),
r AS (SELECT {q.strip('semester_code')} AS semester_code, count(*) AS sheet_rows
      FROM enroll_sheet GROUP BY 1)
SELECT m.semester_code, count(*) AS rows, count(*) FILTER (WHERE is_oversubscribed = 1) AS oversubscribed,
       avg(oversubscription_ratio) AS mean_ratio, quantile_cont(fill_rate, 0.5) AS median_fill,
       any_value(r.sheet_rows) AS sheet_rows
FROM m LEFT JOIN r ON m.semester_code IS NOT DISTINCT FROM r.semester_code
GROUP BY m.semester_code
"""

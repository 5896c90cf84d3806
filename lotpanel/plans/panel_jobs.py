"""Jobs that build the panel, demand and feature tables and their single features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpanel.functions import sqltext as q
from lotpanel.functions.clusters import dept_cluster
from lotpanel.functions.periods import decode, ordinal_of
from lotpanel.functions.slots import is_prime_time, num_time_slots
from lotpanel.functions.text import ustrip
from lotpanel.operators import demand as dm
from lotpanel.operators import panel as pn
from lotpanel.operators.demand import CLEAN_SHEET_SQL, DEMAND_MART_SQL
from lotpanel.operators.features import (DEMAND_INPUTS, PANEL_INPUTS, attach_demand, feature_inputs, feature_table,
                                         non_null_share, without_wording)
from lotpanel.operators.history import add_demand_history, add_weight_history
from lotpanel.operators.new_offerings import estimate_errors, estimate_new_offerings
from lotpanel.operators.panel import CLEAN_ROWS_SQL, HISTORY_ROWS_SQL, OFFER_CLEAN_SQL
from lotpanel.operators.peers import instructor_history as instructor_history_of
from lotpanel.operators.peers import instructor_prior_stats
from lotpanel.operators.tiers import add_popularity_tier
from lotpanel.session import materialize
from lotpanel.sources.tables import read_table


def offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offer_rows")


def sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "enroll_sheet")


# Column sets carried by jobs that need only part of the panel.
WEIGHT_COLUMNS = ["semester_ordinal", "cutoff_weight"]
DEMAND_JOIN_COLUMNS = WEIGHT_COLUMNS + ["course_id", "target_unit"]


def panel(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One typed row per (semester_code, course_key), latest scrape winning."""
    return pn.offer_panel(offers(spark, base_dir), columns)


def history(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Panel rows on the calendar: the rows every history feature is defined over."""
    return pn.history_rows(offers(spark, base_dir), columns)


def demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.demand_mart(sheet(spark, base_dir))


def offer_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel(spark, base_dir)


def offer_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.offer_corrections(offers(spark, base_dir))


def period_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stripped codes with ROC year, half, calendar year, ordinal and row count."""
    code = ustrip("semester_code")
    counts = offers(spark, base_dir).groupBy(code.alias("semester_code")).agg(
        F.count(F.lit(1)).alias("rows"))
    year_roc, semester, year_ad = decode("semester_code")
    return counts.select("semester_code", year_roc.alias("year_roc"), semester.alias("semester"),
                         year_ad.alias("year_ad"), ordinal_of("semester_code").alias("semester_ordinal"),
                         "rows")


def dept_cluster_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stripped departments with their cluster and row count."""
    counts = offers(spark, base_dir).groupBy(ustrip("department").alias("department")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select("department", dept_cluster("department").alias("dept_cluster"), "rows")


def demand_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand(spark, base_dir)


def demand_period_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.demand_period_counts(sheet(spark, base_dir))


def offer_demand_join(spark: SparkSession, base_dir: str) -> DataFrame:
    j = dm.offer_demand_join(panel(spark, base_dir, DEMAND_JOIN_COLUMNS), demand(spark, base_dir))
    return j.select("semester_code", "course_key", "matched", "instructor", "time_slots",
                    "domain_category", "oversubscription_ratio", "fill_rate", "remaining_spots",
                    "total_enrollment")


def weight_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    h = add_weight_history(history(spark, base_dir, WEIGHT_COLUMNS))
    return h.select("semester_code", "course_key", "semester_ordinal", "prev_1_weight", "prev_2_weight")


def rolling_history_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    h = add_weight_history(history(spark, base_dir, WEIGHT_COLUMNS))
    return h.select("semester_code", "course_key", "avg_weight_3sem", "avg_weight_all",
                    "weight_volatility", "semesters_offered")


def weight_trend_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    h = add_weight_history(history(spark, base_dir, WEIGHT_COLUMNS))
    return h.select("semester_code", "course_key", "weight_trend")


def demand_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    j = add_demand_history(attach_demand(history(spark, base_dir, DEMAND_JOIN_COLUMNS), demand(spark, base_dir)))
    return j.select("semester_code", "course_key", "prev_1_oversub_ratio", "prev_2_oversub_ratio",
                    "avg_oversub_ratio_3sem", "prev_1_remaining_spots", "demand_trend")


def instructor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    joined = materialize(attach_demand(history(spark, base_dir, DEMAND_JOIN_COLUMNS), demand(spark, base_dir)))
    j = instructor_prior_stats(joined)
    inst = ustrip("instructor")
    return j.select("semester_code", "course_key", F.when(inst != "", inst).alias("instructor"),
                    "instructor_avg_cutoff", "instructor_course_count")


def instructor_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instructor and semester: offerings, mean weight, distinct offerings so far
    and the mean weight over earlier semesters."""
    joined = attach_demand(history(spark, base_dir, DEMAND_JOIN_COLUMNS), demand(spark, base_dir))
    return instructor_history_of(joined)


def popularity_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    t = add_popularity_tier(history(spark, base_dir, WEIGHT_COLUMNS))
    return t.select("semester_code", "course_key", "course_avg", "popularity_tier")


def time_slot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    j = dm.offer_demand_join(panel(spark, base_dir, DEMAND_JOIN_COLUMNS), demand(spark, base_dir))
    return j.select("semester_code", "course_key",
                    num_time_slots(F.col("time_slots")).alias("num_time_slots"),
                    is_prime_time(F.col("time_slots")).alias("is_prime_time"))


def feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full leakage-safe feature table."""
    return feature_table(*feature_sources(offers(spark, base_dir), sheet(spark, base_dir)))


def feature_sources(scraped: DataFrame, enrollment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Panel and demand rows with the columns that the feature table needs."""
    return (pn.history_rows(scraped, PANEL_INPUTS, for_demand=True), dm.demand_mart(enrollment, DEMAND_INPUTS))


def offer_clean_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counters of one cleaning run: raw rows, exact repeats, superseded scrapes, panel rows."""
    return pn.offer_clean_counts(offers(spark, base_dir))


def demand_mart_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counters of one demand build: sheet rows, removed by capacity and by deduplication."""
    return dm.demand_mart_counts(sheet(spark, base_dir))


def offer_demand_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched and total panel rows of the panel-to-demand join."""
    return dm.join_match_counts(dm.offer_demand_join(panel(spark, base_dir, DEMAND_JOIN_COLUMNS),
                                                     demand(spark, base_dir)))


def feature_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null count and share of every feature-table column."""
    sources = feature_sources(without_wording(offers(spark, base_dir)), sheet(spark, base_dir))
    return non_null_share(feature_inputs(*sources))


def new_offering_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight to expect for every first-time offering, from related offerings of earlier semesters."""
    return estimate_new_offerings(feature_mart(spark, base_dir)).drop("overall")


def new_offering_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error of those weights per basis, next to that of the overall median."""
    return estimate_errors(estimate_new_offerings(feature_mart(spark, base_dir)))


def feature_mart_without_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table when no enrollment sheet is available."""
    return feature_table(history(spark, base_dir), None)

# --- SQL statements of the same results (DuckDB), used as test oracles -------------


PERIOD_DECODE_SQL = f"""
SELECT semester_code,
       CASE WHEN regexp_matches(semester_code, '^[0-9]{{4}}$') THEN CAST(substr(semester_code, 1, 3) AS INT) END AS year_roc,
       CASE WHEN regexp_matches(semester_code, '^[0-9]{{4}}$') THEN CAST(substr(semester_code, 4, 1) AS INT) END AS semester,
       CASE WHEN regexp_matches(semester_code, '^[0-9]{{4}}$') THEN CAST(substr(semester_code, 1, 3) AS INT) + 1911 END AS year_ad,
       {q.ordinal('semester_code')} AS semester_ordinal,
       count(*) AS rows
FROM (SELECT {q.strip('semester_code')} AS semester_code FROM offer_rows)
GROUP BY semester_code
"""

DEPT_CLUSTER_SQL = f"""
SELECT department, {q.cluster('department')} AS dept_cluster, count(*) AS rows
FROM (SELECT {q.strip('department')} AS department FROM offer_rows)
GROUP BY department
"""

OFFER_DEMAND_JOIN_SQL = f"""
WITH p AS ({OFFER_CLEAN_SQL}), d AS ({DEMAND_MART_SQL})
SELECT p.semester_code, p.course_key, CASE WHEN d.course_id IS NULL THEN 0 ELSE 1 END AS matched,
       d.instructor, d.time_slots, d.domain_category, d.oversubscription_ratio, d.fill_rate,
       d.remaining_spots, d.total_enrollment
FROM p LEFT JOIN d ON p.semester_code = d.semester_code AND p.course_id = d.course_id
                  AND p.target_unit = d.target_unit
"""

WEIGHT_HISTORY_SQL = f"""
WITH p AS ({HISTORY_ROWS_SQL}),
pos AS (SELECT *, row_number() OVER (PARTITION BY course_key ORDER BY semester_ordinal, semester_code) AS semesters_offered FROM p)
SELECT semester_code, course_key, semester_ordinal, semesters_offered,
       lag(cutoff_weight, 1) OVER w AS prev_1_weight,
       lag(cutoff_weight, 2) OVER w AS prev_2_weight,
       avg(cutoff_weight) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg_weight_3sem,
       avg(cutoff_weight) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_weight_all,
       stddev_samp(cutoff_weight) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS weight_volatility,
       CASE WHEN regr_count(cutoff_weight, semesters_offered) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) >= 2
            THEN regr_slope(cutoff_weight, semesters_offered) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS weight_trend
FROM pos
WINDOW w AS (PARTITION BY course_key ORDER BY semester_ordinal, semester_code)
"""

WEIGHT_LAGS_SQL = f"SELECT semester_code, course_key, semester_ordinal, prev_1_weight, prev_2_weight FROM ({WEIGHT_HISTORY_SQL})"
ROLLING_HISTORY_STATS_SQL = f"""SELECT semester_code, course_key, avg_weight_3sem, avg_weight_all,
  weight_volatility, semesters_offered FROM ({WEIGHT_HISTORY_SQL})"""
WEIGHT_TREND_SLOPE_SQL = f"SELECT semester_code, course_key, weight_trend FROM ({WEIGHT_HISTORY_SQL})"

JOINED_HISTORY_SQL = f"SELECT * FROM ({OFFER_DEMAND_JOIN_SQL}) j JOIN ({HISTORY_ROWS_SQL}) h USING (semester_code, course_key)"

DEMAND_HISTORY_SQL = f"""
WITH r AS ({JOINED_HISTORY_SQL}),
pos AS (SELECT *, row_number() OVER (PARTITION BY course_key ORDER BY semester_ordinal, semester_code) AS n FROM r)
SELECT semester_code, course_key,
       lag(oversubscription_ratio, 1) OVER w AS prev_1_oversub_ratio,
       lag(oversubscription_ratio, 2) OVER w AS prev_2_oversub_ratio,
       avg(oversubscription_ratio) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg_oversub_ratio_3sem,
       lag(remaining_spots, 1) OVER w AS prev_1_remaining_spots,
       CASE WHEN regr_count(oversubscription_ratio, n) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) >= 2
            THEN regr_slope(oversubscription_ratio, n) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS demand_trend
FROM pos
WINDOW w AS (PARTITION BY course_key ORDER BY semester_ordinal, semester_code)
"""

INSTRUCTOR_PRIOR_STATS_SQL = f"""
WITH r AS (SELECT semester_code, course_key, semester_ordinal, cutoff_weight,
                  nullif({q.strip('instructor')}, '') AS inst FROM ({JOINED_HISTORY_SQL}))
SELECT a.semester_code, a.course_key, a.inst AS instructor,
       avg(b.cutoff_weight) AS instructor_avg_cutoff,
       CASE WHEN count(b.course_key) > 0 THEN count(DISTINCT b.course_key) END AS instructor_course_count
FROM r a LEFT JOIN r b ON a.inst = b.inst AND b.semester_ordinal < a.semester_ordinal
GROUP BY a.semester_code, a.course_key, a.inst
"""

INSTRUCTOR_HISTORY_SQL = f"""
WITH r AS (SELECT semester_code, course_key, semester_ordinal, cutoff_weight,
                  nullif({q.strip('instructor')}, '') AS inst FROM ({JOINED_HISTORY_SQL})),
p AS (SELECT inst, semester_code, semester_ordinal, count(*) AS offerings, avg(cutoff_weight) AS mean_weight
      FROM r WHERE inst IS NOT NULL GROUP BY inst, semester_code, semester_ordinal)
SELECT p.inst AS instructor, p.semester_code, p.semester_ordinal, p.offerings, p.mean_weight,
       (SELECT count(DISTINCT course_key) FROM r b WHERE b.inst = p.inst AND b.semester_ordinal <= p.semester_ordinal)
         AS courses_so_far,
       (SELECT avg(cutoff_weight) FROM r b WHERE b.inst = p.inst AND b.semester_ordinal < p.semester_ordinal)
         AS prior_mean_weight
FROM p
"""

POPULARITY_TIER_SQL = f"""
WITH p AS ({HISTORY_ROWS_SQL}),
a AS (SELECT semester_code, course_key, avg(cutoff_weight) OVER (PARTITION BY course_key) AS course_avg FROM p),
qs AS (SELECT quantile_cont(course_avg, [0.25, 0.5, 0.75]) AS q FROM a)
SELECT semester_code, course_key, course_avg,
       CASE WHEN course_avg IS NULL THEN NULL WHEN course_avg <= q[1] THEN 'low'
            WHEN course_avg <= q[2] THEN 'medium' WHEN course_avg <= q[3] THEN 'high'
            ELSE 'very_high' END AS popularity_tier
FROM a, qs
"""

TIME_SLOT_FEATURES_SQL = f"""
SELECT semester_code, course_key,
       CASE WHEN time_slots IS NULL OR {q.strip('time_slots')} IN ('', 'nan') THEN NULL
            ELSE len(string_split(time_slots, ',')) END AS num_time_slots,
       CASE WHEN time_slots IS NULL OR {q.strip('time_slots')} IN ('', 'nan') THEN NULL
            ELSE CAST(len(list_filter(string_split(time_slots, ','),
                      lambda x: regexp_matches({q.strip('x')}, '^[1-5]0[1-4]$'))) > 0 AS INT) END AS is_prime_time
FROM ({OFFER_DEMAND_JOIN_SQL})
"""

FEATURE_MART_SQL = f"""
WITH h AS ({HISTORY_ROWS_SQL}),
j AS ({OFFER_DEMAND_JOIN_SQL}),
wh AS ({WEIGHT_HISTORY_SQL}),
dh AS ({DEMAND_HISTORY_SQL}),
ip AS ({INSTRUCTOR_PRIOR_STATS_SQL}),
pt AS ({POPULARITY_TIER_SQL}),
ts AS ({TIME_SLOT_FEATURES_SQL})
SELECT h.semester_code, h.course_key, h.semester_ordinal,
       CAST(substr(h.semester_code, 1, 3) AS INT) AS year_roc,
       CAST(substr(h.semester_code, 4, 1) AS INT) AS semester,
       CAST(substr(h.semester_code, 1, 3) AS INT) + 1911 AS year_ad,
       h.department, h.course_id, h.section, h.course_name, h.target_unit, h.grade_level,
       h.course_type, h.credits, h.cutoff_weight,
       wh.prev_1_weight, wh.prev_2_weight, wh.avg_weight_3sem, wh.avg_weight_all,
       wh.weight_volatility, wh.semesters_offered, wh.weight_trend,
       CASE WHEN h.course_type = '必修' THEN 1 ELSE 0 END AS is_required,
       {q.cluster('h.department')} AS dept_cluster,
       pt.popularity_tier,
       dh.prev_1_oversub_ratio, dh.prev_2_oversub_ratio, dh.avg_oversub_ratio_3sem,
       dh.prev_1_remaining_spots, dh.demand_trend,
       ip.instructor_avg_cutoff, ip.instructor_course_count,
       ts.is_prime_time, ts.num_time_slots,
       CASE WHEN j.domain_category IS NULL OR {q.strip('j.domain_category')} IN ('', 'nan') THEN 'N/A'
            ELSE {q.strip('j.domain_category')} END AS domain_category
FROM h JOIN j USING (semester_code, course_key) JOIN wh USING (semester_code, course_key)
     JOIN dh USING (semester_code, course_key) JOIN ip USING (semester_code, course_key)
     JOIN pt USING (semester_code, course_key) JOIN ts USING (semester_code, course_key)
"""

OFFER_CLEAN_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM offer_rows) AS raw_rows,
       (SELECT count(*) FROM offer_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offer_rows)) AS exact_repeats,
       (SELECT count(*) FROM ({CLEAN_ROWS_SQL})) - (SELECT count(*) FROM ({OFFER_CLEAN_SQL})) AS superseded,
       (SELECT count(*) FROM ({OFFER_CLEAN_SQL})) AS panel_rows
"""

DEMAND_MART_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM enroll_sheet) AS sheet_rows,
       (SELECT count(*) FROM enroll_sheet WHERE NOT coalesce(capacity_limit > 0, false)) AS removed_by_capacity,
       (SELECT count(*) FROM ({CLEAN_SHEET_SQL}) WHERE capacity_limit > 0) - (SELECT count(*) FROM ({DEMAND_MART_SQL}))
         AS removed_by_dedup,
       (SELECT count(*) FROM ({DEMAND_MART_SQL})) AS kept
"""

OFFER_DEMAND_MATCH_COUNTS_SQL = f"SELECT sum(matched) AS matched, count(*) AS total FROM ({OFFER_DEMAND_JOIN_SQL})"

_NEW_OFFERINGS_SQL = f"""
WITH f AS MATERIALIZED ({FEATURE_MART_SQL}),
k AS (SELECT DISTINCT course_id, semester_ordinal FROM f WHERE semesters_offered = 1),
c AS (SELECT k.course_id, k.semester_ordinal, avg(b.cutoff_weight) AS of_course
      FROM k JOIN f b ON b.course_id = k.course_id AND b.semester_ordinal < k.semester_ordinal GROUP BY ALL),
o AS (SELECT k.semester_ordinal, quantile_cont(b.cutoff_weight, 0.5) AS overall
      FROM (SELECT DISTINCT semester_ordinal FROM k) k JOIN f b ON b.semester_ordinal < k.semester_ordinal GROUP BY ALL)
SELECT semester_code, course_key, coalesce(of_course, instructor_avg_cutoff, overall) AS estimate,
       CASE WHEN of_course IS NOT NULL THEN 'course' WHEN instructor_avg_cutoff IS NOT NULL THEN 'instructor'
            WHEN overall IS NOT NULL THEN 'overall' END AS basis, cutoff_weight, overall
FROM f LEFT JOIN c USING (course_id, semester_ordinal) LEFT JOIN o USING (semester_ordinal)
WHERE semesters_offered = 1
"""
NEW_OFFERING_WEIGHTS_SQL = f"SELECT * EXCLUDE (overall) FROM ({_NEW_OFFERINGS_SQL})"
NEW_OFFERING_ERRORS_SQL = f"""
SELECT basis, count(*) AS n, avg(abs(estimate - cutoff_weight)) AS mae, avg(abs(overall - cutoff_weight)) AS overall_mae
FROM ({_NEW_OFFERINGS_SQL}) WHERE basis IS NOT NULL AND cutoff_weight IS NOT NULL GROUP BY basis
"""

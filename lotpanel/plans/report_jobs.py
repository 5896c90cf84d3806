"""Exploratory report jobs over the offerings panel: summary figures, chart data,
rankings of the latest period and the statistics page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpanel.functions import sqltext as q
from lotpanel.functions.periods import CALENDAR, LATEST_CODE
from lotpanel.functions.stats import ranked
from lotpanel.operators import profile as pf
from lotpanel.operators.demand import DEMAND_MART_SQL
from lotpanel.operators.history import add_weight_history
from lotpanel.operators.longform import as_long, stack
from lotpanel.operators.panel import HISTORY_ROWS_SQL, OFFER_CLEAN_SQL
from lotpanel.plans.panel_jobs import WEIGHT_HISTORY_SQL, demand, history, panel
from lotpanel.session import materialize


def with_required_and_position(rows: DataFrame) -> DataFrame:
    """History rows with is_required and their position in the entity history."""
    h = add_weight_history(rows)
    return h.withColumn("is_required", F.coalesce(F.col("course_type") == "必修", F.lit(False)).cast("int"))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.dataset_overview(panel(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.column_profile(panel(spark, base_dir))


def target_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.target_summary(panel(spark, base_dir))


def period_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.period_stats(history(spark, base_dir))


def top_courses_by_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.top_courses_by_weight(panel(spark, base_dir))


def most_volatile_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.most_volatile_courses(panel(spark, base_dir))


def cluster_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.cluster_stats(panel(spark, base_dir))


def cluster_period_std(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.cluster_period_std(panel(spark, base_dir))


def top_name_period_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.top_name_period_max(panel(spark, base_dir))


def weight_by_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.weight_by_credits(panel(spark, base_dir))


def weight_by_course_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.weight_by_course_type(panel(spark, base_dir))


def period_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.period_growth(history(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.correlation_matrix(with_required_and_position(history(spark, base_dir)))


def lag_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.lag_correlation(add_weight_history(history(spark, base_dir)))


def early_recent_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.early_recent_shift(panel(spark, base_dir))


def name_period_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.name_period_pivot(history(spark, base_dir))


def cluster_recent_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.cluster_recent_pivot(panel(spark, base_dir))


def weight_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.weight_histogram(panel(spark, base_dir))


def weight_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.weight_density(panel(spark, base_dir))


def weight_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.weight_frequency(panel(spark, base_dir))


def approx_weight_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.approx_weight_quantiles(panel(spark, base_dir))


def approx_distinct_per_period(spark: SparkSession, base_dir: str) -> DataFrame:
    p = panel(spark, base_dir, ["course_id"])
    both = pf.approx_distinct(p, "semester_code", ["course_key", "course_id"])
    d = demand(spark, base_dir).filter(F.col("instructor") != "").select("semester_code", "instructor")
    inst = pf.approx_distinct(d, "semester_code", ["instructor"])
    out = both.join(inst, "semester_code", "left")
    return out.select("semester_code", F.col("course_key").alias("keys"), F.col("course_id").alias("courses"),
                      F.coalesce(F.col("instructor"), F.lit(0)).cast("long").alias("instructors"))


def latest_with_trend(spark: SparkSession, base_dir: str, code: str = LATEST_CODE) -> DataFrame:
    return add_weight_history(history(spark, base_dir)).filter(F.col("semester_code") == code)


def rising_falling_courses(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return rising_falling_from(latest_with_trend(spark, base_dir), k)


def rising_falling_from(latest: DataFrame, k: int = 10) -> DataFrame:
    rows = latest.filter(F.col("weight_trend").isNotNull())
    cols = ["list", "rank", "course_key", "course_name", "weight_trend", "cutoff_weight"]
    up = ranked(rows, [F.col("weight_trend").desc(), F.col("course_key").asc()], k).withColumn("list", F.lit("rising"))
    down = ranked(rows, [F.col("weight_trend").asc(), F.col("course_key").asc()], k).withColumn("list", F.lit("falling"))
    return up.select(*cols).unionByName(down.select(*cols))


def top_latest_period(spark: SparkSession, base_dir: str, k: int = 20, code: str = LATEST_CODE) -> DataFrame:
    return top_latest_from(panel(spark, base_dir), k, code)


def top_latest_from(panel_rows: DataFrame, k: int = 20, code: str = LATEST_CODE) -> DataFrame:
    rows = pf.with_cluster(panel_rows).filter(
        (F.col("semester_code") == code) & F.col("cutoff_weight").isNotNull())
    top = ranked(rows, [F.col("cutoff_weight").desc(), F.col("course_key").asc()], k)
    return top.select("rank", "course_key", "course_name", "course_id", "dept_cluster", "credits", "cutoff_weight")


def stored_panel(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The panel computed once (checkpointed) and its calendar rows, for reports that
    read it many times."""
    p = materialize(panel(spark, base_dir))
    return p, p.filter(F.col("semester_ordinal").isNotNull())


def eda_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numbers of the exploratory summary report, as one long table."""
    p, h = stored_panel(spark, base_dir)
    lags = add_weight_history(h)
    parts = [
        as_long(pf.dataset_overview(p), "overview", [], ["rows", "course_ids", "course_keys", "semesters"],
                ["first_semester", "last_semester"]),
        as_long(pf.target_summary(p), "target", [], ["rows", "n", "mean", "median", "std", "min", "max",
                                                      "zero_count", "positive_count", "zero_share", "positive_share"]),
        as_long(pf.period_stats(h), "per_period", ["semester_code"], ["n", "mean", "median", "max"]),
        as_long(pf.top_courses_by_weight(p, 15), "top_courses", ["rank", "course_id", "course_name"],
                ["avg_weight", "max_weight", "n"]),
        as_long(pf.most_volatile_courses(p), "volatile_courses", ["rank", "course_id", "course_name"],
                ["std", "n", "mean"]),
        as_long(pf.cluster_stats(p), "clusters", ["dept_cluster"], ["n", "mean", "std"]),
        as_long(pf.lag_correlation(lags), "lag_correlation", [], ["pairs", "corr"]),
        as_long(pf.early_recent_shift(p), "trend", [], ["early_mean", "recent_mean"], ["direction"]),
    ]
    return stack(parts)


def chart_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data behind the seven exploratory charts, as one long table."""
    p, h = stored_panel(spark, base_dir)
    hist = pf.weight_histogram(p)
    parts = [
        as_long(hist, "distribution_histogram", ["bin"], ["lower", "upper", "count", "mean", "median"]),
        as_long(pf.weight_density(p), "distribution_density", ["k"], ["grid", "density"]),
        as_long(pf.period_stats(h), "period_trend", ["semester_code"], ["n", "mean", "median", "q25", "q75"]),
        as_long(pf.top_name_period_max(p), "top_name_trend", ["course_name", "semester_ordinal"], ["max_weight"]),
        as_long(pf.top_courses_by_weight(p), "top_courses", ["rank", "course_id", "course_name"],
                ["avg_weight", "max_weight", "n"]),
        as_long(pf.correlation_matrix(with_required_and_position(h)), "correlations", ["var_a", "var_b"],
                ["corr", "n"]),
        as_long(pf.weight_by_credits(p), "by_credits", ["credits"], ["mean", "std", "n"]),
        as_long(pf.weight_by_course_type(p), "by_course_type", ["course_type"],
                ["n", "mean", "std", "min", "q25", "median", "q75", "max"]),
        as_long(pf.cluster_stats(p).filter("chart_ok"), "cluster_volatility", ["dept_cluster"], ["n", "mean", "std"]),
        as_long(pf.cluster_period_std(p), "cluster_period_std", ["dept_cluster", "semester_ordinal"], ["std", "n"]),
        as_long(pf.period_growth(h), "growth", ["semester_ordinal", "semester_code"], ["n_rows", "n_courses"]),
        as_long(pf.name_period_pivot(h), "heatmap", ["course_name", "row_order"],
                ["row_mean"] + [f"p{c}" for c in CALENDAR]),
    ]
    return stack(parts)


def statistics_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statistics page: cluster-by-period pivot, latest top list, rising and
    falling lists, value frequencies with their summary line."""
    p, h = stored_panel(spark, base_dir)
    recent = [pf.recent_column(c) for c in pf.RECENT_CODES]
    latest = add_weight_history(h).filter(F.col("semester_code") == LATEST_CODE)
    parts = [
        as_long(pf.cluster_recent_pivot(p), "cluster_recent", ["dept_cluster"], recent),
        as_long(top_latest_from(p), "top_latest", ["rank", "course_key", "course_name"],
                ["cutoff_weight", "credits"], ["dept_cluster"]),
        as_long(rising_falling_from(latest), "rising_falling", ["list", "rank", "course_key"],
                ["weight_trend", "cutoff_weight"]),
        as_long(pf.weight_frequency(p), "frequency", ["cutoff_weight"],
                ["count", "rows", "mean", "median", "std", "max", "zero_share"]),
    ]
    return stack(parts)


# --- SQL statements of the same results (DuckDB), used as test oracles -------------

P = f"({OFFER_CLEAN_SQL})"
H = f"({HISTORY_ROWS_SQL})"

DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT course_id) AS course_ids, count(DISTINCT course_key) AS course_keys,
       count(DISTINCT semester_code) AS semesters, min(semester_code) AS first_semester,
       max(semester_code) AS last_semester FROM {P}
"""

COLUMN_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, 100.0 * count({c}) / count(*) AS non_null_pct FROM {P}"
    for c in pf.PANEL_PROFILE_COLUMNS) + ")"

TARGET_SUMMARY_SQL = f"""
SELECT count(*) AS rows, count(cutoff_weight) AS n, avg(cutoff_weight) AS mean,
       quantile_cont(cutoff_weight, 0.5) AS median, stddev_samp(cutoff_weight) AS std,
       min(cutoff_weight) AS min, max(cutoff_weight) AS max,
       count(*) FILTER (WHERE cutoff_weight = 0) AS zero_count,
       count(*) FILTER (WHERE cutoff_weight > 0) AS positive_count,
       count(*) FILTER (WHERE cutoff_weight = 0) / count(*) AS zero_share,
       count(*) FILTER (WHERE cutoff_weight > 0) / count(*) AS positive_share
FROM {P}
"""

PERIOD_STATS_SQL = f"""
SELECT semester_code, semester_ordinal, count(cutoff_weight) AS n, avg(cutoff_weight) AS mean,
       quantile_cont(cutoff_weight, 0.5) AS median, quantile_cont(cutoff_weight, 0.25) AS q25,
       quantile_cont(cutoff_weight, 0.75) AS q75, max(cutoff_weight) AS max
FROM {H} GROUP BY semester_code, semester_ordinal
"""

TOP_COURSES_BY_WEIGHT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_weight DESC, course_id, course_name) AS INT) AS rank, *
FROM (SELECT course_id, course_name, avg(cutoff_weight) AS avg_weight, max(cutoff_weight) AS max_weight,
             count(cutoff_weight) AS n FROM {P} GROUP BY course_id, course_name HAVING count(cutoff_weight) > 0)
ORDER BY rank LIMIT 20
"""

MOST_VOLATILE_COURSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY std DESC NULLS LAST, course_id, course_name) AS INT) AS rank,
       course_id, course_name, std, n, mean
FROM (SELECT course_id, course_name, stddev_samp(cutoff_weight) AS std, count(cutoff_weight) AS n,
             avg(cutoff_weight) AS mean FROM {P} GROUP BY course_id, course_name HAVING count(cutoff_weight) >= 5)
ORDER BY rank LIMIT 10
"""

CLUSTER_STATS_SQL = f"""
SELECT {q.cluster('department')} AS dept_cluster, count(cutoff_weight) AS n, avg(cutoff_weight) AS mean,
       stddev_samp(cutoff_weight) AS std, count(cutoff_weight) >= 20 AS chart_ok
FROM {P} GROUP BY 1
"""

CLUSTER_PERIOD_STD_SQL = f"""
WITH top AS (SELECT dept_cluster FROM ({CLUSTER_STATS_SQL}) WHERE chart_ok
             ORDER BY std DESC NULLS LAST, dept_cluster LIMIT 5)
SELECT dept_cluster, semester_ordinal, stddev_samp(cutoff_weight) AS std, count(cutoff_weight) AS n
FROM (SELECT {q.cluster('department')} AS dept_cluster, * FROM {H})
WHERE dept_cluster IN (SELECT dept_cluster FROM top)
GROUP BY dept_cluster, semester_ordinal
"""

TOP_NAME_PERIOD_MAX_SQL = f"""
WITH top AS (SELECT course_name FROM {P} WHERE course_name IS NOT NULL GROUP BY course_name
             ORDER BY avg(cutoff_weight) DESC NULLS LAST, course_name LIMIT 10)
SELECT course_name, semester_ordinal, max(cutoff_weight) AS max_weight
FROM {H} WHERE course_name IN (SELECT course_name FROM top)
GROUP BY course_name, semester_ordinal
"""

WEIGHT_BY_CREDITS_SQL = f"""
SELECT credits, avg(cutoff_weight) AS mean, stddev_samp(cutoff_weight) AS std, count(cutoff_weight) AS n
FROM {P} WHERE credits IS NOT NULL GROUP BY credits HAVING count(cutoff_weight) >= 10
"""

WEIGHT_BY_COURSE_TYPE_SQL = f"""
SELECT course_type, count(cutoff_weight) AS n, avg(cutoff_weight) AS mean, stddev_samp(cutoff_weight) AS std,
       quantile_cont(cutoff_weight, 0.0) AS min, quantile_cont(cutoff_weight, 0.25) AS q25,
       quantile_cont(cutoff_weight, 0.5) AS median, quantile_cont(cutoff_weight, 0.75) AS q75,
       quantile_cont(cutoff_weight, 1.0) AS max
FROM {P} WHERE course_type IS NOT NULL GROUP BY course_type
"""

PERIOD_GROWTH_SQL = f"""
SELECT semester_ordinal, semester_code, count(course_id) AS n_rows, count(DISTINCT course_id) AS n_courses
FROM {H} GROUP BY semester_ordinal, semester_code
"""

_CORR_ROWS = f"""(SELECT h.cutoff_weight, h.credits, h.grade_level, h.semester_ordinal,
                  CASE WHEN h.course_type = '必修' THEN 1 ELSE 0 END AS is_required, w.semesters_offered
                  FROM {H} h JOIN ({WEIGHT_HISTORY_SQL}) w USING (semester_code, course_key))"""


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return (f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END AS corr, "
                f"count({a}) AS n FROM r")
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN stddev_samp({a}) FILTER (WHERE {both}) > 0 AND "
            f"stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) END AS corr, "
            f"count(*) FILTER (WHERE {both}) AS n FROM r")


CORRELATION_MATRIX_SQL = f"WITH r AS {_CORR_ROWS} " + " UNION ALL ".join(
    _corr_sql(a, b) for a in pf.CORR_VARIABLES for b in pf.CORR_VARIABLES)

LAG_CORRELATION_SQL = f"""
SELECT count(*) FILTER (WHERE prev_1_weight IS NOT NULL AND c IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE prev_1_weight IS NOT NULL AND c IS NOT NULL) > 10
            THEN corr(prev_1_weight, c) END AS corr
FROM (SELECT w.prev_1_weight, h.cutoff_weight AS c FROM ({WEIGHT_HISTORY_SQL}) w
      JOIN {H} h USING (semester_code, course_key))
"""

EARLY_RECENT_SHIFT_SQL = f"""
SELECT early_mean, recent_mean, CASE WHEN recent_mean > early_mean THEN 'UP' ELSE 'DOWN' END AS direction
FROM (SELECT avg(cutoff_weight) FILTER (WHERE semester_ordinal <= 13) AS early_mean,
             avg(cutoff_weight) FILTER (WHERE semester_ordinal > 13) AS recent_mean FROM {P})
"""

_PIVOT_CELLS = ", ".join(f"max(cutoff_weight) FILTER (WHERE semester_code = '{c}') AS p{c}" for c in CALENDAR)
_PIVOT_LIST = ", ".join(f"p{c}" for c in CALENDAR)
NAME_PERIOD_PIVOT_SQL = f"""
WITH top AS (SELECT course_name FROM {H} WHERE course_name IS NOT NULL GROUP BY course_name
             ORDER BY count(DISTINCT semester_ordinal) DESC, course_name LIMIT 25),
w AS (SELECT course_name, {_PIVOT_CELLS} FROM {H} WHERE course_name IN (SELECT course_name FROM top)
      GROUP BY course_name),
m AS (SELECT course_name, (SELECT avg(x) FROM unnest([{_PIVOT_LIST}]) t(x)) AS row_mean, * EXCLUDE (course_name) FROM w)
SELECT course_name, CAST(row_number() OVER (ORDER BY row_mean DESC NULLS LAST, course_name) AS INT) AS row_order,
       row_mean, {_PIVOT_LIST} FROM m
"""

CLUSTER_RECENT_PIVOT_SQL = f"""
SELECT dept_cluster, {', '.join(f"coalesce(avg(cutoff_weight) FILTER (WHERE semester_code = '{c}'), 0) AS {pf.recent_column(c)}" for c in pf.RECENT_CODES)}
FROM (SELECT {q.cluster('department')} AS dept_cluster, * FROM {P})
WHERE semester_code IN ({', '.join(f"'{c}'" for c in pf.RECENT_CODES)})
GROUP BY dept_cluster
"""

WEIGHT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT cutoff_weight AS x FROM {P} WHERE cutoff_weight IS NOT NULL),
b AS (SELECT min(x) AS m, max(x) AS mx, avg(x) AS mean, quantile_cont(x, 0.5) AS median FROM v),
c AS (SELECT CASE WHEN mx = m THEN 1 ELSE least(floor((x - m) / ((mx - m) / 50)) + 1, 50) END AS bin,
             count(*) AS cnt FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INT) AS bin, m + (g.bin - 1) * ((mx - m) / 50) AS lower, m + g.bin * ((mx - m) / 50) AS upper,
       coalesce(cnt, 0) AS count, mean, median
FROM b, range(1, 51) g(bin) LEFT JOIN c ON c.bin = g.bin
"""

WEIGHT_DENSITY_SQL = f"""
WITH v AS (SELECT cutoff_weight AS x FROM {P} WHERE cutoff_weight IS NOT NULL),
s AS (SELECT count(x) AS n, min(x) AS m, max(x) AS mx, stddev_samp(x) AS sd FROM v),
g AS (SELECT k, m + (k - 1) * (mx - m) / 199 AS grid FROM s, range(1, 201) t(k))
SELECT CAST(g.k AS INT) AS k, g.grid,
       CASE WHEN n >= 2 AND sd > 0 THEN
         sum(exp(-0.5 * pow((g.grid - v.x) / (sd * pow(n, -0.2)), 2))) / (n * sd * pow(n, -0.2) * sqrt(2 * pi()))
       END AS density
FROM g, s, v GROUP BY g.k, g.grid, n, sd
"""

WEIGHT_FREQUENCY_SQL = f"""
WITH l AS (SELECT * FROM {P} WHERE semester_code = '{LATEST_CODE}'),
s AS (SELECT count(*) AS rows, avg(cutoff_weight) AS mean, quantile_cont(cutoff_weight, 0.5) AS median,
             stddev_samp(cutoff_weight) AS std, max(cutoff_weight) AS max,
             count(*) FILTER (WHERE cutoff_weight = 0) / count(*) AS zero_share FROM l)
SELECT cutoff_weight, count(*) AS count, any_value(rows) AS rows, any_value(mean) AS mean,
       any_value(median) AS median, any_value(std) AS std, any_value(max) AS max, any_value(zero_share) AS zero_share
FROM l, s WHERE cutoff_weight IS NOT NULL GROUP BY cutoff_weight
"""

_LATEST_TREND = f"""(SELECT w.course_key, h.course_name, w.weight_trend, h.cutoff_weight
   FROM ({WEIGHT_HISTORY_SQL}) w JOIN {H} h USING (semester_code, course_key)
   WHERE semester_code = '{LATEST_CODE}' AND w.weight_trend IS NOT NULL)"""

RISING_FALLING_COURSES_SQL = f"""
SELECT * FROM (SELECT 'rising' AS list, CAST(row_number() OVER (ORDER BY weight_trend DESC, course_key) AS INT) AS rank,
                      course_key, course_name, weight_trend, cutoff_weight FROM {_LATEST_TREND}) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'falling' AS list, CAST(row_number() OVER (ORDER BY weight_trend ASC, course_key) AS INT) AS rank,
                      course_key, course_name, weight_trend, cutoff_weight FROM {_LATEST_TREND}) WHERE rank <= 10
"""

TOP_LATEST_PERIOD_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY cutoff_weight DESC, course_key) AS INT) AS rank, course_key, course_name,
         course_id, {q.cluster('department')} AS dept_cluster, credits, cutoff_weight
  FROM {P} WHERE semester_code = '{LATEST_CODE}' AND cutoff_weight IS NOT NULL) WHERE rank <= 20
"""

APPROX_DISTINCT_EXACT_SQL = f"""
WITH p AS {P}, d AS (SELECT semester_code, count(DISTINCT instructor) AS instructors FROM ({DEMAND_MART_SQL})
                     WHERE instructor <> '' GROUP BY semester_code)
SELECT p.semester_code, count(DISTINCT course_key) AS keys, count(DISTINCT course_id) AS courses,
       coalesce(any_value(d.instructors), 0) AS instructors
FROM p LEFT JOIN d ON p.semester_code = d.semester_code GROUP BY p.semester_code
"""

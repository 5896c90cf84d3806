"""Jobs over availability probes and raw result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotpanel.operators import scan as sc
from lotpanel.sources import pages as pg
from lotpanel.sources.tables import read_table


def probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scan_responses")


def snapshot_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "snapshot_pages")


def scan_status_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.classify_probes(probes(spark, base_dir)).select(*sc.PROBE_STATUS_COLUMNS)


def scan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.scan_summary(sc.classify_probes(probes(spark, base_dir)))


def scan_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.scan_coverage(probes(spark, base_dir))


def scan_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.scan_latest_status(sc.classify_probes(probes(spark, base_dir)))


def offer_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.extract_offers(snapshot_pages(spark, base_dir))


def page_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.page_quality(snapshot_pages(spark, base_dir))


def page_extract_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counters of one extraction run: page kinds and rows kept or dropped."""
    return pg.extract_counts(snapshot_pages(spark, base_dir))


def offer_extract_period_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extracted rows per semester code."""
    return pg.rows_per_semester(pg.extract_offers(snapshot_pages(spark, base_dir)))


# --- SQL statements of the same results (DuckDB), used as test oracles -------------

_N_ROWS = ("len(list_filter(string_split(body, chr(10)), "
           "lambda l: contains(l, 'class=\"tdG') OR contains(l, 'class=\"tdW')))")

SCAN_STATUS_CLASSIFY_SQL = f"""
WITH c AS (
  SELECT probe_id, scan_run, ayearsms, probed_at,
    CASE WHEN http_code = '200' AND body IS NOT NULL THEN
      CASE WHEN contains(body, 'logout') OR contains(body, '逾時') THEN 'SESSION_EXPIRED'
           WHEN {_N_ROWS} > 0 THEN 'HAS_DATA'
           WHEN contains(body, 'DataGrid') THEN 'NO_DATA' ELSE 'ERROR_OR_EMPTY' END
      WHEN http_code = '000' THEN 'TIMEOUT' WHEN http_code = '500' THEN 'SERVER_ERROR'
      ELSE 'HTTP_' || http_code END AS status,
    CASE WHEN http_code = '200' AND body IS NOT NULL
              AND NOT (contains(body, 'logout') OR contains(body, '逾時')) THEN {_N_ROWS} ELSE 0 END AS num_courses,
    array_to_string(list_slice(list_filter(regexp_extract_all(body, '<td>([^<]*)</td>', 1),
                                           lambda x, i: (i - 1) % 10 = 4), 1, 3), '|') AS sample
  FROM scan_responses)
SELECT probe_id, scan_run, ayearsms, status, num_courses,
       CASE WHEN status = 'HAS_DATA' THEN sample ELSE '' END AS sample_courses
FROM c
"""

SCAN_SUMMARY_SQL = f"""
WITH s AS ({SCAN_STATUS_CLASSIFY_SQL})
SELECT scan_run, count(*) AS probes, count(*) FILTER (WHERE status = 'HAS_DATA') AS has_data,
       count(*) FILTER (WHERE status = 'NO_DATA') AS no_data,
       count(*) FILTER (WHERE status NOT IN ('HAS_DATA', 'NO_DATA')) AS other,
       arg_min(ayearsms, CAST(ayearsms AS HUGEINT)) FILTER (WHERE status = 'HAS_DATA' AND regexp_matches(ayearsms, '^[0-9]+$')) AS first_code,
       arg_max(ayearsms, CAST(ayearsms AS HUGEINT)) FILTER (WHERE status = 'HAS_DATA' AND regexp_matches(ayearsms, '^[0-9]+$')) AS last_code,
       sum(num_courses) AS courses
FROM s GROUP BY scan_run
"""

SCAN_COVERAGE_SQL = f"""
WITH g AS (SELECT CAST(y * 10 + h AS VARCHAR) AS code FROM range(100, 116) a(y), range(1, 3) b(h)),
r AS (SELECT DISTINCT scan_run FROM scan_responses)
SELECT r.scan_run, g.code, count(p.probe_id) AS probes
FROM r CROSS JOIN g LEFT JOIN scan_responses p ON p.scan_run = r.scan_run AND p.ayearsms = g.code
GROUP BY r.scan_run, g.code
"""

SCAN_LATEST_STATUS_SQL = f"""
WITH s AS (SELECT c.*, p.probed_at FROM ({SCAN_STATUS_CLASSIFY_SQL}) c JOIN scan_responses p USING (probe_id))
SELECT ayearsms, arg_max(status, (probed_at, probe_id)) AS status,
       arg_max(num_courses, (probed_at, probe_id)) AS num_courses,
       max(probed_at) AS probed_at, count(*) AS probes, bool_or(status = 'HAS_DATA') AS ever_has_data
FROM s GROUP BY ayearsms
"""

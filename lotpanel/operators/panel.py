"""The offerings panel: one typed row per offering (course_key) and semester.

Scraped rows arrive with padding, dirty numbers, exact repeats (files loaded twice)
and re-scrapes of the same page later on. The panel keeps, per (semester_code,
course_key), the row of the latest scrape. Selection is an aggregation
(``min_by`` over a preference key) rather than a window, so rows of a hot key are
pre-aggregated on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.functions import sqltext as q
from lotpanel.functions.periods import ordinal_of
from lotpanel.functions.text import parse_number, strip_or_empty, ustrip

TEXT_COLUMNS = ["semester_code", "department", "course_id", "section", "course_name",
                "target_unit", "course_type"]
PANEL_COLUMNS = ["semester_code", "course_key", "semester_ordinal", "department", "course_id",
                 "section", "course_name", "target_unit", "grade_level", "course_type",
                 "credits", "cutoff_weight", "fetched_at"]



def course_key(course_id: Column, section: Column, target_unit: Column) -> Column:
    """Entity key ``id|section|unit``; NULL when the id is NULL."""
    return F.concat(course_id, F.lit("|"), section, F.lit("|"), target_unit)


def clean_offer_rows(raw: DataFrame) -> DataFrame:
    """Typed, stripped scraped rows with course_key and calendar ordinal (no dedup)."""
    cid = ustrip("course_id")
    section = strip_or_empty("section")
    unit = strip_or_empty("target_unit")
    code = ustrip("semester_code")
    return raw.select(
        code.alias("semester_code"),
        course_key(cid, section, unit).alias("course_key"),
        ordinal_of(code).alias("semester_ordinal"),
        ustrip("department").alias("department"),
        cid.alias("course_id"),
        section.alias("section"),
        ustrip("course_name").alias("course_name"),
        unit.alias("target_unit"),
        parse_number("grade_level").alias("grade_level"),
        ustrip("course_type").alias("course_type"),
        parse_number("credits").alias("credits"),
        parse_number("cutoff_weight").alias("cutoff_weight"),
        F.col("fetched_at"),
        F.col("snapshot_file"),
        F.col("line_no"),
    )


def time_before_epoch(ts: Column) -> Column:
    """Interval from a zone-less timestamp to 1970-01-01, the smaller the later the timestamp.

    The difference of two zone-less timestamps does not depend on the session's time zone.
    """
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") - ts.cast("timestamp_ntz")


def scrape_preference(fetched_at: str = "fetched_at", snapshot_file: str = "snapshot_file",
                      line_no: str = "line_no") -> Column:
    """Ascending key whose minimum is the winning scrape: latest fetch, then smallest
    file name, then smallest line. Rows without a fetch time lose to every other row."""
    return F.struct(
        F.col(fetched_at).isNull().alias("never_fetched"),
        time_before_epoch(F.col(fetched_at)).alias("before_epoch"),
        F.col(snapshot_file).alias("file"),
        F.col(line_no).alias("line"),
    )


def offer_panel(raw: DataFrame, columns: list[str] | None = None, calendar_only: bool = False,
                for_demand: bool = False) -> DataFrame:
    """One row per (semester_code, course_key): the latest scrape wins.

    ``columns`` limits the carried columns (the scan then reads only what they need);
    ``calendar_only`` keeps codes on the calendar, filtered before the shuffle since
    the ordinal depends on the grouping key alone. ``for_demand`` deals the scraped rows out
    by the key of the demand table and adds ``demand_unit``, so that the join to that table
    needs no further shuffle of the panel.
    """
    cleaned = clean_offer_rows(raw)
    if calendar_only:
        cleaned = cleaned.filter(F.col("semester_ordinal").isNotNull())
    wanted = PANEL_COLUMNS if columns is None else columns
    key = ["semester_code", "course_key"]
    if for_demand:
        # Rows without a course id share one key whatever their unit, and never have demand.
        cleaned = (cleaned.withColumn("demand_unit", F.when(F.col("course_id").isNotNull(), F.col("target_unit")))
                   .repartition("semester_code", "course_id", "demand_unit"))
        # In this order, rows sorted for the choice of the latest scrape are sorted for that join too.
        key = ["semester_code", "course_id", "demand_unit", "course_key"]
    payload = [c for c in PANEL_COLUMNS if c in wanted and c not in key]
    best = cleaned.groupBy(*key).agg(F.min_by(F.struct(*payload), scrape_preference()).alias("r"))
    return best.select(*key, *[F.col(f"r.{c}").alias(c) for c in payload])


def history_rows(raw: DataFrame, columns: list[str] | None = None, for_demand: bool = False) -> DataFrame:
    """Panel rows that lie on the calendar (non-null ordinal): the history axis."""
    return offer_panel(raw, columns, calendar_only=True, for_demand=for_demand)


def offer_clean_counts(raw: DataFrame) -> DataFrame:
    """Quality counters of the cleaning step, as one row.

    raw_rows, exact_repeats (rows beyond the first of a (file, line)), superseded
    (distinct scraped rows that lost to a later scrape) and panel_rows.
    """
    cleaned = clean_offer_rows(raw)
    per_row = cleaned.groupBy("snapshot_file", "line_no", "semester_code", "course_key").count()
    per_key = per_row.groupBy("semester_code", "course_key").agg(
        F.sum("count").alias("raw"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.agg(
        F.sum("raw").cast("long").alias("raw_rows"),
        (F.sum("raw") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
        (F.sum("distinct_rows") - F.count(F.lit(1))).cast("long").alias("superseded"),
        F.count(F.lit(1)).alias("panel_rows"),
    )


def offer_corrections(raw: DataFrame) -> DataFrame:
    """Offerings whose published weight changed between scrapes.

    Versions are the distinct scraped rows of a (semester_code, course_key); the first
    and last non-null weights follow the scrape order (fetch time, file, line).
    """
    cleaned = clean_offer_rows(raw).dropDuplicates(["snapshot_file", "line_no"])
    order = F.struct(F.col("fetched_at"), F.col("snapshot_file"), F.col("line_no"))
    has_w = F.col("cutoff_weight").isNotNull()
    w_order = F.when(has_w, order)
    pick = F.struct(F.col("cutoff_weight").alias("w"), F.col("fetched_at").alias("at"))
    agg = cleaned.groupBy("semester_code", "course_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("cutoff_weight").alias("lo"),
        F.max("cutoff_weight").alias("hi"),
        F.min_by(pick, w_order).alias("first"),
        F.max_by(pick, w_order).alias("last"),
    )
    return agg.filter(F.col("lo") < F.col("hi")).select(
        "semester_code", "course_key", "versions",
        F.col("first.w").alias("first_weight"), F.col("last.w").alias("last_weight"),
        F.col("first.at").alias("first_at"), F.col("last.at").alias("last_at"))


def panel_versions(raw: DataFrame) -> DataFrame:
    """Every version of each panel row with the time from which and until which it was valid.

    The panel as of a time C is the panel of the rows fetched until then. A version lasts as long
    as that panel holds the same values, whatever their fetch time: a scrape that changes nothing
    starts none, a value that returns after a change does. ``valid_to`` is NULL for the current
    one. The order of loading and repeated files make no difference; rows without a fetch time
    were never seen at any time and are left out.

    Scrapes of the same moment are reduced before rows are put in order, so a key has one row
    per fetch time there.
    """
    values = [c for c in PANEL_COLUMNS if c not in ("semester_code", "course_key", "fetched_at")]
    key = ["semester_code", "course_key"]
    seen = (clean_offer_rows(raw.where("fetched_at is not null"))
            .groupBy(*key, F.col("fetched_at").cast("timestamp_ntz").alias("valid_from"))
            .agg(F.min_by(F.struct(*values), F.struct("snapshot_file", "line_no")).alias("row")))
    in_time = Window.partitionBy(*key).orderBy("valid_from")
    changes = seen.withColumn("before", F.lag("row").over(in_time)).where(~F.col("row").eqNullSafe(F.col("before")))
    return changes.select(*key, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "row.*")


# --- SQL statements of the same results (DuckDB), used as test oracles -------------

CLEAN_ROWS_SQL = f"""
SELECT {q.strip('semester_code')} AS semester_code,
       {q.strip('course_id')} || '|' || coalesce({q.strip('section')}, '') || '|'
         || coalesce({q.strip('target_unit')}, '') AS course_key,
       {q.ordinal(q.strip('semester_code'))} AS semester_ordinal,
       {q.strip('department')} AS department,
       {q.strip('course_id')} AS course_id,
       coalesce({q.strip('section')}, '') AS section,
       {q.strip('course_name')} AS course_name,
       coalesce({q.strip('target_unit')}, '') AS target_unit,
       {q.parse_num('grade_level')} AS grade_level,
       {q.strip('course_type')} AS course_type,
       {q.parse_num('credits')} AS credits,
       {q.parse_num('cutoff_weight')} AS cutoff_weight,
       fetched_at, snapshot_file, line_no
FROM (SELECT DISTINCT * FROM offer_rows)
"""

OFFER_CLEAN_SQL = f"""
SELECT semester_code, course_key, semester_ordinal, department, course_id, section,
       course_name, target_unit, grade_level, course_type, credits, cutoff_weight, fetched_at
FROM ({CLEAN_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY semester_code, course_key
                           ORDER BY fetched_at DESC NULLS LAST, snapshot_file, line_no) = 1
"""

HISTORY_ROWS_SQL = f"SELECT * FROM ({OFFER_CLEAN_SQL}) WHERE semester_ordinal IS NOT NULL"

OFFER_CORRECTIONS_SQL = f"""
WITH v AS ({CLEAN_ROWS_SQL}),
g AS (
  SELECT semester_code, course_key, count(*) AS versions,
         count(DISTINCT cutoff_weight) AS nd,
         arg_min(cutoff_weight, (fetched_at, snapshot_file, line_no))
           FILTER (WHERE cutoff_weight IS NOT NULL) AS first_weight,
         arg_max(cutoff_weight, (fetched_at, snapshot_file, line_no))
           FILTER (WHERE cutoff_weight IS NOT NULL) AS last_weight,
         arg_min(fetched_at, (fetched_at, snapshot_file, line_no))
           FILTER (WHERE cutoff_weight IS NOT NULL) AS first_at,
         arg_max(fetched_at, (fetched_at, snapshot_file, line_no))
           FILTER (WHERE cutoff_weight IS NOT NULL) AS last_at
  FROM v GROUP BY semester_code, course_key)
SELECT semester_code, course_key, versions, first_weight, last_weight, first_at, last_at
FROM g WHERE nd >= 2
"""

_VERSION_VALUES = ", ".join(c for c in PANEL_COLUMNS if c not in ("semester_code", "course_key", "fetched_at"))
PANEL_VERSIONS_SQL = f"""
WITH s AS (SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE fetched_at IS NOT NULL QUALIFY row_number() OVER (
             PARTITION BY semester_code, course_key, fetched_at ORDER BY snapshot_file, line_no) = 1),
c AS (SELECT *, row({_VERSION_VALUES}) AS now, lag(row({_VERSION_VALUES})) OVER w AS before, row_number() OVER w AS n
      FROM s WINDOW w AS (PARTITION BY semester_code, course_key ORDER BY fetched_at))
SELECT semester_code, course_key, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY semester_code, course_key ORDER BY fetched_at) AS valid_to, {_VERSION_VALUES}
FROM c WHERE n = 1 OR now IS DISTINCT FROM before
"""

"""Availability probes of the result site: per-probe status, per-run summaries,
grid coverage and the latest status of every code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text markers found in probe responses.
LOGOUT_MARKERS = ["logout", "逾時"]
ROW_MARKERS = ['class="tdG', 'class="tdW']
GRID_MARKER = "DataGrid"
SAMPLE_EVERY, SAMPLE_FROM, SAMPLE_COUNT = 10, 5, 3

# Expected probe grid: ROC years 100..115, halves 1 and 2 (32 codes).
GRID_YEARS = range(100, 116)
GRID = [f"{y}{h}" for y in GRID_YEARS for h in (1, 2)]

HAS_DATA, NO_DATA = "HAS_DATA", "NO_DATA"
PROBE_STATUS_COLUMNS = ["probe_id", "scan_run", "ayearsms", "status", "num_courses", "sample_courses"]


def _contains_any(col: F.Column, needles: list[str]) -> F.Column:
    cond = None
    for n in needles:
        c = col.contains(n)
        cond = c if cond is None else (cond | c)
    return cond


def classify_probes(probes: DataFrame) -> DataFrame:
    """status, num_courses and sample_courses of every probe."""
    body, code = F.col("body"), F.col("http_code")
    answered = (code == "200") & body.isNotNull()
    expired = _contains_any(body, LOGOUT_MARKERS)
    lines = F.split(body, "\n", -1)
    n_rows = F.size(F.filter(lines, lambda ln: _contains_any(ln, ROW_MARKERS))).cast("long")
    counted = answered & ~expired
    num = F.when(counted, n_rows).otherwise(F.lit(0).cast("long"))
    status = (F.when(answered & expired, "SESSION_EXPIRED")
              .when(answered & (n_rows > 0), HAS_DATA)
              .when(answered & body.contains(GRID_MARKER), NO_DATA)
              .when(answered, "ERROR_OR_EMPTY")
              .when(code == "000", "TIMEOUT")
              .when(code == "500", "SERVER_ERROR")
              .otherwise(F.concat(F.lit("HTTP_"), code)))
    cells = F.regexp_extract_all(body, F.lit("<td>([^<]*)</td>"), 1)
    picked = F.slice(F.filter(cells, lambda x, i: i % SAMPLE_EVERY == SAMPLE_FROM - 1), 1, SAMPLE_COUNT)
    out = probes.select("probe_id", "scan_run", "ayearsms", "probed_at",
                        status.alias("status"), num.alias("num_courses"), picked.alias("_picked"))
    sample = F.when(F.col("status") == HAS_DATA, F.array_join("_picked", "|")).otherwise(F.lit(""))
    return out.withColumn("sample_courses", sample).drop("_picked")


def scan_summary(status: DataFrame) -> DataFrame:
    """Per scan run: status counts, first and last code with data, data rows found."""
    s = F.col("status")
    digits = F.col("ayearsms").rlike("^[0-9]+$")
    with_data = (s == HAS_DATA) & digits
    order = F.when(with_data, F.col("ayearsms").try_cast("decimal(38,0)"))
    g = status.groupBy("scan_run").agg(
        F.count(F.lit(1)).alias("probes"), F.count_if(s == HAS_DATA).alias("has_data"),
        F.count_if(s == NO_DATA).alias("no_data"),
        F.min_by("ayearsms", order).alias("first_code"), F.max_by("ayearsms", order).alias("last_code"),
        F.sum("num_courses").cast("long").alias("courses"))
    return g.select("scan_run", "probes", "has_data", "no_data",
                    (F.col("probes") - F.col("has_data") - F.col("no_data")).alias("other"),
                    "first_code", "last_code", "courses")


def by_code(status: DataFrame) -> DataFrame:
    """Probes sorted by code (as a number where possible), then by probe."""
    order = F.col("ayearsms").try_cast("decimal(38,0)")
    return status.orderBy(order.asc_nulls_last(), F.col("ayearsms"), F.col("probe_id"))


def write_status_log(status: DataFrame, path: str) -> None:
    """Write the per-probe status log sorted by code."""
    by_code(status.select(*PROBE_STATUS_COLUMNS)).write.mode("errorifexists").parquet(path)


def scan_coverage(probes: DataFrame, grid: list[str] = GRID) -> DataFrame:
    """Probe count of every expected grid code in every scan run (0 when missing)."""
    runs = probes.select("scan_run").distinct()
    cells = runs.select("scan_run", F.explode(F.array(*[F.lit(c) for c in grid])).alias("code"))
    counts = probes.filter(F.col("ayearsms").isin(grid)).groupBy("scan_run", F.col("ayearsms").alias("code")) \
        .agg(F.count(F.lit(1)).alias("probes"))
    return cells.join(counts, ["scan_run", "code"], "left").select(
        "scan_run", "code", F.coalesce(F.col("probes"), F.lit(0)).cast("long").alias("probes"))


def scan_latest_status(status: DataFrame) -> DataFrame:
    """Status of the most recent probe of every code, probe count and data history."""
    latest = F.struct("probed_at", "probe_id")
    g = status.groupBy("ayearsms").agg(
        F.max_by(F.struct("status", "num_courses", "probed_at"), latest).alias("r"),
        F.count(F.lit(1)).alias("probes"),
        F.max(F.col("status") == HAS_DATA).alias("ever_has_data"))
    return g.select("ayearsms", "r.status", "r.num_courses", "r.probed_at", "probes", "ever_has_data")


def worklist(status: DataFrame, panel: DataFrame) -> DataFrame:
    """Per probed code: status of the latest probe, rows on the site, rows in the panel, and what to do.

    'fetch' if the site has more rows, 'retry' if the latest probe got no answer, else 'none'.
    """
    latest = F.struct("probed_at", "probe_id")
    with_data = F.col("status") == HAS_DATA
    codes = status.groupBy("ayearsms").agg(
        F.max_by("status", latest).alias("status"),
        F.max_by(F.when(with_data, F.col("num_courses")), F.when(with_data, latest)).alias("site_rows"))
    stored = panel.groupBy("semester_code").agg(F.count(F.lit(1)).alias("n"))
    unanswered = F.col("status").isin("TIMEOUT", "SERVER_ERROR", "SESSION_EXPIRED") | F.col("status").startswith("HTTP_")
    rows = F.coalesce("n", F.lit(0))
    return codes.join(stored, codes["ayearsms"] == stored["semester_code"], "left").select(
        "ayearsms", "status", "site_rows", rows.alias("stored_rows"),
        F.when(F.col("site_rows") > rows, "fetch").when(unanswered, "retry").otherwise("none").alias("action"))

"""Explicit schemas and readers for the raw input tables.

Every table is read with a fixed schema (never inferred), so a malformed file fails
loudly instead of silently changing a column type, and Parquet column pruning and
predicate pushdown apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OFFER_ROWS = _schema(
    ("semester_code", S), ("department", S), ("course_id", S), ("section", S),
    ("course_name", S), ("target_unit", S), ("grade_level", S), ("course_type", S),
    ("credits", S), ("cutoff_weight", S), ("snapshot_file", S), ("line_no", I),
    ("fetched_at", TS),
)

ENROLL_SHEET = _schema(
    ("sheet_row", L), ("semester_code", S), ("enroll_department", S), ("course_id", S),
    ("section", S), ("enroll_course_name", S), ("target_unit", S), ("domain_category", S),
    ("enroll_grade_level", L), ("enroll_credits", D), ("semester_type", S),
    ("enroll_course_type", S), ("instructor", S), ("time_slots", S), ("classroom", S),
    ("internal_enrollment", L), ("extra_quota_enrollment", L), ("total_enrollment", L),
    ("capacity_limit", L), ("lottery_capacity", L), ("min_enrollment", L),
    ("remaining_spots", L),
)

SNAPSHOT_PAGES = _schema(
    ("page_id", L), ("file_name", S), ("semester_code", S), ("fetched_at", TS), ("html", S),
)

SCAN_RESPONSES = _schema(
    ("probe_id", L), ("scan_run", L), ("ayearsms", S), ("http_code", S), ("body", S),
    ("probed_at", TS),
)

PRED_SCORES = _schema(
    ("split", S), ("semester_code", S), ("course_key", S), ("course_name", S),
    ("cutoff_weight", D), ("baseline_pred", D), ("lgb_v1_pred", D), ("lgb_v2_pred", D),
    ("twostage_pred", D), ("ensemble_pred", D),
)

SPLIT_META = _schema(
    ("split", S), ("semester_code", S), ("course_key", S), ("cutoff_weight", D),
    ("dept_cluster", S), ("semesters_offered", I), ("popularity_tier", S), ("is_required", I),
)

SCHEMAS: dict[str, T.StructType] = {
    "offer_rows": OFFER_ROWS,
    "enroll_sheet": ENROLL_SHEET,
    "snapshot_pages": SNAPSHOT_PAGES,
    "scan_responses": SCAN_RESPONSES,
    "pred_scores": PRED_SCORES,
    "split_meta": SPLIT_META,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table under a base folder (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of a named table with its fixed schema (ids stay text, a
    byte-order mark is dropped by the reader, 'N/A' stays text)."""
    return (spark.read.schema(SCHEMAS[name]).option("header", True).option("encoding", "UTF-8")
            .option("nullValue", None).option("emptyValue", "").option("mode", "FAILFAST").csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV with a header (for hand-off at the edge; Parquet inside)."""
    df.write.mode("errorifexists").option("header", True).csv(path)


class MissingColumns(ValueError):
    """A source lacks columns its schema requires."""


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Fail early when the stored file lacks a column of the table's schema.

    With an explicit schema Spark would read an absent column as all NULL; the
    footer schema (no data read) shows the problem before any job runs.
    """
    stored = {f.name for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in stored]
    if missing:
        raise MissingColumns(f"{name} at {path} lacks columns: {', '.join(missing)}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema."""
    path = table_path(base_dir, name)
    check_columns(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)

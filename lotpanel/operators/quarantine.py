"""Scraped rows that the feature table or the training would lose without a word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpanel.functions import sqltext as q
from lotpanel.functions.periods import ordinal_of
from lotpanel.functions.text import parse_number, strip_or_empty, ustrip

REASONS = ["unknown_period", "missing_weight", "unreadable_weight"]


def quarantined(raw: DataFrame) -> DataFrame:
    """Rows with at least one reason, as scraped, exact copies once.

    Their semester is not on the calendar, their weight is empty, or it isn't a number.
    """
    weight = strip_or_empty("cutoff_weight")
    checked = raw.select(
        "snapshot_file", "line_no", "semester_code", "course_id", "cutoff_weight",
        ordinal_of(ustrip("semester_code")).isNull().alias("unknown_period"), (weight == "").alias("missing_weight"),
        ((weight != "") & parse_number("cutoff_weight").isNull()).alias("unreadable_weight"))
    return checked.where(" OR ".join(REASONS)).dropDuplicates(["snapshot_file", "line_no"])


def reason_counts(rows: DataFrame) -> DataFrame:
    """Quarantined rows per reason; a row can have two."""
    return rows.agg(*[F.count_if(F.col(reason)).alias(reason) for reason in REASONS]).unpivot(
        [], REASONS, "reason", "rows")


OFFER_QUARANTINE_SQL = f"""
WITH r AS (SELECT DISTINCT snapshot_file, line_no, semester_code, course_id, cutoff_weight,
                  {q.ordinal(q.strip('semester_code'))} IS NULL AS unknown_period, {q.strip('cutoff_weight')} = '' AS missing_weight,
                  {q.strip('cutoff_weight')} <> '' AND {q.parse_num('cutoff_weight')} IS NULL AS unreadable_weight FROM offer_rows)
SELECT * FROM r WHERE unknown_period OR missing_weight OR unreadable_weight
"""

"""Incremental jobs: results after stops, restarts and redelivered files equal the
batch results over the whole input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from frames import assert_same
from lotpanel.operators.demand import DEMAND_MART_SQL
from lotpanel.operators.demand_merge import MERGE_COLUMNS, merge_demand_batch, read_demand_table
from lotpanel.operators.panel import CLEAN_ROWS_SQL
from lotpanel.plans import scan_jobs as sj
from lotpanel.sources.tables import read_table

UPSERT_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE course_id IS NOT NULL)
SELECT semester_code, course_key, cutoff_weight, fetched_at, snapshot_file, line_no,
       count(*) OVER (PARTITION BY semester_code, course_key) AS versions
FROM c QUALIFY row_number() OVER (PARTITION BY semester_code, course_key
                                  ORDER BY fetched_at DESC NULLS LAST, snapshot_file, line_no) = 1
"""

STATUS_SQL = f"""
SELECT c.scan_run, c.status, count(*) AS probes, max(p.probed_at) AS last_probe_at
FROM ({sj.SCAN_STATUS_CLASSIFY_SQL}) c JOIN scan_responses p USING (probe_id) GROUP BY c.scan_run, c.status
"""


def staged(spark, df, parts=4):
    """Split a table into files delivered in two waves, the second wave repeating
    the first file of the first wave."""
    root = tempfile.mkdtemp(prefix="lotpanel-stream-")
    spread = df.repartition(parts).withColumn("_p", F.spark_partition_id())
    for p in range(parts):
        spread.filter(F.col("_p") == p).drop("_p").write.parquet(f"{root}/wave{p % 2}/f{p}")
    spread.filter(F.col("_p") == 0).drop("_p").write.parquet(f"{root}/wave1/again")
    return root


def run_two_waves(spark, root, start):
    """Run on the first wave, stop, then restart on the same checkpoint with both."""
    src = f"{root}/src"
    os.makedirs(src)
    os.symlink(f"{root}/wave0", f"{src}/wave0")
    q1 = start(f"{src}/*/*")
    q1.awaitTermination()
    os.symlink(f"{root}/wave1", f"{src}/wave1")
    q2 = start(f"{src}/*/*")
    q2.awaitTermination()
    assert q1.exception() is None and q2.exception() is None


def test_demand_merge_replaces_reloaded_periods(spark, sf_dir, duck):
    sheet = read_table(spark, sf_dir, "enroll_sheet")
    code = F.col("semester_code")
    periods = sorted(r[0] for r in sheet.select(code).distinct().collect())
    first, rest = periods[: len(periods) // 2], periods[len(periods) // 2:]
    table = tempfile.mkdtemp(prefix="lotpanel-demand-") + "/t"
    c1 = merge_demand_batch(spark, sheet.filter(code.isin(first)), table).first()
    assert c1.updated == 0 and c1.deleted == 0 and c1.inserted > 0
    # A reload of one period with half of its rows, made up for the test: keys of the
    # other half must go away.
    p0 = first[0]
    p0_rows = sheet.filter(code == p0)
    half = p0_rows.filter(F.col("sheet_row") % 2 == 0)
    c2 = merge_demand_batch(spark, half, table).first()
    assert c2.deleted > 0
    merge_demand_batch(spark, sheet.filter(code.isin(rest)), table).collect()
    merge_demand_batch(spark, p0_rows, table).collect()
    again = merge_demand_batch(spark, p0_rows, table).first()
    assert (again.inserted, again.updated, again.deleted) == (0, 0, 0)
    expected = duck.execute(f"SELECT {', '.join(MERGE_COLUMNS)} FROM ({DEMAND_MART_SQL})").fetchdf()
    assert_same(read_demand_table(spark, table), expected, ["semester_code", "course_id", "target_unit"])


def test_demand_reload_can_empty_the_table(spark, sf_dir):
    sheet = read_table(spark, sf_dir, "enroll_sheet")
    sheet = sheet.filter(F.col("semester_code") == sheet.agg(F.max("semester_code")).first()[0])
    table = tempfile.mkdtemp(prefix="lotpanel-demand-") + "/t"
    loaded = merge_demand_batch(spark, sheet, table).first()
    # Made up for the test: the same lines without seats, which the demand table leaves out.
    full = sheet.withColumns({c: F.lit("0").cast(sheet.schema[c].dataType) for c in ("capacity_limit", "lottery_capacity")})
    gone = merge_demand_batch(spark, full, table).first()
    assert gone.deleted == loaded.inserted > 0
    assert read_demand_table(spark, table).count() == 0

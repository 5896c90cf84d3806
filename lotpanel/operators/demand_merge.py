"""Period-by-period merge of enrollment sheets into the keyed demand table.

A loaded sheet batch holds all rows of some periods. Its periods replace the same
periods of the table (keys missing from the reload disappear); other periods stay.
A load writes only the rows of its own periods, into a folder of its own. It counts
from the moment its list of periods is there, a single file written last, so readers
see the table either before or after a load, and a load that leaves no rows counts too.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpanel.functions.text import ustrip
from lotpanel.operators.demand import DEMAND_KEY, demand_mart

MERGE_COLUMNS = ["semester_code", "course_id", "target_unit", "instructor", "oversubscription_ratio",
                 "fill_rate", "is_oversubscribed"]


def _loads(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Complete loads, one row per load and period: period, version, load."""
    try:
        return spark.read.parquet(f"{table_dir}/periods")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, table_dir: str) -> int:
    loads = _loads(spark, table_dir)
    return 0 if loads is None else int(loads.agg(F.max("version")).first()[0] or 0)


def read_demand_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current demand table: of each period, the rows of its latest load."""
    loads = _loads(spark, table_dir)
    if loads is None:
        raise FileNotFoundError(f"no demand table at {table_dir}")
    latest = loads.groupBy("period").agg(F.max_by("load", "version").alias("latest"))
    rows = spark.read.parquet(f"{table_dir}/rows")
    return rows.join(latest, rows["semester_code"].eqNullSafe(latest["period"]) & (rows["load"] == latest["latest"]),
                     "left_semi").select(*MERGE_COLUMNS)


def merge_demand_batch(spark: SparkSession, sheet_batch: DataFrame, table_dir: str) -> DataFrame:
    """Load one sheet batch; return its inserted / updated / deleted key counts."""
    version = current_version(spark, table_dir) + 1
    load = f"load-{uuid.uuid4().hex}"
    old = read_demand_table(spark, table_dir) if version > 1 else None
    demand_mart(sheet_batch).select(*MERGE_COLUMNS).write.parquet(f"{table_dir}/rows/load={load}")
    new = spark.read.parquet(f"{table_dir}/rows/load={load}")
    periods = sheet_batch.select(ustrip("semester_code").alias("period")).distinct()
    periods.select("period", F.lit(version).alias("version"), F.lit(load).alias("load")).coalesce(1) \
        .write.mode("append").parquet(f"{table_dir}/periods")

    old = new.limit(0) if old is None else old
    before = old.join(periods, old["semester_code"].eqNullSafe(periods["period"]), "left_semi")
    values = [c for c in MERGE_COLUMNS if c not in DEMAND_KEY]
    o = before.select(*DEMAND_KEY, F.struct(*values).alias("_o"))
    n = new.select(*DEMAND_KEY, F.struct(*values).alias("_n"))
    j = o.join(n, DEMAND_KEY, "full_outer")
    same = F.col("_o").eqNullSafe(F.col("_n"))
    return j.agg(
        F.count_if(F.col("_o").isNull()).alias("inserted"),
        F.count_if(F.col("_o").isNotNull() & F.col("_n").isNotNull() & ~same).alias("updated"),
        F.count_if(F.col("_n").isNull()).alias("deleted"),
    ).select(F.lit(version).alias("version"), "inserted", "updated", "deleted")

"""Leakage-safe history features of an entity over its ordered periods.

All features of a row are computed from strictly earlier rows of the same entity
(frames end at -1), by position in the entity's own history: gaps in offering are
ignored. Every feature shares one partitioning (entity) and one ordering (ordinal),
so Spark plans a single exchange and sort for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PanelSpec:
    """Column names of a panel: entity key, time ordinal and a tie-break column."""

    key: str = "course_key"
    order: str = "semester_ordinal"
    tiebreak: str = "semester_code"


DEFAULT = PanelSpec()
POSITION = "semesters_offered"


def history_window(spec: PanelSpec = DEFAULT) -> WindowSpec:
    return Window.partitionBy(spec.key).orderBy(F.col(spec.order).asc_nulls_last(),
                                                F.col(spec.tiebreak).asc_nulls_last())


def with_position(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """1-based position of each row in its entity's history (``semesters_offered``)."""
    return df.withColumn(POSITION, F.row_number().over(history_window(spec)))


def _slope(value: str, w: WindowSpec) -> F.Column:
    """Least-squares slope of value on history position over the frame; NULL pairs
    dropped, NULL with fewer than two pairs (slope is shift-invariant in position)."""
    return F.regr_slope(F.col(value), F.col(POSITION).cast("double")).over(w)


def add_weight_history(df: DataFrame, value: str = "cutoff_weight",
                       spec: PanelSpec = DEFAULT) -> DataFrame:
    """prev_1/prev_2, 3-row and expanding means, expanding sample std, position and
    5-row slope of ``value``, each over strictly earlier rows of the entity."""
    w = history_window(spec)
    last3 = w.rowsBetween(-3, -1)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last5 = w.rowsBetween(-5, -1)
    out = with_position(df, spec) if POSITION not in df.columns else df
    return out.select(
        "*",
        F.lag(value, 1).over(w).alias("prev_1_weight"),
        F.lag(value, 2).over(w).alias("prev_2_weight"),
        F.avg(value).over(last3).alias("avg_weight_3sem"),
        F.avg(value).over(before).alias("avg_weight_all"),
        F.stddev_samp(value).over(before).alias("weight_volatility"),
        _slope(value, last5).alias("weight_trend"),
    )


def add_demand_history(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Lagged demand of the entity: ratio lags, 3-row mean, previous remaining seats
    and 5-row ratio slope; rows without a demand record count with NULL demand."""
    w = history_window(spec)
    out = with_position(df, spec) if POSITION not in df.columns else df
    ratio = "oversubscription_ratio"
    return out.select(
        "*",
        F.lag(ratio, 1).over(w).alias("prev_1_oversub_ratio"),
        F.lag(ratio, 2).over(w).alias("prev_2_oversub_ratio"),
        F.avg(ratio).over(w.rowsBetween(-3, -1)).alias("avg_oversub_ratio_3sem"),
        F.lag("remaining_spots", 1).over(w).alias("prev_1_remaining_spots"),
        _slope(ratio, w.rowsBetween(-5, -1)).alias("demand_trend"),
    )

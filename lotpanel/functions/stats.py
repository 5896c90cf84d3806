"""Statistical expressions that stay NULL-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; NULL when fewer than two
    such rows or when either variance is zero (plain ``corr`` raises there)."""
    both = a.isNotNull() & b.isNotNull()
    sa = F.stddev_samp(F.when(both, a))
    sb = F.stddev_samp(F.when(both, b))
    return F.try_divide(F.covar_samp(a, b), sa * sb)


def linear_quantiles(col: Column | str, probs: list[float]) -> Column:
    """Exact linear-interpolation quantiles (an array aligned with ``probs``)."""
    return F.percentile(F.col(col) if isinstance(col, str) else col, probs)


def ranked(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Top-k rows by ``order`` with a 1-based rank column.

    The limit runs first (a bounded top-k), so the rank window only sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))

"""Exploratory profile of the panel: overview, distributions, groups, correlations,
pivots, histograms and density. Each function takes panel rows and returns a small
result DataFrame; every statistic skips NULL weights.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.functions.clusters import dept_cluster
from lotpanel.functions.periods import CALENDAR, EARLY_LAST_ORDINAL, LATEST_CODE
from lotpanel.functions.stats import linear_quantiles, ranked, safe_corr

W = "cutoff_weight"
PANEL_PROFILE_COLUMNS = ["semester_code", "course_key", "semester_ordinal", "department", "course_id",
                         "section", "course_name", "target_unit", "grade_level", "course_type",
                         "credits", "cutoff_weight", "fetched_at"]
RECENT_CODES = CALENDAR[-6:]
HIST_BINS = 50
DENSITY_POINTS = 200


def dataset_overview(panel: DataFrame) -> DataFrame:
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("course_id").alias("course_ids"),
        F.count_distinct("course_key").alias("course_keys"),
        F.count_distinct("semester_code").alias("semesters"),
        F.min("semester_code").alias("first_semester"),
        F.max("semester_code").alias("last_semester"))


def column_profile(panel: DataFrame) -> DataFrame:
    cols = PANEL_PROFILE_COLUMNS
    wide = panel.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count(c).alias(c) for c in cols])
    long = wide.unpivot("_n", cols, "column_name", "non_null")
    return long.select("column_name", "non_null",
                       F.try_divide(100.0 * F.col("non_null"), F.col("_n")).alias("non_null_pct"))


def target_summary(panel: DataFrame) -> DataFrame:
    w = F.col(W)
    agg = panel.agg(
        F.count(F.lit(1)).alias("rows"), F.count(w).alias("n"), F.avg(w).alias("mean"),
        F.percentile(w, 0.5).alias("median"), F.stddev_samp(w).alias("std"),
        F.min(w).alias("min"), F.max(w).alias("max"),
        F.count_if(w == 0).alias("zero_count"), F.count_if(w > 0).alias("positive_count"))
    return agg.select("*", F.try_divide(F.col("zero_count").cast("double"), F.col("rows")).alias("zero_share"),
                      F.try_divide(F.col("positive_count").cast("double"), F.col("rows")).alias("positive_share"))


def period_stats(history: DataFrame) -> DataFrame:
    w = F.col(W)
    g = history.groupBy("semester_code", "semester_ordinal").agg(
        F.count(w).alias("n"), F.avg(w).alias("mean"),
        linear_quantiles(w, [0.5, 0.25, 0.75]).alias("_q"), F.max(w).alias("max"))
    return g.select("semester_code", "semester_ordinal", "n", "mean",
                    F.col("_q")[0].alias("median"), F.col("_q")[1].alias("q25"),
                    F.col("_q")[2].alias("q75"), "max")


def top_courses_by_weight(panel: DataFrame, k: int = 20) -> DataFrame:
    w = F.col(W)
    g = panel.groupBy("course_id", "course_name").agg(
        F.avg(w).alias("avg_weight"), F.max(w).alias("max_weight"), F.count(w).alias("n")
    ).filter(F.col("n") > 0)
    order = [F.col("avg_weight").desc(), F.col("course_id").asc(), F.col("course_name").asc()]
    return ranked(g, order, k).select("rank", "course_id", "course_name", "avg_weight", "max_weight", "n")


def most_volatile_courses(panel: DataFrame, k: int = 10, min_n: int = 5) -> DataFrame:
    w = F.col(W)
    g = panel.groupBy("course_id", "course_name").agg(
        F.count(w).alias("n"), F.avg(w).alias("mean"), F.stddev_samp(w).alias("std")
    ).filter(F.col("n") >= min_n)
    order = [F.col("std").desc_nulls_last(), F.col("course_id").asc(), F.col("course_name").asc()]
    return ranked(g, order, k).select("rank", "course_id", "course_name", "std", "n", "mean")


def with_cluster(panel: DataFrame) -> DataFrame:
    return panel.withColumn("dept_cluster", dept_cluster("department"))


def cluster_stats(panel: DataFrame, chart_min: int = 20) -> DataFrame:
    w = F.col(W)
    g = with_cluster(panel).groupBy("dept_cluster").agg(
        F.count(w).alias("n"), F.avg(w).alias("mean"), F.stddev_samp(w).alias("std"))
    return g.withColumn("chart_ok", F.col("n") >= chart_min)


def cluster_period_std(panel: DataFrame, k: int = 5) -> DataFrame:
    stats = cluster_stats(panel).filter("chart_ok")
    top = stats.orderBy(F.col("std").desc_nulls_last(), F.col("dept_cluster").asc()).limit(k)
    rows = with_cluster(panel).filter(F.col("semester_ordinal").isNotNull())
    sel = rows.join(top.select("dept_cluster"), "dept_cluster", "left_semi")
    w = F.col(W)
    return sel.groupBy("dept_cluster", "semester_ordinal").agg(
        F.stddev_samp(w).alias("std"), F.count(w).alias("n"))


def top_name_period_max(panel: DataFrame, k: int = 10) -> DataFrame:
    means = panel.filter(F.col("course_name").isNotNull()).groupBy("course_name").agg(
        F.avg(W).alias("m"))
    top = means.orderBy(F.col("m").desc_nulls_last(), F.col("course_name").asc()).limit(k)
    rows = panel.filter(F.col("semester_ordinal").isNotNull()).join(
        top.select("course_name"), "course_name", "left_semi")
    return rows.groupBy("course_name", "semester_ordinal").agg(F.max(W).alias("max_weight"))


def weight_by_credits(panel: DataFrame, min_n: int = 10) -> DataFrame:
    w = F.col(W)
    g = panel.filter(F.col("credits").isNotNull()).groupBy("credits").agg(
        F.avg(w).alias("mean"), F.stddev_samp(w).alias("std"), F.count(w).alias("n"))
    return g.filter(F.col("n") >= min_n)


def weight_by_course_type(panel: DataFrame) -> DataFrame:
    w = F.col(W)
    g = panel.filter(F.col("course_type").isNotNull()).groupBy("course_type").agg(
        F.count(w).alias("n"), F.avg(w).alias("mean"), F.stddev_samp(w).alias("std"),
        linear_quantiles(w, [0.0, 0.25, 0.5, 0.75, 1.0]).alias("_q"))
    names = ["min", "q25", "median", "q75", "max"]
    return g.select("course_type", "n", "mean", "std", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def period_growth(history: DataFrame) -> DataFrame:
    return history.groupBy("semester_ordinal", "semester_code").agg(
        F.count("course_id").alias("n_rows"), F.count_distinct("course_id").alias("n_courses"))


CORR_VARIABLES = ["cutoff_weight", "credits", "grade_level", "semester_ordinal", "is_required",
                  "semesters_offered"]


def correlation_matrix(rows: DataFrame, variables: list[str] = CORR_VARIABLES) -> DataFrame:
    """All ordered pairs of variables: pairwise-complete Pearson r and pair count.

    One pass: every pair's statistics are aggregates of the same scan.
    """
    cols = {v: F.col(v).cast("double") for v in variables}
    aggs = []
    for i, a in enumerate(variables):
        for b in variables[i:]:
            both = cols[a].isNotNull() & cols[b].isNotNull()
            aggs.append(F.count_if(both).alias(f"n__{a}__{b}"))
            if a == b:
                sd = F.stddev_samp(cols[a])
                aggs.append(F.when(sd > 0, F.lit(1.0)).alias(f"r__{a}__{b}"))
            else:
                aggs.append(safe_corr(cols[a], cols[b]).alias(f"r__{a}__{b}"))
    wide = rows.agg(*aggs)
    pairs = []
    for a in variables:
        for b in variables:
            x, y = (a, b) if variables.index(a) <= variables.index(b) else (b, a)
            pairs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                  F.col(f"r__{x}__{y}").alias("corr"), F.col(f"n__{x}__{y}").alias("n")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def lag_correlation(with_lags: DataFrame, min_pairs: int = 10) -> DataFrame:
    a, b = F.col("prev_1_weight"), F.col(W)
    g = with_lags.agg(F.count_if(a.isNotNull() & b.isNotNull()).alias("pairs"), safe_corr(a, b).alias("r"))
    return g.select("pairs", F.when(F.col("pairs") > min_pairs, F.col("r")).alias("corr"))


def early_recent_shift(panel: DataFrame, split: int = EARLY_LAST_ORDINAL) -> DataFrame:
    o = F.col("semester_ordinal")
    g = panel.agg(F.avg(F.when(o <= split, F.col(W))).alias("early_mean"),
                  F.avg(F.when(o > split, F.col(W))).alias("recent_mean"))
    up = F.coalesce(F.col("recent_mean") > F.col("early_mean"), F.lit(False))
    return g.select("early_mean", "recent_mean", F.when(up, "UP").otherwise("DOWN").alias("direction"))


def name_period_pivot(history: DataFrame, k: int = 25) -> DataFrame:
    """Maximum weight per (name, period) for the k names offered in the most periods."""
    named = history.filter(F.col("course_name").isNotNull())
    spans = named.groupBy("course_name").agg(F.count_distinct("semester_ordinal").alias("periods"))
    top = spans.orderBy(F.col("periods").desc(), F.col("course_name").asc()).limit(k)
    rows = named.join(top.select("course_name"), "course_name", "left_semi")
    wide = rows.groupBy("course_name").pivot("semester_code", CALENDAR).agg(F.max(W))
    cells = [F.col(f"`{c}`") for c in CALENDAR]
    n_cells = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in cells)
    total = sum(F.coalesce(c, F.lit(0.0)) for c in cells)
    out = wide.select("course_name", F.try_divide(total, n_cells).alias("row_mean"),
                      *[F.col(f"`{c}`").alias(f"p{c}") for c in CALENDAR])
    order = Window.orderBy(F.col("row_mean").desc_nulls_last(), F.col("course_name").asc())
    out = out.withColumn("row_order", F.row_number().over(order))
    return out.select("course_name", "row_order", "row_mean", *[f"p{c}" for c in CALENDAR])


def recent_column(code: str) -> str:
    return f"c{code[:3]}_{code[3]}"


def cluster_recent_pivot(panel: DataFrame, codes: list[str] = RECENT_CODES) -> DataFrame:
    rows = with_cluster(panel).filter(F.col("semester_code").isin(codes))
    wide = rows.groupBy("dept_cluster").pivot("semester_code", codes).agg(F.avg(W))
    return wide.select("dept_cluster", *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(recent_column(c))
                                         for c in codes])


def equal_width_histogram(values: DataFrame, value: str, bins: int = HIST_BINS,
                          group: list[str] | None = None) -> DataFrame:
    """Equal-width histogram between each group's min and max, all bins present.

    A value falls in bin floor((x - m) / w) + 1; the maximum goes to the last bin and
    every value goes to bin 1 when max = min. Groups are few (one row of bounds each),
    so the bounds join is a small equi-join; without groups the bounds are a scalar.
    """
    group = group or []
    x = F.col(value)
    v = values.filter(x.isNotNull())
    bounds = v.groupBy(*group).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.avg(x).alias("_mean"))
    if group:
        joined = v.join(bounds, group, "inner")
    else:
        b0 = v.select(F.struct(F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.avg(x).alias("_mean"))).scalar()
        joined = v.select("*", *[b0.getField(c).alias(c) for c in ("_lo", "_hi", "_mean")])
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((x - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = joined.groupBy(*group, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*group, "bin"], "left")
    return out.select(*group, "bin",
                      (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                      (F.col("_lo") + F.col("bin") * width).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      F.col("_mean").alias("mean"))


def weight_histogram(panel: DataFrame) -> DataFrame:
    h = equal_width_histogram(panel, W)
    med = panel.agg(F.percentile(W, 0.5)).scalar()
    return h.select("bin", "lower", "upper", "count", "mean", med.alias("median"))


def weight_density(panel: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian KDE on a fixed grid with Scott's bandwidth h = sigma * n^(-1/5).

    Values are first collapsed to (value, multiplicity), so the work is
    distinct values x grid points, spread over the cluster, never all pairs of rows.
    """
    x = F.col(W)
    vals = panel.filter(x.isNotNull()).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    st = panel.select(F.struct(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
                               F.stddev_samp(x).alias("s"))).scalar()
    n, m, M, s = (st.getField(c) for c in ("n", "lo", "hi", "s"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (M - m) / (points - 1)
    ks = vals.select("x", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("k"))
    g = m + (F.col("k") - 1) * step
    contrib = ks.select("k", (F.col("c") * F.exp(-0.5 * F.pow(F.try_divide(g - F.col("x"), h), 2))).alias("v"))
    sums = contrib.groupBy("k").agg(F.sum("v").alias("sv"))
    grid = panel.sparkSession.range(1, points + 1).select(F.col("id").cast("int").alias("k"))
    ok = (n >= 2) & (s > 0)
    dens = F.when(ok, F.try_divide(F.col("sv"), n * h * math.sqrt(2 * math.pi)))
    return grid.join(sums, "k", "left").select(
        "k", (m + (F.col("k") - 1) * step).alias("grid"), dens.alias("density"))


def weight_frequency(panel: DataFrame, code: str = LATEST_CODE) -> DataFrame:
    latest = panel.filter(F.col("semester_code") == code)
    x = F.col(W)
    freq = latest.filter(x.isNotNull()).groupBy(W).agg(F.count(F.lit(1)).alias("count"))
    st = latest.select(F.struct(
        F.count(F.lit(1)).alias("rows"), F.avg(x).alias("mean"), F.percentile(x, 0.5).alias("median"),
        F.stddev_samp(x).alias("std"), F.max(x).alias("max"), F.count_if(x == 0).alias("_z"))).scalar()
    cols = {c: st.getField(c) for c in ("rows", "mean", "median", "std", "max", "_z")}
    return freq.select(W, "count", cols["rows"].alias("rows"), cols["mean"].alias("mean"),
                       cols["median"].alias("median"), cols["std"].alias("std"),
                       cols["max"].alias("max"),
                       F.try_divide(cols["_z"].cast("double"), cols["rows"]).alias("zero_share"))


def approx_weight_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-period quartiles and 90th percentile from a mergeable sketch (bounded memory)."""
    x = F.col(W)
    g = panel.filter(x.isNotNull()).groupBy("semester_code").agg(
        F.count(x).alias("n"), F.percentile_approx(x, [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"))
    return g.select("semester_code", "n", *[F.col("_q")[i].alias(n) for i, n in
                                             enumerate(["q25", "q50", "q75", "q90"])])


def approx_distinct(rows: DataFrame, group: str, values: list[str], bits: int = 12) -> DataFrame:
    """Approximate distinct counts of several columns per group, from one pass of theta
    sketches: exact up to 2**bits values, within a few per cent beyond. Output columns are
    named after ``values``."""
    return rows.groupBy(group).agg(*[
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(v, bits)), F.lit(0)).cast("long").alias(v)
        for v in values])

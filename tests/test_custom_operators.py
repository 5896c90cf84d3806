"""Parallel exact quantiles and global ranking against Spark's single-task built-ins."""

import pytest
from pyspark.sql import functions as F

from lotpanel.operators.quantiles import exact_quantiles, quantile_values

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
NAMES = [f"q{i}" for i in range(len(PROBS))]


@pytest.fixture(scope="module")
def values(spark):
    base = spark.range(0, 20011).select(
        (F.col("id") % 5).cast("string").alias("g"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.round(F.rand(11) * 50, 1)).alias("v"),
        (F.col("id") % 4).alias("w"))
    odd = spark.createDataFrame(
        [("single", 3.5, 1), ("ties", 2.0, 1), ("ties", 2.0, 1), ("ties", 2.0, 2), ("nulls", None, 1),
         ("two", -1.0, 1), ("two", 1.0, 1)], "g string, v double, w long")
    return base.unionByName(odd).repartition(7)


def _expected(df, weighted):
    agg = F.percentile("v", F.lit(PROBS), F.col("w")) if weighted else F.percentile("v", PROBS)
    src = df.filter(F.col("w") > 0) if weighted else df
    return {r.g: r.q for r in src.groupBy("g").agg(agg.alias("q")).collect() if r.q is not None}


@pytest.mark.parametrize("weighted", [False, True])
def test_grouped_quantiles_equal_percentile(spark, values, weighted):
    got = exact_quantiles(values, "v", PROBS, NAMES, ["g"], weight="w" if weighted else None).collect()
    expected = _expected(values, weighted)
    assert {r.g for r in got} == set(expected)
    for r in got:
        for i, name in enumerate(NAMES):
            assert r[name] == pytest.approx(expected[r.g][i], abs=1e-9), (r.g, name)


def test_global_quantiles(spark, values):
    want = values.agg(F.percentile("v", PROBS)).first()[0]
    assert quantile_values(values, "v", PROBS) == pytest.approx(want, abs=1e-9)

"""Temporal split and last-value baseline against SQL."""

import pytest

from frames import assert_same
from lotpanel.plans import model_jobs as mj

CASES = [
    ("temporal_split", mj.temporal_split, mj.TEMPORAL_SPLIT_SQL, ["semester_code", "course_key"]),
    ("baseline_predict", mj.baseline_predict, mj.BASELINE_PREDICT_SQL, ["semester_code", "course_key"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, name, job, sql, keys, which):
    base, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    assert_same(job(spark, base), con.execute(sql).fetchdf(), keys)


def test_splits_partition_the_rows(spark, sf_dir):
    df = mj.temporal_split(spark, sf_dir)
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert set(counts) <= {"train", "val", "test"}
    assert sum(counts.values()) == df.count()

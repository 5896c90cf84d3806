"""The command-line runner writes a job's result."""

import os
import tempfile

from lotpanel.__main__ import main
from lotpanel.jobs import catalogue


def test_catalogue_lists_jobs():
    jobs = catalogue()
    assert {"feature_mart", "offer_clean", "evaluation_report", "asof_score_listing"} <= set(jobs)
    assert "panel" not in jobs and "offers" not in jobs


def test_run_writes_result(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="lotpanel-cli-"), "overview")
    assert main(["run", "dataset_overview", sf_dir, out]) == 0
    df = spark.read.parquet(out)
    assert df.count() == 1
    assert df.columns[0] == "rows"

"""Catalogue of runnable jobs: name -> job(spark, base_dir) -> DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotpanel.plans import app_jobs, eval_jobs, model_jobs, panel_jobs, report_jobs, scan_jobs, table_jobs

Job = Callable[[SparkSession, str], DataFrame]

MODULES = [panel_jobs, report_jobs, eval_jobs, scan_jobs, app_jobs, model_jobs, table_jobs]
HELPERS = {"offers", "sheet", "panel", "history", "demand", "preds", "meta", "probes", "snapshot_pages",
           "joined_history", "models", "tables_dir", "store_panel", "merge_scraped", "stored_panel", "feature_sources", "latest_with_trend", "with_required_and_position",
           "segment_rows", "asof_scoring_features_sql", "rising_falling_from", "top_latest_from"}


def catalogue() -> dict[str, Job]:
    """Every public job of the plan modules."""
    out: dict[str, Job] = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and name not in HELPERS \
                    and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out

"""Run Python code of this package on the executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

import lotpanel


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with workers that can import this package.

    Workers look for it where the driver found it, which serves local sessions started from
    any folder. On a cluster, install the package or pass it with ``--py-files``.
    """
    home = os.path.dirname(os.path.dirname(os.path.abspath(lotpanel.__file__)))
    environment = df.sparkSession.sparkContext.environment
    if home not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [environment.get("PYTHONPATH"), home]))
    return df.mapInArrow(run, schema)

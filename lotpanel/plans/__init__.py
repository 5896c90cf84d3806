"""Composite jobs: each reads the raw tables under a base folder and returns a result.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` so it can be run
from a scheduler, a notebook or the command line the same way.
"""

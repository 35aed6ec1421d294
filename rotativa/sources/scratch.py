"""Intermediate tables in the shared work folder: lineage is cut where any executor can read it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rotativa.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and return the written table.

    Unlike a cache, the result survives lost executors and is never computed twice.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

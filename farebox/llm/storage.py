"""Intermediate tables that every executor can read again after another one is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.session import new_run_dir


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet in the shared work folder and read it back."""
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

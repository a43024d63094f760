"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_output_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as a Parquet table and read it back.

    Later stages read only the columns they need, and a lost executor costs no
    more than reading the table again.
    """
    path = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)

"""Cutting a job's lineage at a table in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagelake.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later stages then start from files that outlive any executor, and Spark
    plans their joins from the table's true size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

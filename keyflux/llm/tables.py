"""Written intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyflux.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed columns and read back, so that later steps never recompute it."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

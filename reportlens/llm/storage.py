"""Intermediate tables of the corpus jobs, written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reportlens.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    The plan runs once however often the result is used, and a lost executor
    costs a re-read of files that every executor can see.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Corpus tables and intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger import runtime


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as a table below the session's checkpoint
    folder, which all executors share: a lost executor repeats its own tasks,
    not what came before."""
    path = runtime.fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

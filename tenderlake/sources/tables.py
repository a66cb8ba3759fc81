"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def tender_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export rows: every column as the export's text, plus ``source_file``."""
    return read_table(spark, folder, "tender_rows")

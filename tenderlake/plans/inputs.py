"""Inputs shared by the report jobs, read lazily from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.curate import apply_types, curate
from tenderlake.sources.tables import tender_rows


def curated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table over ``<folder>/tender_rows.parquet``.

    Curation is a projection, so a report reading three curated columns
    scans only the raw columns those three are computed from.
    """
    return curate(tender_rows(spark, folder))


def typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``tender_rows`` with every export column in its declared type."""
    return apply_types(tender_rows(spark, folder))

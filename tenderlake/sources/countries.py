"""The country list that drives the downloads, and the download manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.sources.tables import read_table

# Where the monthly export archives are published; ``<cc>`` is replaced by
# the lower-cased country code.
DEFAULT_URL_TEMPLATE = "https://downloads.example.org/tenders/data-<cc>-csv.zip"


def read_countries(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a country list with an ``ISO2`` (or ``iso2``) column.

    The published list is a comma CSV with a header; Parquet works too.
    Columns are returned as ``iso2`` and, when present, ``country_name``.
    """
    if fmt == "csv":
        df = spark.read.csv(path, header=True)
    else:
        df = spark.read.format(fmt).load(path)
    lower = {c.lower(): c for c in df.columns}
    cols = [F.col(lower["iso2"]).alias("iso2")]
    if "country_name" in lower:
        cols.append(F.col(lower["country_name"]).alias("country_name"))
    return df.select(*cols)


def country_list(countries: DataFrame) -> DataFrame:
    """Each code as written, how often it occurs and whether it is two
    upper-case ASCII letters."""
    return (
        countries.where(F.col("iso2").isNotNull())
        .groupBy("iso2")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("well_formed", F.col("iso2").rlike(r"\A[A-Z]{2}\z"))
    )


def archive_manifest(countries: DataFrame, url_template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """One archive URL and lake directory per distinct lower-cased code.

    Codes are only lower-cased (``SI `` keeps its blank), because the
    archive name is built from the code as listed.
    """
    codes = (
        countries.where(F.col("iso2").isNotNull())
        .select(F.lower("iso2").alias("country"))
        .distinct()
    )
    return codes.select(
        "country",
        F.replace(F.lit(url_template), F.lit("<cc>"), F.col("country")).alias("url"),
        F.concat(F.lit("country_data/"), F.col("country")).alias("lake_dir"),
    )


def country_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each code as written, how often it occurs and whether it is two upper-case ASCII
    letters. Reads the tables in ``folder``."""
    return country_list(read_table(spark, folder, "country_codes"))


def archive_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """One archive URL and lake directory per distinct lower-cased code. Reads the tables
    in ``folder``."""
    return archive_manifest(read_table(spark, folder, "country_codes"))


# Expected-result SQL (DuckDB) over `country_codes`.
COUNTRY_LIST_SQL = """
SELECT iso2, count(*) AS n_rows, regexp_full_match(iso2, '[A-Z]{2}') AS well_formed
FROM country_codes WHERE iso2 IS NOT NULL GROUP BY iso2
"""

ARCHIVE_MANIFEST_SQL = f"""
SELECT country, replace('{DEFAULT_URL_TEMPLATE}', '<cc>', country) AS url,
       'country_data/' || country AS lake_dir
FROM (SELECT DISTINCT lower(iso2) AS country FROM country_codes WHERE iso2 IS NOT NULL)
"""

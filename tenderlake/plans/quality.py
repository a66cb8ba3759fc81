"""Checks that validate each monthly load of raw export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.columns import declared_type
from tenderlake.functions.parse import parse_declared, parse_year, yes_no
from tenderlake.operators.curate import curate, declared_sql, money_sql, timestamp_sql
from tenderlake.operators.relational import require
from tenderlake.session import use_utc
from tenderlake.sources.storage import work_dir
from tenderlake.sources.tables import tender_rows

ROW_ID = ["source_file", "tender_id", "lot_row_nr", "bid_row_nr", "bidder_row_nr"]

# Columns whose failure to parse sends a row to quarantine, in report order.
QUARANTINE_CHECKS = ("tender_year", "tender_awardDecisionDate", "tender_finalPrice_EUR")


def typed_columns_of(raw: DataFrame) -> list[str]:
    """Columns of ``raw`` that typing converts (everything not declared text)."""
    return [c for c in raw.columns if declared_type(c) != "string"]


def _fails(c: str):
    """True when the raw text is present but does not parse."""
    return F.col(c).isNotNull() & parse_declared(F.col(c), declared_type(c)).isNull()


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Per typed column: rows, NULL raw values and unparsable raw values.

    One global aggregation computes every count in a single scan (partial
    counts per partition, one tiny final row), then the row is unpivoted to
    one row per column.
    """
    use_utc(raw.sparkSession)
    cols = typed_columns_of(raw)
    counts = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null__{c}") for c in cols],
        *[F.count(F.when(_fails(c), 1)).alias(f"bad__{c}") for c in cols],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"null__{c}").alias("n_null"),
                    F.col(f"bad__{c}").alias("n_unparsable"),
                )
                for c in cols
            ]
        )
    ).alias("s")
    return counts.select("n_rows", stacked).select(
        "s.column_name", "n_rows", "s.n_null", "s.n_unparsable"
    )


def failing_columns(checks: tuple[str, ...] = QUARANTINE_CHECKS):
    """Array of the checked columns that fail to parse on a row, in order."""
    return F.filter(
        F.array(*[F.when(_fails(c), F.lit(c)) for c in checks]), lambda x: x.isNotNull()
    )


def split_quarantine(raw: DataFrame, checks: tuple[str, ...] = QUARANTINE_CHECKS):
    """Split raw rows into (clean, quarantined); together they are the input.

    Quarantined rows carry ``bad_columns``, the failing checked columns.
    """
    use_utc(raw.sparkSession)
    tagged = raw.withColumn("bad_columns", failing_columns(checks))
    clean = tagged.where(F.size("bad_columns") == 0).drop("bad_columns")
    bad = tagged.where(F.size("bad_columns") > 0)
    return clean, bad


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Rows whose year, award date or price text does not parse, with reasons."""
    _, bad = split_quarantine(raw)
    return bad.select(*ROW_ID, "bad_columns")


def route_bad_rows(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Write quarantined rows (all raw columns plus reasons) as Parquet and
    return the curated clean rows for the snapshot."""
    clean, bad = split_quarantine(raw)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return curate(clean)


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once with every column equal (NULL equal
    to NULL), with their number of copies. Rows differing only in
    ``source_file`` are not copies.

    Equal rows have equal hashes, so only rows whose hash occurs twice are compared
    whole. All others are counted by 8 bytes instead of all their columns.
    """
    hashed = raw.withColumn("row_hash", F.xxhash64(*raw.columns))
    twice = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row_hash")
    return (
        hashed.join(twice, "row_hash", "left_semi")
        .groupBy("row_hash", *raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*ROW_ID, "copies")
    )


def flag_value_profile(raw: DataFrame) -> DataFrame:
    """Every raw EU-funding flag value, its row count and its curated meaning."""
    return (
        raw.groupBy(F.col("tender_isEUFunded").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("eu_funded", yes_no("raw_value"))
    )


def bidder_name_variants(raw: DataFrame) -> DataFrame:
    """Bidder ids published under more than one exact spelling of their name.

    The set of spellings per id is small (it is bounded by the distinct
    names), and ``collect_set`` is combined per partition before the shuffle.
    """
    named = require(raw, "bidder_id", "bidder_name")
    return (
        named.groupBy("bidder_id")
        .agg(
            F.count_distinct("bidder_name").alias("n_names"),
            F.array_sort(F.collect_set("bidder_name")).alias("names"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_names") >= 2)
        .select("bidder_id", "n_names", "names", "n_rows")
    )


def late_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per lake file, rows whose tender year is earlier than the file's year."""
    use_utc(raw.sparkSession)
    file_year = F.regexp_extract("source_file", r"data-[^/-]*-([0-9]{4})", 1).try_cast("int")
    year = parse_year("tender_year")
    return (
        raw.select("source_file", file_year.alias("file_year"), year.alias("y"))
        .groupBy("source_file", "file_year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("y") < F.col("file_year"), 1)).alias("n_late"),
            F.count(F.when(F.col("y").isNull(), 1)).alias("n_unknown_year"),
        )
    )


def raw_quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column: rows, NULL raw values and unparsable raw values. Reads the tables
    in ``folder``."""
    return raw_quality_profile(tender_rows(spark, folder))


def quarantine_bad_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route ``tender_rows``: quarantined rows are written with their
    reasons, clean rows go on to curation; returns the quarantine."""
    path = work_dir(spark, "quarantine")
    route_bad_rows(tender_rows(spark, folder), path)
    return spark.read.parquet(path).select(*ROW_ID, "bad_columns")


def duplicate_raw_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows occurring more than once with every column equal (NULL equal to NULL), with
    their number of copies. Reads the tables in ``folder``."""
    return duplicate_raw_rows(tender_rows(spark, folder))


def flag_value_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw EU-funding flag value, its row count and its curated meaning. Reads the
    tables in ``folder``."""
    return flag_value_profile(tender_rows(spark, folder))


def bidder_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bidder ids published under more than one exact spelling of their name. Reads the
    tables in ``folder``."""
    return bidder_name_variants(tender_rows(spark, folder))


def late_rows_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per lake file, rows whose tender year is earlier than the file's year. Reads the
    tables in ``folder``."""
    return late_rows_by_file(tender_rows(spark, folder))


# Expected-result SQL (DuckDB) over `tender_rows`. The typed tender_rows columns are
# the year, three dates, five prices and four counts.
TYPED_TENDER_ROW_COLUMNS = (
    "tender_year", "tender_bidDeadline", "tender_awardDecisionDate", "tender_contractSignatureDate",
    "tender_estimatedPrice_EUR", "tender_finalPrice", "tender_finalPrice_EUR",
    "tender_awardCriteria_count", "tender_lots_count", "lot_estimatedPrice_EUR",
    "lot_bidsCount", "lot_smeBidsCount", "bid_price_EUR",
)

RAW_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {declared_sql(c)} IS NULL) AS n_unparsable "
    f"FROM tender_rows"
    for c in TYPED_TENDER_ROW_COLUMNS
)

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT source_file, tender_id, lot_row_nr, bid_row_nr, bidder_row_nr, bad_columns FROM (
  SELECT *, list_filter([
    CASE WHEN tender_year IS NOT NULL AND {timestamp_sql('tender_year')} IS NULL THEN 'tender_year' END,
    CASE WHEN tender_awardDecisionDate IS NOT NULL AND {timestamp_sql('tender_awardDecisionDate')} IS NULL
         THEN 'tender_awardDecisionDate' END,
    CASE WHEN tender_finalPrice_EUR IS NOT NULL AND {money_sql('tender_finalPrice_EUR')} IS NULL
         THEN 'tender_finalPrice_EUR' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM tender_rows)
WHERE len(bad_columns) > 0
"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT source_file, tender_id, lot_row_nr, bid_row_nr, bidder_row_nr, copies
FROM (SELECT *, count(*) AS copies FROM tender_rows GROUP BY ALL)
WHERE copies > 1
"""

FLAG_VALUE_PROFILE_SQL = """
SELECT tender_isEUFunded AS raw_value, count(*) AS n_rows,
       CASE tender_isEUFunded WHEN 'yes' THEN TRUE WHEN 'no' THEN FALSE END AS eu_funded
FROM tender_rows GROUP BY tender_isEUFunded
"""

BIDDER_NAME_VARIANTS_SQL = """
SELECT bidder_id, count(DISTINCT bidder_name) AS n_names, list_sort(list(DISTINCT bidder_name)) AS names,
       count(*) AS n_rows
FROM tender_rows WHERE bidder_id IS NOT NULL AND bidder_name IS NOT NULL
GROUP BY bidder_id HAVING count(DISTINCT bidder_name) >= 2
"""

LATE_ROWS_BY_FILE_SQL = f"""
SELECT source_file, file_year, count(*) AS n_rows,
       count(*) FILTER (WHERE y < file_year) AS n_late, count(*) FILTER (WHERE y IS NULL) AS n_unknown_year
FROM (SELECT source_file,
             TRY_CAST(regexp_extract(source_file, 'data-[^/-]*-([0-9]{{4}})', 1) AS INTEGER) AS file_year,
             CAST(year({timestamp_sql('tender_year')}) AS INTEGER) AS y
      FROM tender_rows)
GROUP BY source_file, file_year
"""

"""Reports over the archive download log of the monthly runs.

The log may repeat a line; attempts are first reduced to one row per
``attempt_id``. "Latest" means greatest ``started_at``, ties going to the
greater ``attempt_id``; ``max_by`` over that pair picks it inside the
aggregation, without a window or a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.sources.tables import read_table, tender_rows


def _latest():
    """Ordering of attempts: started_at, ties to the greater attempt_id."""
    return F.struct("started_at", "attempt_id")


def _ok():
    return F.col("http_status") == 200


def unique_attempts(log: DataFrame) -> DataFrame:
    """One row per download attempt (repeated log lines are exact copies)."""
    return log.dropDuplicates(["attempt_id"])


def fetch_status_latest(log: DataFrame) -> DataFrame:
    """Per monthly run and country code: attempts, success, final status and
    the size of the latest successful download."""
    return (
        unique_attempts(log)
        .groupBy("run_id", "iso2")
        .agg(
            F.max("run_date").alias("run_date"),
            F.count_distinct("attempt_id").alias("attempts"),
            F.coalesce(F.max(_ok()), F.lit(False)).alias("ok"),
            F.max_by("http_status", _latest()).alias("final_status"),
            F.max_by("n_bytes", F.when(_ok(), _latest())).alias("n_bytes"),
        )
    )


def fetch_history_summary(log: DataFrame) -> DataFrame:
    """Per country code: runs tried, runs that succeeded, the last good run
    and the size of the latest successful download."""
    return (
        unique_attempts(log)
        .groupBy("iso2")
        .agg(
            F.count_distinct("run_id").alias("n_runs"),
            F.count_distinct(F.when(_ok(), F.col("run_id"))).alias("n_ok_runs"),
            F.max(F.when(_ok(), F.col("run_date"))).alias("last_ok_run_date"),
            F.max_by("n_bytes", F.when(_ok(), _latest())).alias("last_n_bytes"),
        )
    )


def resume_interrupted_run(log: DataFrame, countries: DataFrame) -> DataFrame:
    """Country codes whose archive still has to be fetched in the latest run.

    A code is done when an attempt of that run returned 200, or 404 (no
    archive exists, so a retry cannot help). The latest run is a one-row
    aggregate, joined back on ``run_id`` as a broadcast.
    """
    attempts = unique_attempts(log)
    latest = attempts.agg(F.max(F.struct("run_date", "run_id")).alias("r")).select("r.run_id")
    in_run = attempts.join(F.broadcast(latest), "run_id")
    per_code = in_run.groupBy(F.lower("iso2").alias("code")).agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.max(F.col("http_status").isin(200, 404)).alias("done"),
        F.max_by("http_status", _latest()).alias("last_status"),
    )
    codes = countries.where(F.col("iso2").isNotNull()).select(F.lower("iso2").alias("code")).distinct()
    return (
        codes.join(per_code, "code", "left")
        .where(~F.coalesce(F.col("done"), F.lit(False)))
        .select(
            "code",
            F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
            "last_status",
        )
    )


#: ``data-<cc>-<yyyy>`` at the start of a file's name.
_FILE_NAME = r"(?:^|/)data-([a-z]{2})-([0-9]{4})[.-][^/]*$"


def lake_completeness(log: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare the files that archives listed with those that landed in the lake.

    Listed are the members of each country's latest successful download; ``landed``
    has one row per raw row with its ``source_file``. Files count by the country and
    year in their names; others are ignored. One row per country and year: ``state``
    (``complete``, ``missing`` or ``unlisted``), landed files and rows, and the run of
    the country's latest successful download.
    """
    country = F.lower(F.trim("iso2"))
    latest = log.where(F.col("http_status") == 200).groupBy(country.alias("country")).agg(
        F.max_by(F.struct("members", "run_date"), _latest()).alias("r")
    ).select("country", "r.*")
    key = lambda name: [F.regexp_extract(name, _FILE_NAME, 1).alias("country"), F.regexp_extract(name, _FILE_NAME, 2).alias("file_year")]
    listed = latest.select(F.explode("members").alias("file")).select(*key("file")).where("country <> ''").distinct()
    # Rows are counted per file first, so few rows are left to match and join.
    files = landed.groupBy("source_file").agg(F.count("*").alias("n")).select(*key("source_file"), "n").where("country <> ''")
    found = files.groupBy("country", "file_year").agg(F.count("*").alias("n_files"), F.sum("n").alias("n_rows"))
    both = listed.withColumn("listed", F.lit(True)).join(found, ["country", "file_year"], "full")
    state = F.when(F.col("listed") & F.col("n_files").isNotNull(), "complete").when(F.col("listed"), "missing").otherwise("unlisted")
    return both.join(latest.select("country", "run_date"), "country", "left").select(
        "country", F.col("file_year").cast("int").alias("file_year"), state.alias("state"),
        F.coalesce("n_files", F.lit(0)).alias("n_files"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "run_date",
    )


def lake_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and file year, whether what the archives listed has landed in the lake."""
    return lake_completeness(read_table(spark, folder, "fetch_log"), tender_rows(spark, folder))


def fetch_status_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly run and country code: attempts, success, final status and the size of
    the latest successful download. Reads the tables in ``folder``."""
    return fetch_status_latest(read_table(spark, folder, "fetch_log"))


def fetch_history_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per country code: runs tried, runs that succeeded, the last good run and the size of
    the latest successful download. Reads the tables in ``folder``."""
    return fetch_history_summary(read_table(spark, folder, "fetch_log"))


def resume_interrupted_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes whose archive still has to be fetched in the latest run. Reads the
    tables in ``folder``."""
    return resume_interrupted_run(
        read_table(spark, folder, "fetch_log"), read_table(spark, folder, "country_codes")
    )


# Expected-result SQL (DuckDB) over `fetch_log` and `country_codes`.
_ATTEMPTS = "a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)"

FETCH_STATUS_LATEST_SQL = f"""
WITH {_ATTEMPTS}
SELECT run_id, iso2, max(run_date) AS run_date, count(DISTINCT attempt_id) AS attempts,
       coalesce(bool_or(http_status = 200), FALSE) AS ok,
       arg_max_null(http_status, (started_at, attempt_id)) AS final_status,
       arg_max_null(n_bytes, (started_at, attempt_id)) FILTER (WHERE http_status = 200) AS n_bytes
FROM a GROUP BY run_id, iso2
"""

FETCH_HISTORY_SUMMARY_SQL = f"""
WITH {_ATTEMPTS}
SELECT iso2, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT run_id) FILTER (WHERE http_status = 200) AS n_ok_runs,
       max(run_date) FILTER (WHERE http_status = 200) AS last_ok_run_date,
       arg_max_null(n_bytes, (started_at, attempt_id)) FILTER (WHERE http_status = 200) AS last_n_bytes
FROM a GROUP BY iso2
"""

RESUME_INTERRUPTED_RUN_SQL = f"""
WITH {_ATTEMPTS},
latest AS (SELECT run_id FROM a ORDER BY run_date DESC, run_id DESC LIMIT 1),
r AS (SELECT lower(iso2) AS code, count(DISTINCT attempt_id) AS attempts,
             bool_or(http_status IN (200, 404)) AS done,
             arg_max_null(http_status, (started_at, attempt_id)) AS last_status
      FROM a WHERE run_id = (SELECT run_id FROM latest) GROUP BY lower(iso2)),
codes AS (SELECT DISTINCT lower(iso2) AS code FROM country_codes WHERE iso2 IS NOT NULL)
SELECT codes.code, coalesce(r.attempts, 0) AS attempts, r.last_status
FROM codes LEFT JOIN r ON r.code = codes.code
WHERE NOT coalesce(r.done, FALSE)
"""

LAKE_COMPLETENESS_SQL = f"""
WITH {_ATTEMPTS},
latest AS (SELECT lower(trim(iso2)) AS country, arg_max_null(members, (started_at, attempt_id)) AS members,
                  arg_max_null(run_date, (started_at, attempt_id)) AS run_date
           FROM a WHERE http_status = 200 GROUP BY lower(trim(iso2))),
names AS (SELECT regexp_extract(f, '([^/]*)$', 1) AS name, TRUE AS listed, NULL AS file, 0 AS n
          FROM (SELECT unnest(members) AS f FROM latest)
          UNION ALL
          SELECT regexp_extract(source_file, '([^/]*)$', 1), FALSE, source_file, count(*) FROM tender_rows GROUP BY source_file),
k AS (SELECT substr(name, 6, 2) AS country, CAST(substr(name, 9, 4) AS INTEGER) AS file_year, listed, file, n
      FROM names WHERE regexp_matches(name, '^data-[a-z]{{2}}-[0-9]{{4}}[.-]'))
SELECT k.country, file_year,
       CASE WHEN bool_or(listed) AND bool_or(NOT listed) THEN 'complete' WHEN bool_or(listed) THEN 'missing' ELSE 'unlisted' END AS state,
       count(DISTINCT file) AS n_files, CAST(sum(n) AS BIGINT) AS n_rows, any_value(run_date) AS run_date
FROM k LEFT JOIN latest ON latest.country = k.country GROUP BY k.country, file_year
"""

"""The curated table as a named SQL view, for reports written as SQL text.

Registering the view costs nothing: ``spark.sql`` over it goes through the
same analyser and optimiser as the DataFrame reports, so column pruning and
filter pushdown reach the underlying scan either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans.inputs import curated_rows

VIEW = "data"

# The largest-suppliers report as Spark SQL over the curated view.
LARGEST_SUPPLIERS_SPARK_SQL = """
SELECT bidder_name, CAST(value AS DOUBLE) AS value FROM (
  SELECT bidder_name, sum(final_price) AS value FROM data
  WHERE bidder_name IS NOT NULL GROUP BY bidder_name
  ORDER BY value DESC NULLS LAST, bidder_name ASC NULLS LAST LIMIT 15)
ORDER BY value DESC NULLS LAST, bidder_name ASC NULLS LAST
"""


def register(data: DataFrame, name: str = VIEW) -> None:
    """Expose ``data`` to SQL as the temporary view ``name``."""
    data.createOrReplaceTempView(name)


def run(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text against the registered views."""
    return spark.sql(text)


def largest_suppliers_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """The largest-suppliers report run as SQL text over the ``data`` view."""
    register(curated_rows(spark, folder))
    return run(spark, LARGEST_SUPPLIERS_SPARK_SQL)

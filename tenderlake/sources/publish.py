"""Publishing report tables: each run replaces a table whole, never appends.

A target is either the session catalog (``saveAsTable``), a folder of
path-addressed tables in any file format, or any DataFrameWriter format
addressed by options, such as JDBC to a warehouse or a cloud warehouse
connector. Reports are small, so each is written as one file through one
final exchange of the finished report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableTarget:
    """Where report tables go.

    - ``kind="catalog"``: ``saveAsTable(f"{database}.{name}")``.
    - ``kind="path"``: ``save(f"{root}/{name}")`` in ``fmt``.
    - ``kind="format"``: ``format(fmt).options(**options)``, with the
      table name passed in the option named ``table_option``
      (``dbtable`` for JDBC, ``table`` for most warehouse connectors).
    """

    kind: str = "catalog"
    database: str | None = None
    root: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    table_option: str = "dbtable"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name


def write_table(df: DataFrame, name: str, target: TableTarget, single_file: bool = True) -> None:
    """Replace table ``name`` at ``target`` with the rows of ``df``."""
    # One final exchange of the (small) report; coalesce(1) would instead
    # pull the report's last aggregation into a single task.
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite")
    if target.kind == "catalog":
        writer.format(target.fmt).options(**target.options).saveAsTable(target.qualified(name))
    elif target.kind == "path":
        writer.format(target.fmt).options(**target.options).save(f"{target.root.rstrip('/')}/{name}")
    elif target.kind == "format":
        writer.format(target.fmt).options(**target.options).option(
            target.table_option, target.qualified(name)
        ).save()
    else:
        raise ValueError(f"unknown table target kind {target.kind!r}")


def read_table_back(spark: SparkSession, name: str, target: TableTarget) -> DataFrame:
    """Read a published table from ``target``."""
    if target.kind == "catalog":
        return spark.table(target.qualified(name))
    if target.kind == "path":
        return spark.read.format(target.fmt).options(**target.options).load(
            f"{target.root.rstrip('/')}/{name}"
        )
    return (
        spark.read.format(target.fmt)
        .options(**target.options)
        .option(target.table_option, target.qualified(name))
        .load()
    )


def publish(reports: Mapping[str, DataFrame], target: TableTarget) -> DataFrame:
    """Replace the table of each report.

    The writes are independent Spark jobs; they are submitted together from a
    small thread pool so the scheduler can overlap them. Only a named format is
    written to in turn, as other threads do not know formats that the session
    registered. Returns one row per table with the rows it holds after the run,
    read back from the target.
    """
    if target.kind == "format":
        for name, report in reports.items():
            write_table(report, name, target)
    else:
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            for done in [pool.submit(write_table, report, name, target) for name, report in reports.items()]:
                done.result()
    spark = next(iter(reports.values())).sparkSession
    counts = [
        read_table_back(spark, name, target).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in reports
    ]
    return reduce(DataFrame.unionByName, counts)


#: The column of money in each published report.
MONEY = ("value", "amount", "final_price")


def published_totals(spark: SparkSession, names: Sequence[str], target: TableTarget) -> DataFrame:
    """One row per published table, read back from the target: its full name, its rows
    and the total of its money column (NULL if no row has an amount)."""
    found = []
    for name in names:
        table = read_table_back(spark, name, target)
        money = next(c for c in MONEY if c in table.columns)
        totals = table.agg(F.count("*").alias("n_rows"), F.sum(money).alias("total"))
        found.append(totals.select(F.lit(target.qualified(name)).alias("table_name"), "n_rows", "total"))
    return reduce(DataFrame.unionByName, found)

"""Carry whole input rows through an operator, whatever their columns are named."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.session import checkpoint_dir
from tenderlake.sources.storage import work_dir

#: The struct column that holds the input row.
ROW = "input_row"
#: Rows that are sent to Python at a time. Texts may be long, and both sides hold a few batches.
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000


def few_at_a_time(docs: DataFrame) -> DataFrame:
    """Let the session send texts to Python in small batches."""
    name, most = BATCH
    if not 0 < int(docs.sparkSession.conf.get(name)) <= most:
        docs.sparkSession.conf.set(name, str(most))
    return docs


def carried(docs: DataFrame, **columns: Column) -> DataFrame:
    """The input row as one struct, so that no name clashes with ``columns``."""
    return few_at_a_time(docs).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW), *[c.alias(n) for n, c in columns.items()])


def unpacked(carried_rows: DataFrame) -> DataFrame:
    """Back to the columns of the input."""
    return carried_rows.select(f"{ROW}.*")


def stored(df: DataFrame) -> DataFrame:
    """Write to the shared checkpoint folder and go on from there: what was
    written survives lost executors and is not computed twice."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def saved(df: DataFrame, name: str) -> DataFrame:
    """As :func:`stored`, in columns: for tables that are read again in part."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts in the input rows of a batch, so that they need not be sent twice."""
    rows = batch[ROW]
    return rows.field(next(k for k, f in enumerate(rows.type) if f.name.lower() == "text"))

"""A Spark format for named tables in a shared folder.

For publishing where there is no warehouse: ``format("folder_tables")`` with the
options ``table`` (``results.largest_suppliers``) and ``location``. Writers put
Parquet files next to each other under new names, and a table changes when the
list of its files is replaced in one move. So readers see the old rows or the new
ones, never a mixture or a missing table. Files of earlier contents stay.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from tenderlake.sources.archives import open_filesystem

_CURRENT = "current.json"


@dataclass
class Written(WriterCommitMessage):
    """The file that one task wrote, if it had rows."""

    name: str | None


class _Table:
    """Where a table's files lie."""

    def __init__(self, options: dict[str, str]) -> None:
        for name in ("table", "location"):
            if not options.get(name):
                raise ValueError(f"format folder_tables needs the option {name!r}")
        self.name, self.location = options["table"], options["location"]
        if "/" in self.name or self.name.startswith("."):
            raise ValueError(f"{self.name!r} is not a table name")

    def opened(self) -> tuple[fs.FileSystem, str]:
        system, root = open_filesystem(self.location)
        return system, f"{root.rstrip('/')}/{self.name}"

    def current(self) -> dict | None:
        """Schema and files of the table; None if there is no such table."""
        system, folder = self.opened()
        if system.get_file_info(f"{folder}/{_CURRENT}").type == fs.FileType.NotFound:
            return None
        with system.open_input_stream(f"{folder}/{_CURRENT}") as stream:
            return json.loads(stream.read())


class _Writer(DataSourceArrowWriter):
    def __init__(self, table: _Table, schema: StructType, overwrite: bool) -> None:
        self.table, self.schema, self.overwrite = table, schema, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = self.table.opened()
        name, out = f"{uuid4().hex}.parquet", None
        for batch in iterator:
            if out is None:
                system.create_dir(folder, recursive=True)
                out = pq.ParquetWriter(f"{folder}/{name}", batch.schema, filesystem=system)
            out.write_batch(batch)
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = self.table.opened()
        system.create_dir(folder, recursive=True)
        held = None if self.overwrite else self.table.current()
        files = [*(held["files"] if held else []), *(m.name for m in messages if m and m.name)]
        new = f"{folder}/{uuid4().hex}.json"
        with system.open_output_stream(new) as out:
            out.write(json.dumps({"schema": self.schema.jsonValue(), "files": files}).encode())
        system.move(new, f"{folder}/{_CURRENT}")


class _Reader(DataSourceReader):
    def __init__(self, table: _Table) -> None:
        self.table = table

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(name) for name in self.table.current()["files"]] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is not None:
            system, folder = self.table.opened()
            with system.open_input_file(f"{folder}/{partition.value}") as file:
                yield from pq.ParquetFile(file).iter_batches()


class FolderTables(DataSource):
    """The format ``folder_tables``; see the module."""

    @classmethod
    def name(cls) -> str:
        return "folder_tables"

    def schema(self) -> StructType:
        table = _Table(self.options)
        found = table.current()
        if found is None:
            raise ValueError(f"there is no table {table.name!r} in {table.location}")
        return StructType.fromJson(found["schema"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(_Table(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(_Table(self.options), schema, overwrite)


def register_folder_tables(spark: SparkSession) -> None:
    """Make ``format("folder_tables")`` known to the session."""
    spark.dataSource.register(FolderTables)

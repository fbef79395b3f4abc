"""Stream sources, and the tables that streams and hourly jobs add to batch by batch.

A batch writes its rows for all tables first and then one small marker, so either all of
them count or none, and a batch that is run again after a stop adds nothing. Batches are merged
by the twenty, and merged ones by the twenty again, so a reader opens few folders however long
a stream has run. Folders are never removed here: a reader may still hold them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.sources.storage import create_marker, is_folder, list_names

MERGE_EVERY = 20


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType | str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``data_dir`` with a fixed schema.

    The table is one file or a folder; files added to the folder are read by the next run.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table):
        return reader.parquet(table)
    # Spark streams folders only, so a single file is picked out of the one that holds it.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


class BatchTables:
    """Tables below ``area`` with the given schemas, grown by numbered batches from 0.

    ``merge`` names, for tables whose rows can be combined, the function that does so when
    batches are merged; other tables keep all rows.
    """

    def __init__(self, spark: SparkSession, area: str, schemas: dict[str, str], merge: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark, self.area, self.schemas, self.merge = spark, area, schemas, merge or {}

    def _parts(self) -> list[tuple[int, int, str, str]]:
        """First and last batch, progress and folder of everything committed."""
        found = [name.split("_") for name in list_names(self.spark, f"{self.area}/commits")]
        return [(int(first), int(last), progress, folder) for first, last, progress, folder in found]

    def _cover(self, first: int, last: int | None = None) -> list[str]:
        """Folders that hold the batches from ``first`` on once each, merged ones where there are any."""
        longest: dict[int, tuple[int, str]] = {}
        for start, end, _, folder in sorted(self._parts()):
            if last is None or end <= last:
                longest[start] = (end, folder)
        folders = []
        while first in longest:
            end, folder = longest[first]
            folders.append(folder)
            first = end + 1
        return folders

    def last(self) -> int:
        """Number of the newest batch; -1 before the first."""
        return max((part[1] for part in self._parts()), default=-1)

    def progress(self) -> list[int]:
        """How far the newest batch had read its sources, as it was told to ``add``."""
        newest = max(self._parts(), default=None, key=lambda part: part[1])
        return [int(n) for n in newest[2].split(",")] if newest and newest[2] else []

    def read(self, name: str, after: int = -1, until: int | None = None) -> DataFrame:
        """Rows of ``name`` that the batches after ``after``, up to ``until``, added."""
        folders = self._cover(after + 1, until)
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*(f"{self.area}/{name}/{folder}" for folder in folders))

    def _write(self, first: int, last: int, progress: str, tables: dict[str, DataFrame]) -> None:
        folder = uuid.uuid4().hex
        for name, rows in tables.items():
            fields = StructType.fromDDL(self.schemas[name]).fields
            rows.select(*(F.col(f.name).cast(f.dataType) for f in fields)).write.parquet(f"{self.area}/{name}/{folder}")
        create_marker(self.spark, f"{self.area}/commits/{first}_{last}_{progress}_{folder}")

    def add(self, batch: int, tables: dict[str, DataFrame], progress: tuple[int, ...] = ()) -> None:
        """Commit one batch with rows for every table."""
        upto = ",".join(map(str, progress))
        self._write(batch, batch, upto, tables)
        width = MERGE_EVERY
        while (batch + 1) % width == 0:
            first = batch + 1 - width
            rows = {name: self.read(name, first - 1, batch) for name in self.schemas}
            self._write(first, batch, upto, {name: self.merge.get(name, lambda df: df)(df) for name, df in rows.items()})
            width *= MERGE_EVERY


def run_batches(stream: DataFrame, tables: BatchTables, work: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
    """Process everything that arrived since the last run; ``work`` turns a batch into rows for ``tables``."""

    def run(batch: DataFrame, number: int) -> None:
        if number > tables.last():  # else it was committed just before a stop
            tables.add(number, work(batch))

    query = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{tables.area}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

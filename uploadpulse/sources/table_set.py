"""Stored tables that change together.

Every change of a set of tables first writes new folders of Parquet files, then one
commit record. The newest record names, for each table and partition,
the folders that count. Readers therefore see all tables before a change or all
after it, and a job that stops half-way leaves folders that nobody reads. A record
also holds the number of its batch, so a batch that is replayed after a stop is recognised.

Only one job may write to a set at a time. Folders that no record names any more are
removed by the run that wrote them; those of an earlier run stay on storage, unread.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from uploadpulse.sources.tables import write_table

PARTITION = "partition_key"
NO_BATCH = -1


class Storage:
    """Small files and folders on the file system that Spark uses for a path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        """Names in a folder; none if there is no such folder."""
        path = self._path(folder)
        return sorted(entry.getPath().getName() for entry in self._files.listStatus(path)) if self._files.exists(path) else []

    def read(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        """Writes a file that appears whole or not at all."""
        draft = self._path(f"{path}.{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(draft, self._path(path)):
            raise FileExistsError(path)

    def set_time(self, path: str, seconds: int) -> None:
        """Sets when a file was last changed, in epoch seconds."""
        self._files.setTimes(self._path(path), seconds * 1000, -1)

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)


class TableSet:
    """The tables under one folder. Each is partitioned by a number that its rows' ``partition_key`` column holds."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.storage = Storage(spark, self.root)
        self._written: set[str] = set()

    def record(self) -> dict:
        """The newest commit record: its ``batch`` and, by table and partition, the list of ``[folder, merged]``."""
        names = [name for name in self.storage.names(f"{self.root}/_commits") if name.endswith(".json")]
        return json.loads(self.storage.read(f"{self.root}/_commits/{names[-1]}")) if names else {"number": 0, "batch": NO_BATCH, "tables": {}}

    def partitions(self, table: str) -> dict[str, list]:
        """The folders of each partition that has any."""
        return self.record()["tables"].get(table, {})

    def read(self, table: str, schema: StructType, partitions: Iterable[str] | None = None) -> DataFrame:
        """The stored rows of a table, or of some of its partitions; none if nothing was written yet."""
        stored = self.partitions(table)
        folders = [folder for key in (stored if partitions is None else partitions) for folder, _ in stored.get(str(key), [])]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def _write(self, table: str, rows: DataFrame, sort_by: Iterable[str]) -> dict[str, str]:
        folder = f"{table}/{uuid.uuid4().hex}"
        self._written.add(folder)
        write_table(rows, f"{self.root}/{folder}", [PARTITION], list(sort_by))
        return {name.split("=", 1)[1]: f"{folder}/{name}" for name in self.storage.names(f"{self.root}/{folder}") if "=" in name}

    def commit(self, added: Mapping[str, DataFrame] | None = None, replaced: Mapping[str, tuple[DataFrame, Iterable[str] | None]] | None = None,
               batch: int | None = None, sort_by: Mapping[str, Iterable[str]] | None = None) -> None:
        """Changes several tables at once, in the order given.

        ``added`` rows join those that their partitions hold. ``replaced`` has a table's new rows and
        the partitions that they replace (all if None); a replaced partition without new rows is gone.
        """
        sort_by, record = sort_by or {}, self.record()
        tables = {name: dict(parts) for name, parts in record["tables"].items()}
        for table, rows in (added or {}).items():
            for key, folder in self._write(table, rows, sort_by.get(table, ())).items():
                tables.setdefault(table, {}).setdefault(key, [])
                tables[table][key] = [*tables[table][key], [folder, False]]
        for table, (rows, keys) in (replaced or {}).items():
            new = self._write(table, rows, sort_by.get(table, ()))
            kept = {} if keys is None else {key: folders for key, folders in tables.get(table, {}).items() if key not in set(map(str, keys))}
            tables[table] = kept | {key: [[folder, True]] for key, folder in new.items()}
        number = record["number"] + 1
        record = {"number": number, "batch": record["batch"] if batch is None else batch, "tables": tables}
        self.storage.write(f"{self.root}/_commits/{number:012d}.json", json.dumps(record))

    def drop_partitions(self, dropped: Mapping[str, Iterable[str]]) -> None:
        """Takes partitions out of their tables."""
        self.commit(replaced={table: (self.spark.createDataFrame([], f"{PARTITION} int, empty int"), keys) for table, keys in dropped.items()})

    def clean(self) -> None:
        """Removes the folders of this run that the newest record does not name."""
        used = {folder for parts in self.record()["tables"].values() for folders in parts.values() for folder, _ in folders}
        for folder in sorted(self._written):
            names = [f"{folder}/{name}" for name in self.storage.names(f"{self.root}/{folder}") if "=" in name]
            unused = [name for name in names if name not in used]
            if len(unused) == len(names):
                self.storage.remove(f"{self.root}/{folder}")
                self._written.discard(folder)
            else:
                for name in unused:
                    self.storage.remove(f"{self.root}/{name}")


def with_partition(rows: DataFrame, key) -> DataFrame:
    """Rows with the number of their partition."""
    return rows.withColumn(PARTITION, key.cast("int"))


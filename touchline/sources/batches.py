"""Tables that grow by batches, each committed whole together with the files it came from.

A batch is a folder with one Parquet table per name and the list of its files.
It counts once a small numbered commit file names it, so rows and the record of
their files appear in the same instant. What a stopped run left behind is never
read. Two runs that take in files at the same time ask for the same number, and
the later one fails without effect.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILES_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"


class Batches:
    """The committed batches under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _commit_file(self, number: int):
        return self._path(f"{self.root}/commits/{number:012d}")

    def numbers(self) -> list[int]:
        """Every number that a run has asked for, in order."""
        folder = self._path(f"{self.root}/commits")
        if not self._fs.exists(folder):
            return []
        return sorted(int(f.getPath().getName()) for f in self._fs.listStatus(folder) if f.getPath().getName().isdigit())

    def committed(self, after: int = 0) -> list[str]:
        """Folders of the committed batches with numbers above ``after``."""
        found = []
        for number in self.numbers():
            if number > after:
                stream = self._fs.open(self._commit_file(number))
                name = bytes(stream.readAllBytes()).decode()
                stream.close()
                if name.endswith("\n"):  # else the run stopped while it committed
                    found.append(f"{self.root}/batches/{name.strip()}")
        return found

    def read(self, name: str, schema: StructType | str, after: int = 0) -> DataFrame:
        """The rows of table ``name`` in all committed batches above a number."""
        folders = [f"{folder}/{name}" for folder in self.committed(after)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def add(self, files: DataFrame, tables: Mapping[str, DataFrame]) -> int:
        """Write and commit one batch; returns its number."""
        number = max(self.numbers(), default=0) + 1
        name = uuid.uuid4().hex
        for table, rows in {**tables, "files": files}.items():
            rows.write.option("compression", "zstd").parquet(f"{self.root}/batches/{name}/{table}")
        self._commit(number, name)
        return number

    def _commit(self, number: int, name: str) -> None:
        stream = self._fs.create(self._commit_file(number), False)
        stream.write(bytearray(f"{name}\n".encode()))
        stream.close()

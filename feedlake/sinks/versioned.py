"""Partitioned tables whose changes become visible in one step.

Every change writes its rows to a folder of its own and then publishes a list of the folders
that make up each partition. A reader takes the newest list, so it sees all of a change or
nothing of it, and a change that fails half-way leaves the table as it was. Partitions that a
change does not name are neither read nor listed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake.sinks.tables import _file_system, _rebalanced

_NULL = "__HIVE_DEFAULT_PARTITION__"


def _name(value) -> str:
    return _NULL if value is None else str(value)


@dataclass(frozen=True)
class VersionedTable:
    """A table below ``path``, partitioned by one column of dates, texts or whole numbers.

    One writer at a time: of two that publish the same version, the second raises ``RuntimeError``
    and changes nothing. Folders of earlier versions stay until they are cleared away from outside.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_col: str

    def version(self) -> int:
        """Number of the newest version; 0 before the first change."""
        folder, fs = _file_system(self.spark, f"{self.path}/versions")
        if not fs.exists(folder):
            return 0
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)

    def _folders(self, version: int | None = None) -> dict[str, list[str]]:
        version = self.version() if version is None else version
        if not version:
            return {}
        return json.loads(self.spark.read.text(f"{self.path}/versions/{version:012d}.json", wholetext=True).first()[0])

    def partitions(self) -> list[str | None]:
        """Values of the partitions that hold rows, as texts, in ascending order; NULL comes last."""
        names = sorted(self._folders())
        return [name for name in names if name != _NULL] + [None] * (_NULL in names)

    def read(self, partitions: Iterable | None = None, version: int | None = None) -> DataFrame:
        """All rows, or those of some partitions, as of the newest or an earlier version."""
        folders = self._folders(version)
        chosen = folders if partitions is None else {_name(value) for value in partitions} & folders.keys()
        paths = [f"{self.path}/data/{folder}/{self.partition_col}={name}" for name in sorted(chosen) for folder in folders[name]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths)
        return rows.select(*self.schema.names)

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        folder = f"write={uuid.uuid4().hex}"
        (_rebalanced(rows.select(*self.schema.names), [self.partition_col]).write.partitionBy(self.partition_col)
         .parquet(f"{self.path}/data/{folder}"))
        written, fs = _file_system(self.spark, f"{self.path}/data/{folder}")
        names = [status.getPath().getName() for status in fs.listStatus(written)]
        return {name.split("=", 1)[1]: [folder] for name in names if "=" in name}

    def _publish(self, folders: dict[str, list[str]], version: int) -> None:
        draft, fs = _file_system(self.spark, f"{self.path}/versions/.{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(json.dumps(folders).encode())
        out.close()
        final, _ = _file_system(self.spark, f"{self.path}/versions/{version:012d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.path} was published by another writer")

    def append(self, rows: DataFrame) -> None:
        """Add rows to their partitions."""
        version = self.version()
        folders = self._folders(version)
        for name, added in self._write(rows).items():
            folders[name] = folders.get(name, []) + added
        self._publish(folders, version + 1)

    def replace(self, rows: DataFrame, partitions: Iterable) -> None:
        """Make ``rows`` the whole content of the named partitions and of those that they fall into.

        ``rows`` may read this table. A named partition without rows is gone afterwards.
        """
        version = self.version()
        replaced = {_name(value) for value in partitions}
        kept = {name: folders for name, folders in self._folders(version).items() if name not in replaced}
        self._publish(kept | self._write(rows), version + 1)

"""Tables kept as numbered versions, so that readers see a whole version or none of it.

A version is a folder ``v00007-<random>`` under one root. Its marker file is written last; a
folder without it is what a stopped run has left, and is ignored. Nothing is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class VersionedFolder:
    """The committed versions under a root folder on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _names(self, folder: str) -> list[str]:
        fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _folders(self) -> dict[int, str]:
        """The folder of each committed version; of two runs that wrote the same one, the first by name."""
        fs, jvm = self._fs()
        found: dict[int, str] = {}
        for name in self._names(self.root):
            folder = f"{self.root}/{name}"
            if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(folder, MARKER)):
                found.setdefault(int(name[1:].split("-")[0]), folder)
        return dict(sorted(found.items()))

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return [*self._folders()]

    def _new_folder(self, version: int) -> str:
        return f"{self.root}/v{version:05d}-{uuid.uuid4().hex[:8]}"

    def _mark(self, folder: str) -> None:
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(folder, MARKER)).close()


class PublishedTable(VersionedFolder):
    """A table that is replaced as a whole, or part by part, in one step."""

    def publish(self, rows: DataFrame, version: int | None = None, part: str | None = None) -> int:
        """Write ``rows`` as the next version, or as ``version`` unless that is there already.

        With ``part``, a text column, each of its values gets a folder of its own, and
        readers take the parts that this version lacks from earlier ones.
        """
        known = self.versions()
        if version in known:
            return version
        version = (known[-1] + 1 if known else 0) if version is None else version
        folder, writer = self._new_folder(version), rows.write.mode("errorifexists")
        (writer.partitionBy(part) if part else writer).parquet(folder)
        self._mark(folder)
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """One version, by default the latest."""
        folders = self._folders()
        if not folders:
            raise ValueError(f"nothing has been published under {self.root}")
        return self.spark.read.parquet(folders[max(folders) if version is None else version])

    def read_parts(self, values: Sequence[str] | None = None) -> DataFrame:
        """The newest rows of each part, or only of the given ones, without the part's column."""
        newest: dict[str, str] = {}
        for folder in self._folders().values():
            newest |= {name.split("=", 1)[1]: f"{folder}/{name}" for name in self._names(folder) if "=" in name}
        paths = [path for value, path in newest.items() if values is None or value in values]
        if not paths:
            raise ValueError(f"no such part has been published under {self.root}")
        return self.spark.read.parquet(*paths)

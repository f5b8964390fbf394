"""Versioned Parquet tables: every write lands in a new ``v=<n>`` folder, and a version
becomes visible only once Spark's job commit has written its ``_SUCCESS`` marker.

Readers always see the newest committed version, so a table being rewritten stays
readable in its previous state until the new one commits. Writing a version number that
already exists overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import unsorted_partition_writes

VERSION_PREFIX = "v="


class VersionedTable:
    """A folder of committed table versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version:010d}"

    def read(self, version: int | None = None, schema=None) -> DataFrame:
        """The given or newest committed version. Without any version, an empty frame
        with ``schema`` (required in that case)."""
        v = self.latest() if version is None else version
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(v))

    def write(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as ``version`` and return it. The default is one past the newest version, so that
        ``df`` replaces the whole table."""
        if version is None:
            version = max([-1, *self.versions()]) + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with unsorted_partition_writes(self.spark):
            writer.parquet(self.version_path(version))
        return version

"""Intermediate tables in the shared folder, which cut a job's lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import new_output_path, shuffles_removed


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared folder and read it back.

    Later steps then start from files that every executor can read: nothing above them runs
    again, also when an executor is lost. What was shuffled to write them is removed."""
    return written(df, new_output_path(df.sparkSession, name))


def written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are deleted at the end of the block."""
    paths: list[str] = []

    def store(df: DataFrame, name: str) -> DataFrame:
        paths.append(new_output_path(spark, name))
        return written(df, paths[-1])

    try:
        yield store
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

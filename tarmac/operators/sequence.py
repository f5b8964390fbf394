"""Numbering rows 1..n within groups without putting a whole group into one task.

A window ``row_number()`` over a group sorts that group in a single task, which stalls
when one group holds a large share of all rows. Here rows are range-partitioned on
(group, order), so a large group is spread over many consecutive partitions. Their order is
written once; a small table of where each partition's slice of a group starts then gives
every row its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import new_output_path


def number_within(df: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    """Add ``_n``: the 1-based number of each row within its group in ``order_col`` order.

    ``df`` should hold only the columns that the numbering needs: join wide rows afterwards.
    Ties in ``order_col`` are numbered in an arbitrary order. The sorted rows are stored in the
    session's shared folder, so both uses of them see the same partitions. Rows with a null group
    are numbered together."""
    spark = df.sparkSession
    path = new_output_path(spark, "numbered")
    ranged = df.repartitionByRange(*group_cols, order_col).sortWithinPartitions(*group_cols, order_col) \
        .withColumns({"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    ranged.write.parquet(path)
    rows = spark.read.schema(ranged.schema).parquet(path)
    slices = rows.groupBy("_slice", *group_cols).agg(F.min("_row").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    renamed = offsets.select(*[F.col(c).alias(f"_of_{c}") for c in ["_slice", *group_cols]], "_start", "_before")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in ["_slice", *group_cols]]
    return rows.join(renamed, same) \
        .withColumn("_n", F.col("_before") + F.col("_row") - F.col("_start") + 1).select(*df.columns, "_n")

"""Global 1-based row numbers without pulling all rows into one partition.

``row_number()`` over a window with no partition moves every row to one task. Here the
frame is range-sorted across many partitions, materialised once (so the numbering is
stable if a task is retried), each partition counts its rows, and a running sum over
those counts (one row per partition) gives every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.sources.storage import write_table


def global_row_number(df: DataFrame, order: list[Column], path: str, name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (which must be a total order).

    ``path`` is a shared folder where the sorted frame is written once.
    """
    # After the range sort, monotonically_increasing_id() is (partition << 33) + offset
    # inside the partition, so both are read off without another shuffle.
    mid = F.monotonically_increasing_id()
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_id", mid)
        .withColumn("_pid", F.shiftright(F.col("_id"), 33))
        .withColumn("_offset", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_id")
    )
    stored = write_table(sorted_df, path)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    starts = counts.withColumn(
        "_start",
        F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce(F.col("_start"), F.lit(0)).alias("_start"))
    return (
        stored.join(F.broadcast(starts), on="_pid")
        .withColumn(name, (F.col("_start") + F.col("_offset") + 1).cast("int"))
        .drop("_pid", "_offset", "_start")
    )

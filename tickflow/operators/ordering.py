"""Positions in a global order without funnelling rows through one task.

``orderBy`` range-partitions and sorts; each row's position is then the
count of rows in earlier partitions (a table with one row per partition)
plus its index inside its own partition. The sorted rows are written to the
checkpoint folder first: sorting twice may cut the partitions differently,
and then the counts of one sort do not fit the rows of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.session import materialize


def with_position(df: DataFrame, *order, name: str = "position", tasks: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in the given total order.

    Rows are sorted in as many tasks as the session shuffles to, or in ``tasks``: a caller that knows the
    number of rows can keep each task's share, and so its memory, the same for any table.
    """
    ordered = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order) if tasks else df.orderBy(*order)
    ranked = materialize(ordered
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id()))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_offset"))
    within = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranked.join(offsets, "_pid")
            .withColumn(name, F.col("_offset") + within + 1)
            .drop("_pid", "_mono", "_offset"))

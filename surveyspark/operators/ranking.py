"""Gap-free ranks per group that do not put a whole group into one task.

A window ``row_number() over (partition by tenant ...)`` sends every row of a
tenant to one task; one large tenant then decides the run time. Here rows are
range-partitioned on (group, order) so a large group spreads over many tasks,
each task numbers its rows locally, and a small table of per-task counts gives
every task its offset within the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root


def spread_rank(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Rank rows 1, 2, ... within each group by ``order`` (which must be a total order).

    The sorted, numbered rows are checkpointed to the shared checkpoint folder so
    the local numbering is computed once and survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c) for c in group_cols] + list(order)
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_sr_part", F.spark_partition_id())
              .withColumn("_sr_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_part = tagged.groupBy("_sr_part", *group_cols).agg(F.min("_sr_pos").alias("_sr_first"),
                                                       F.count(F.lit(1)).alias("_sr_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_sr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_sr_offset", F.coalesce(F.sum("_sr_rows").over(before), F.lit(0)))
    # At most one offset for each group and one more for each task. Sent to all tasks, they leave the rows in order.
    return (tagged.join(F.broadcast(offsets), ["_sr_part", *group_cols], "inner")
            .withColumn(rank_col, (F.col("_sr_pos") - F.col("_sr_first") + F.col("_sr_offset") + 1).cast("bigint"))
            .drop("_sr_part", "_sr_pos", "_sr_first", "_sr_rows", "_sr_offset"))

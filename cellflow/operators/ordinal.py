"""Row positions within large groups, without pulling a group into one task.

A window ``row_number()`` over a whole group sorts that group in a single
task. Here rows are range-partitioned on (group, order) so that each task
holds a contiguous slice; each slice numbers its rows locally, the slice
sizes (one row per task and group) give each slice's offset, and the
position is offset + local number. Only the small table of slice sizes is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(
    df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position", n_slices: int | None = None
) -> DataFrame:
    """``df`` with a 0-based ``name`` column: the row's position within its group in ``order``."""
    spark = df.sparkSession
    n = n_slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    groups = [F.col(c) for c in group_cols]
    sliced = df.repartitionByRange(n, *groups, *order).withColumn("_slice", F.spark_partition_id())
    local = Window.partitionBy("_slice", *group_cols).orderBy(*order)
    numbered = sliced.withColumn("_local", F.row_number().over(local) - 1)
    sizes = numbered.groupBy("_slice", *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    joined = numbered.join(offsets, ["_slice", *group_cols])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_slice", "_local", "_offset"
    )

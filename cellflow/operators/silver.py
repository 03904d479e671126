"""Silver datasets: partitioned Parquet with a batch partition below the day.

Partitions: ``year``, ``month``, ``day`` and ``batch_id``. Rerunning a batch
replaces all that the batch wrote before, also days that it no longer has, and
leaves every other batch untouched. Readers see the old rows or the new ones,
never a mixture. Readers filtering on the day read only that day's folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.storage import LoadedTable

PARTITIONS = ("year", "month", "day", "batch_id")


def _table(spark: SparkSession, path: str) -> LoadedTable:
    return LoadedTable(spark, path, PARTITIONS, replace_by="batch_id")


def write_batch(df: DataFrame, path: str, batch_id, time_col: str = "event_timestamp", batches: list[int] | None = None) -> None:
    """Write rows with a parsed event time as batch ``batch_id``.

    To write several batches at once, ``batch_id`` is the column that holds
    each row's batch, and ``batches`` lists all of them, also those without rows.
    """
    several = isinstance(batch_id, str)
    out = df.select(
        *[c for c in df.columns if not (several and c == batch_id)],
        F.year(time_col).alias("year"),
        F.month(time_col).alias("month"),
        F.dayofmonth(time_col).alias("day"),
        (F.col(batch_id).cast("int") if several else F.lit(int(batch_id))).alias("batch_id"),
    )
    _table(df.sparkSession, path).write(out, replaces=batches if several else [int(batch_id)])


def rewrite(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Put ``change(rows)`` in place of all rows, day and batch included; see ``LoadedTable.rewrite``."""
    table = _table(spark, path)
    return table.rewrite(change(table.read()))


def read(spark: SparkSession, path: str) -> DataFrame:
    """A silver dataset with its partition columns and the derived ``event_date``."""
    return _table(spark, path).read().withColumn("event_date", F.make_date("year", "month", "day"))


def read_day(spark: SparkSession, path: str, day) -> DataFrame:
    """The rows of one event day; the filter prunes to that day's partitions."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    df = _table(spark, path).read()
    return df.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))


def read_from_day(spark: SparkSession, path: str, day) -> DataFrame:
    """Rows of every day partition from ``day`` on (pruned on the partition columns)."""
    df = _table(spark, path).read()
    if day is None:
        return df
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return df.where(
        (y > day.year)
        | ((y == day.year) & (m > day.month))
        | ((y == day.year) & (m == day.month) & (d >= day.day))
    )

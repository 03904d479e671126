"""Loading silver into the warehouse: marks, strict after-mark filters, incremental appends.

The loader's rule: read the target's high-water mark (its latest event
time), then append the silver rows strictly later than it. Event times are
compared as parsed timestamps, never as day-first text. With no mark the
whole table loads. Rows at or before the mark are reported as rejected.
The silver tables are partitioned by day, so the load reads only the day
partitions from the mark's date on.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions import parse_event_time
from cellflow.operators import silver
from cellflow.operators.history import union_all
from cellflow.session import use_utc
from cellflow.sources import warehouse
from cellflow.sources.tables import Tables
from cellflow.storage import LoadedTable

log = logging.getLogger(__name__)

# the mark used by the after-mark filter job
CALLS_MARK = "2024-03-20 00:00:00"
# run date and offset of the single-day read
RUN_DATE = "2024-03-31"
DAY_BACK = 3


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def high_water_mark(df: DataFrame, time_col: str | None = None) -> DataFrame:
    """One row: the latest parsed event time (NULL if none parses) and how many rows parse."""
    t = F.col(time_col) if time_col else parse_event_time("timestamp")
    return df.select(t.alias("_t")).agg(
        F.max("_t").alias("max_event_timestamp"), F.count("_t").alias("n_parsed")
    )


def load_high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest event time already present in each silver event table."""
    t = _tables(spark, tables_dir)
    return union_all(
        [
            high_water_mark(df).select(F.lit(name).alias("table_name"), "max_event_timestamp", "n_parsed")
            for name, df in (("sms", t.sms), ("call_data", t.call_data))
        ]
    )


def after_mark(df: DataFrame, mark, time_col: str | None = None) -> DataFrame:
    """Rows strictly later than ``mark``; NULL or unparsable times never pass. No mark: all timed rows."""
    t = F.col(time_col) if time_col else parse_event_time("timestamp")
    if mark is None:
        return df.where(t.isNotNull())
    return df.where(t > F.lit(mark).cast("timestamp"))


def events_after_mark(spark: SparkSession, tables_dir: str, mark: str = CALLS_MARK) -> DataFrame:
    """Call rows strictly later than the mark, 16 columns unchanged."""
    return after_mark(_tables(spark, tables_dir).call_data, mark)


def day_back(run_date, days: int) -> dt.date:
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return run_date - dt.timedelta(days=days)


@dataclass
class LoadResult:
    appended: DataFrame
    rejected: DataFrame
    n_appended: int
    n_rejected: int


class IncrementalLoader:
    """Appends silver rows newer than the target's mark to a target table.

    ``target`` is any table handle with ``mark()`` (latest event time held,
    or None when empty) and ``append(df)``: ``ParquetTarget`` or
    ``WarehouseTarget``. Silver is read from its partitioned dataset from the
    mark's day on.
    """

    def __init__(self, spark: SparkSession, silver_path: str, columns: list[str], target):
        self.spark = spark
        self.silver_path = silver_path
        self.columns = columns
        self.target = target

    def run(self) -> LoadResult:
        mark = self.target.mark()
        # the mark's UTC day, computed by Spark in the session zone
        start = None
        if mark is not None:
            start = self.spark.range(1).select(F.to_date(F.lit(mark).cast("timestamp"))).first()[0]
        rows = silver.read_from_day(self.spark, self.silver_path, start)
        t = F.col("event_timestamp")
        if mark is None:
            new_rows = rows.where(t.isNotNull())
            rejected = rows.where(F.lit(False))
        else:
            m = F.lit(mark).cast("timestamp")
            new_rows = rows.where(t > m)
            rejected = rows.where(t <= m)
        new_rows = new_rows.select(*self.columns)
        rejected = rejected.select(*self.columns)
        n_rejected = rejected.count()
        n = self.target.append(new_rows)
        log.info("incremental load: appended %d rows, rejected %d at or before the mark %s", n, n_rejected, mark)
        return LoadResult(new_rows, rejected, n, n_rejected)


class ParquetTarget:
    """A warehouse table kept as Parquet files. Each append notes the table's new mark, so none is searched for."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = LoadedTable(spark, path)

    def read(self) -> DataFrame | None:
        return self.table.read()

    def mark(self) -> str | None:
        return self.table.note()

    def append(self, df: DataFrame) -> int:
        """Append rows (stored columns; the time is parsed from them); empty input appends nothing."""
        if df.isEmpty():
            return 0
        latest = F.max(parse_event_time("timestamp")).cast("string")
        found = df.agg(F.count(F.lit(1)), latest).first()
        marks = [m for m in (self.mark(), found[1]) if m is not None]
        self.table.write(df, note=max(marks, default=None))
        return found[0]


class WarehouseTarget:
    """A table of a relational warehouse, which must exist and hold the parsed event time as a column."""

    def __init__(
        self, spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
        time_col: str = "event_timestamp",
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = properties
        self.time_col = time_col

    def mark(self):
        return warehouse.latest(self.spark, self.url, self.table, self.time_col, self.properties)

    def append(self, df: DataFrame) -> int:
        if self.time_col not in df.columns:
            raise ValueError(f"rows for {self.table} need the column {self.time_col}, which its mark is read from")
        return warehouse.append(df, self.url, self.table, self.properties)


def read_day_partition(spark: SparkSession, silver_path: str, run_date=RUN_DATE, days: int = DAY_BACK) -> DataFrame:
    """The rows of the one event day ``days`` before ``run_date``, from partitioned silver."""
    return silver.read_day(spark, silver_path, day_back(run_date, days))

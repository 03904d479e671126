"""Named streaming jobs over the topic records of a tables folder.

The folder's ``topic_messages`` table is read as a file stream with the
schema of the topic records; each job runs until the backlog seen at its
start is processed, then returns its final result read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow import schemas
from cellflow.session import run_dir, use_utc
from cellflow.sources.tables import Tables
from cellflow.streaming import jobs, spending
from cellflow.streaming.refresh import StreamRefresh
from cellflow.streaming.sources import file_records

PATTERN = "topic_messages*.parquet"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return file_records(spark, tables_dir, PATTERN)


def land_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both topics into bronze JSON Lines files by topic and session; read them back."""
    root = run_dir(spark, "landing")
    jobs.land_stream(_records(spark, tables_dir), f"{root}/bronze", f"{root}/_checkpoint")
    return jobs.landed(spark, f"{root}/bronze").select(*schemas.TOPIC_MESSAGE.fieldNames(), "file_name")


def stream_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-topic counts of deliveries, distinct records and empty records."""
    return jobs.count_stream(_records(spark, tables_dir), run_dir(spark, "counts"))


def stream_revenue_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and revenue per event-time minute, excluding records too late for their minute."""
    return jobs.revenue_stream(_records(spark, tables_dir), run_dir(spark, "minute_revenue"))


def stream_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records too late for the per-minute revenue, by topic, event day and lateness."""
    return jobs.late_stream(_records(spark, tables_dir), run_dir(spark, "late_records"))


def stream_spend_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers whose charges of a month passed the limit: when, by how much, and what they spent in all."""
    return spending.watch_spending(_records(spark, tables_dir), run_dir(spark, "spend_alerts"))


def stream_refresh_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow per micro-batch, ending with the event fact."""
    records = _records(spark, tables_dir)
    refresh = StreamRefresh(spark, run_dir(spark, "stream_gold"), Tables(spark, tables_dir))
    return refresh.run(records).select(*schemas.FACT_COLUMNS)

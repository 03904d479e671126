"""Silver event helpers: typed event time, whole-row dedupe, common event shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.functions import event_id, parse_event_time, parse_reg_date, tac


def with_event_time(df: DataFrame, name: str = "event_timestamp") -> DataFrame:
    """Add the parsed UTC event time of the ``timestamp`` text (NULL when it does not parse)."""
    return df.withColumn(name, parse_event_time("timestamp"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULL equals NULL, text compared exactly."""
    return df.distinct()


def _typed_null(t: str) -> Column:
    return F.lit(None).cast(t)


def conform_sms(sms: DataFrame, extra: tuple = ()) -> DataFrame:
    """SMS rows in the common event shape (one output row per input row), plus ``extra`` columns."""
    return sms.select(
        event_id("event_type", "timestamp", "imei_sender").alias("event_id"),
        "event_type",
        "sid",
        "sender",
        "receiver",
        "sender_cell_site",
        "receiver_cell_site",
        tac("imei_sender").alias("sender_tac"),
        tac("imei_receiver").alias("receiver_tac"),
        F.col("sender_plan_type").alias("plan_sender"),
        F.col("receiver_plan_type").alias("receiver_plan"),
        _typed_null("double").alias("call_duration_seconds"),
        _typed_null("string").alias("call_type"),
        "status",
        parse_event_time("timestamp").alias("event_timestamp"),
        parse_reg_date("registration_date").alias("reg_date"),
        "amount",
        "currency",
        *extra,
    )


def conform_calls(calls: DataFrame, extra: tuple = ()) -> DataFrame:
    """Call rows in the common event shape; callers play the sender role."""
    return calls.select(
        event_id("event_type", "timestamp", "device_caller").alias("event_id"),
        "event_type",
        "sid",
        F.col("caller").alias("sender"),
        "receiver",
        F.col("caller_cell_site").alias("sender_cell_site"),
        "receiver_cell_site",
        tac("device_caller").alias("sender_tac"),
        tac("device_receiver").alias("receiver_tac"),
        F.col("caller_plan_type").alias("plan_sender"),
        F.col("receiver_plan_type").alias("receiver_plan"),
        "call_duration_seconds",
        "call_type",
        "status",
        parse_event_time("timestamp").alias("event_timestamp"),
        _typed_null("timestamp").alias("reg_date"),
        "amount",
        "currency",
        *extra,
    )


def conform_events(sms: DataFrame, calls: DataFrame) -> DataFrame:
    """All SMS and call rows in one shape, repeats included (a union, no shuffle)."""
    return conform_sms(sms).unionByName(conform_calls(calls)).select(*schemas.EVENT_COLUMNS)


def union_event_times(sms: DataFrame, calls: DataFrame) -> DataFrame:
    """Distinct non-NULL event seconds over both tables.

    Each side is reduced to its distinct parsed seconds before the union, so
    the shuffle carries at most one row per second and side (map-side
    partial aggregation does most of the work).
    """
    def times(df: DataFrame) -> DataFrame:
        return df.select(parse_event_time("timestamp").alias("event_timestamp")).where(
            F.col("event_timestamp").isNotNull()
        )

    return times(sms).unionByName(times(calls)).distinct()

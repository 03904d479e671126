"""Topic records: dedupe, validation with quarantine reasons, and flattening to silver.

Every record is parsed once with one schema for both topics. The checks,
in order, give the first failing reason:

``empty``            value NULL or empty
``malformed``        not one complete JSON object
``bad_type``         a numeric field holds a non-number, or a party or the
                     billing block is neither an object nor null
``wrong_event_type`` event_type is not exactly the topic's type
``bad_timestamp``    timestamp is not a real ``dd-MM-yyyy HH:mm:ss`` time

Records passing all checks become silver rows of their topic's table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.functions import parse_event_time
from cellflow.functions.codec import decode_event, is_json_object

REASONS = ("empty", "malformed", "bad_type", "wrong_event_type", "bad_timestamp")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); such copies are identical rows."""
    return messages.distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``event`` (the parsed value), ``event_timestamp`` and ``reason`` (NULL if valid)."""
    return check_events(records.withColumn("event", decode_event("value")))


def topic_event_type() -> Column:
    """The event type that a record's topic carries; NULL for other topics."""
    known = F.create_map(*[x for kv in schemas.TOPIC_EVENT_TYPE.items() for x in map(F.lit, kv)])
    return F.try_element_at(known, F.col("topic"))


def check_events(records: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` and ``reason`` to records that have their parsed ``event``."""
    decoded = records.withColumn("event_timestamp", parse_event_time(F.col("event.timestamp")))
    value = F.col("value")
    # the parser takes the texts "NaN" and "Infinity" for numbers
    numbers = ("customer_id", "from.customer_id", "to.customer_id", "call_duration_seconds", "billing_info.amount")
    not_finite = F.array_contains(
        F.array(*[F.coalesce(F.isnan(x - x), F.lit(False)) for x in (F.col(f"event.{n}") for n in numbers)]), True
    )
    reason = (
        F.when(value.isNull() | (value == ""), F.lit("empty"))
        .when(~is_json_object(value), F.lit("malformed"))
        .when(F.col("event._corrupt_record").isNotNull() | not_finite, F.lit("bad_type"))
        .when(
            ~F.coalesce(F.col("event.event_type") == topic_event_type(), F.lit(False)),
            F.lit("wrong_event_type"),
        )
        .when(F.col("event_timestamp").isNull(), F.lit("bad_timestamp"))
    )
    return decoded.withColumn("reason", reason)


def quarantine(decoded: DataFrame, *more: Column) -> DataFrame:
    """Rejected records with their raw text and the first failing reason, then the columns ``more``."""
    return decoded.where(F.col("reason").isNotNull()).select(*schemas.RECORD_KEY, "value", "reason", *more)


def sms_rows(decoded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid ``sms_event`` records flattened to the 16 SMS columns plus the parsed time.

    Columns named in ``carry`` are passed through after them.
    """
    e = "event"
    return decoded.where(F.col("reason").isNull() & (F.col("topic") == schemas.SMS_TOPIC)).select(
        F.col(f"{e}.event_type").alias("event_type"),
        F.col(f"{e}.sid").alias("sid"),
        F.col(f"{e}.from.number").alias("sender"),
        F.col(f"{e}.from.imei").alias("imei_sender"),
        F.col(f"{e}.from.plan_type").alias("sender_plan_type"),
        F.col(f"{e}.from.cell_site").alias("sender_cell_site"),
        F.col(f"{e}.to.number").alias("receiver"),
        F.col(f"{e}.to.imei").alias("imei_receiver"),
        F.col(f"{e}.to.plan_type").alias("receiver_plan_type"),
        F.col(f"{e}.to.cell_site").alias("receiver_cell_site"),
        F.col(f"{e}.body").alias("body"),
        F.col(f"{e}.status").alias("status"),
        F.col(f"{e}.timestamp").alias("timestamp"),
        F.col(f"{e}.registration_date").alias("registration_date"),
        F.col(f"{e}.billing_info.amount").alias("amount"),
        F.col(f"{e}.billing_info.currency").alias("currency"),
        "event_timestamp",
        *carry,
    )


def call_rows(decoded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid ``call_event`` records flattened to the 16 call columns plus the parsed time."""
    e = "event"
    return decoded.where(F.col("reason").isNull() & (F.col("topic") == schemas.CALL_TOPIC)).select(
        F.col(f"{e}.event_type").alias("event_type"),
        F.col(f"{e}.sid").alias("sid"),
        F.col(f"{e}.from.number").alias("caller"),
        F.col(f"{e}.from.imei").alias("device_caller"),
        F.col(f"{e}.from.plan_type").alias("caller_plan_type"),
        F.col(f"{e}.from.cell_site").alias("caller_cell_site"),
        F.col(f"{e}.to.number").alias("receiver"),
        F.col(f"{e}.to.imei").alias("device_receiver"),
        F.col(f"{e}.to.plan_type").alias("receiver_plan_type"),
        F.col(f"{e}.to.cell_site").alias("receiver_cell_site"),
        F.col(f"{e}.call_duration_seconds").alias("call_duration_seconds"),
        F.col(f"{e}.call_type").alias("call_type"),
        F.col(f"{e}.status").alias("status"),
        F.col(f"{e}.timestamp").alias("timestamp"),
        F.col(f"{e}.billing_info.amount").alias("amount"),
        F.col(f"{e}.billing_info.currency").alias("currency"),
        "event_timestamp",
        *carry,
    )


def landed_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (topic, value), counting the records that carry it."""
    return (
        distinct_records(messages)
        .where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("kafka_ts").alias("first_kafka_ts"),
            F.max("kafka_ts").alias("last_kafka_ts"),
        )
    )


LAG_BUCKETS = [("early", 0), ("<1m", 60), ("1m-1h", 3600), ("1h-1d", 86400)]


def lag_profile(messages: DataFrame) -> DataFrame:
    """Records per (topic, lateness bucket), with the largest lag in whole seconds."""
    records = distinct_records(messages)
    event_time = F.when(
        is_json_object("value"), parse_event_time(F.get_json_object("value", "$.timestamp"))
    )
    lag_us = F.unix_micros("kafka_ts") - F.unix_micros(event_time)
    bucket = F.when(lag_us.isNull(), F.lit("unknown"))
    for name, limit in LAG_BUCKETS:
        bucket = bucket.when(lag_us < F.lit(limit * 1_000_000), F.lit(name))
    bucket = bucket.otherwise(F.lit(">=1d"))
    return (
        records.select("topic", bucket.alias("lag_bucket"), lag_us.alias("lag_us"))
        .groupBy("topic", "lag_bucket")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        )
    )

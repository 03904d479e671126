"""Producer-side rules: routing flat events to topics as nested JSON, and completing
subscriber records with caller-given defaults before they feed event rating."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.functions.codec import encode
from cellflow.operators.ordinal import positions
from cellflow.session import run_dir, use_utc
from cellflow.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_PLAN = "Prepaid"
DEFAULT_STATUS = "Active"
CUSTOMER_ID_BASE = 1001
RECORDS_IN_A_FILE = 500_000


def _party(number: str, cell: str, imei: str, plan: str):
    return F.struct(
        F.col(number).alias("number"),
        F.col(cell).alias("cell_site"),
        F.col(imei).alias("imei"),
        F.col(plan).alias("plan_type"),
    )


def _billing():
    return F.struct(F.col("amount").alias("amount"), F.col("currency").alias("currency"))


def nest_sms(sms: DataFrame) -> DataFrame:
    """Flat SMS rows as nested events (the producer's field order)."""
    return sms.select(
        F.struct(
            "event_type",
            "sid",
            _party("sender", "sender_cell_site", "imei_sender", "sender_plan_type").alias("from"),
            _party("receiver", "receiver_cell_site", "imei_receiver", "receiver_plan_type").alias("to"),
            "body",
            "status",
            "timestamp",
            "registration_date",
            _billing().alias("billing_info"),
        ).alias("event")
    )


def nest_calls(calls: DataFrame) -> DataFrame:
    """Flat call rows as nested events."""
    return calls.select(
        F.struct(
            "event_type",
            "sid",
            _party("caller", "caller_cell_site", "device_caller", "caller_plan_type").alias("from"),
            _party("receiver", "receiver_cell_site", "device_receiver", "receiver_plan_type").alias("to"),
            "call_duration_seconds",
            "status",
            "timestamp",
            "call_type",
            _billing().alias("billing_info"),
        ).alias("event")
    )


def route(nested: DataFrame) -> DataFrame:
    """``(topic, value)`` per event of a known type; other types get a NULL topic."""
    topic = F.when(F.col("event.event_type") == "sms", F.lit(schemas.SMS_TOPIC)).when(
        F.col("event.event_type") == "call", F.lit(schemas.CALL_TOPIC)
    )
    return nested.select(topic.alias("topic"), encode(F.col("event")).alias("value"))


def topic_records(sms: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Routed records, and the rows dropped because their event type is neither
    exactly ``sms`` nor exactly ``call``. Rows are routed by their event type;
    the nested shape follows the table they come from."""
    known = F.coalesce(F.col("event_type").isin("sms", "call"), F.lit(False))
    s = route(nest_sms(sms.where(known)))
    c = route(nest_calls(calls.where(known)))
    dropped = sms.where(~known).select("event_type", "sid").unionByName(calls.where(~known).select("event_type", "sid"))
    return s.unionByName(c), dropped


def publish(records: DataFrame, options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Send unkeyed records to their topics: to a Kafka cluster when ``options`` name its
    servers, else as compressed JSON Lines files partitioned by topic under ``path``.

    A compressed file is read by one task, so no file gets more than ``RECORDS_IN_A_FILE``."""
    if options:
        records.write.format("kafka").options(**options).save()
    elif path:
        files = records.write.mode("append").option("maxRecordsPerFile", RECORDS_IN_A_FILE)
        files.partitionBy("topic").json(path, compression="gzip")
    else:
        raise ValueError("publish needs Kafka options or a path")


def publish_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat SMS and call rows as nested JSON records, written to a folder for each topic and read back."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    records, dropped = topic_records(t.sms, t.call_data)
    n_dropped = dropped.count()
    if n_dropped:
        log.warning("publish: dropped %d rows with an unknown event type", n_dropped)
    path = run_dir(spark, "published")
    publish(records, path=path)
    return spark.read.schema("value string, topic string").json(path).select("topic", "value")


def fill_defaults(
    users: DataFrame,
    default_plan: str = DEFAULT_PLAN,
    default_status: str = DEFAULT_STATUS,
    base: int = CUSTOMER_ID_BASE,
) -> DataFrame:
    """Subscriber rows with a missing account id, plan or status filled in.

    A missing ``customer_id`` becomes ``base`` + the row's 0-based position
    within its extract, ordered by phone number and then the other columns
    (NULLs last), so the fill is deterministic.
    """
    order_cols = ["phone_number", "customer_id", "first_name", "last_name", "city", "email", "sex", "plan_type", "status"]
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    numbered = positions(users, ["extracted_at"], order)
    return numbered.select(
        "extracted_at",
        "phone_number",
        F.coalesce(F.col("customer_id"), F.lit(base) + F.col("position")).alias("customer_id"),
        F.coalesce(F.col("plan_type"), F.lit(default_plan)).alias("plan_type"),
        F.coalesce(F.col("status"), F.lit(default_status)).alias("status"),
    )


def fill_customer_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber extracts completed with the default plan, status and account ids."""
    use_utc(spark)
    return fill_defaults(Tables(spark, tables_dir).users_extracts)


# Reference SQL (DuckDB dialect) for ``fill_customer_defaults``, used by the tests.
FILL_CUSTOMER_DEFAULTS_SQL = """
SELECT CAST(extracted_at AS TIMESTAMP) AS extracted_at, phone_number,
       coalesce(customer_id, 1001 + row_number() OVER (PARTITION BY extracted_at ORDER BY
         phone_number NULLS LAST, customer_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST,
         city NULLS LAST, email NULLS LAST, sex NULLS LAST, plan_type NULLS LAST, status NULLS LAST) - 1) AS customer_id,
       coalesce(plan_type, 'Prepaid') AS plan_type, coalesce(status, 'Active') AS status
FROM users_extracts
"""

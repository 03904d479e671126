"""Fixed schemas of every table the jobs read or write.

All fields are nullable. Phone numbers and IMEIs stay text. Schemas are
always given to readers; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- topic records -----------------------------------------------------------

TOPIC_MESSAGE = struct(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("kafka_ts", TS), ("value", S)
)
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

SMS_TOPIC = "sms_event"
CALL_TOPIC = "call_event"
# event_type expected on each topic, and the bronze file prefix of each topic
TOPIC_EVENT_TYPE = {SMS_TOPIC: "sms", CALL_TOPIC: "call"}
TOPIC_FILE_PREFIX = {SMS_TOPIC: "sms_events_", CALL_TOPIC: "call_events_"}

# --- nested events (bronze form) ----------------------------------------------

BILLING = struct(("amount", D), ("currency", S))
# a party as the SMS producer writes it, and as the call producer writes it
SMS_PARTY = struct(("cell_site", S), ("customer_id", L), ("imei", S), ("number", S), ("plan_type", S))
CALL_PARTY = struct(("number", S), ("cell_site", S), ("imei", S), ("customer_id", L), ("plan_type", S))

SMS_EVENT = struct(
    ("event_type", S), ("sid", S), ("from", SMS_PARTY), ("to", SMS_PARTY), ("body", S),
    ("status", S), ("timestamp", S), ("customer_id", L), ("registration_date", S),
    ("billing_info", BILLING),
)
CALL_EVENT = struct(
    ("event_type", S), ("sid", S), ("from", CALL_PARTY), ("to", CALL_PARTY),
    ("call_duration_seconds", D), ("status", S), ("timestamp", S), ("call_type", S),
    ("billing_info", BILLING),
)

# One decoding schema for records of both topics. Numeric fields are read as
# doubles so that any JSON number is accepted and any non-number is caught in
# the corrupt-record column; text fields accept whatever JSON value is there.
DECODE_PARTY = struct(("number", S), ("cell_site", S), ("imei", S), ("customer_id", D), ("plan_type", S))
DECODE_EVENT = struct(
    ("event_type", S), ("sid", S), ("from", DECODE_PARTY), ("to", DECODE_PARTY),
    ("body", S), ("status", S), ("timestamp", S), ("customer_id", D),
    ("registration_date", S), ("call_duration_seconds", D), ("call_type", S),
    ("billing_info", BILLING), ("_corrupt_record", S),
)

# Amounts are added as decimals, so that a sum does not depend on the order of its rows.
MONEY = "decimal(28,12)"

# --- silver ------------------------------------------------------------------

SMS_COLUMNS = [
    "event_type", "sid", "sender", "imei_sender", "sender_plan_type", "sender_cell_site",
    "receiver", "imei_receiver", "receiver_plan_type", "receiver_cell_site", "body", "status",
    "timestamp", "registration_date", "amount", "currency",
]
CALL_COLUMNS = [
    "event_type", "sid", "caller", "device_caller", "caller_plan_type", "caller_cell_site",
    "receiver", "device_receiver", "receiver_plan_type", "receiver_cell_site",
    "call_duration_seconds", "call_type", "status", "timestamp", "amount", "currency",
]
SMS = struct(*[(c, D if c == "amount" else S) for c in SMS_COLUMNS])
CALL = struct(*[(c, D if c in ("amount", "call_duration_seconds") else S) for c in CALL_COLUMNS])

# --- lookups and extracts -------------------------------------------------------

USERS_EXTRACT = struct(
    ("customer_id", L), ("first_name", S), ("last_name", S), ("phone_number", S), ("city", S),
    ("email", S), ("sex", S), ("plan_type", S), ("status", S), ("extracted_at", TS),
)
CELL_SITE_EXTRACT = struct(
    ("cell_id", S), ("city", S), ("site_name", S), ("latitude", D), ("longitude", D),
    ("extracted_at", TS),
)
CELL_SITE_LOOKUP = struct(("cell_id", S), ("city", S), ("site_name", S), ("latitude", D), ("longitude", D))
CUSTOMER_LOOKUP = struct(
    ("customer_id", L), ("phone_number", S), ("plan_type", S), ("status", S),
)
DEVICE_TAC = struct(("tac_code", S), ("manufacturer", S))

# --- conformed events and gold ----------------------------------------------------

EVENT_COLUMNS = [
    "event_id", "event_type", "sid", "sender", "receiver", "sender_cell_site",
    "receiver_cell_site", "sender_tac", "receiver_tac", "plan_sender", "receiver_plan",
    "call_duration_seconds", "call_type", "status", "event_timestamp", "reg_date", "amount",
    "currency",
]
FACT_COLUMNS = [
    "event_id", "sender_id", "receiver_id", "sender_site_id", "receiver_site_id",
    "sender_device_id", "receiver_device_id", "date_key", "plan_sender", "receiver_plan",
    "call_duration_seconds", "call_type", "status", "reg_date", "amount", "currency",
    "event_type", "event_timestamp",
]

"""Repairs of topic records whose damage is only one of form.

``one-element list``  a list holding just the event becomes the event
``event_type``        missing, NULL, or different only in case or outer spaces: becomes the topic's
``amount``            a plain decimal number given as text, with or without the currency `` EGP``
``timestamp``         ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ssZ``, or day first without leading zeros

Nothing else is changed, and a repaired record passes the same checks as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow import schemas
from cellflow.functions.codec import DECODE_OPTIONS, decode_event, is_json_object
from cellflow.operators import records as rec

_AMOUNT_TEXT = r"^(-?[0-9]+(?:\.[0-9]+)?)(?: EGP)?$"
_YEAR_FIRST = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9:]{8})|T([0-9:]{8})Z)$"
_SHORT_DAY_FIRST = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

# the event schema with the amount as text, which takes any JSON value
_TEXT_AMOUNT = T.StructType(
    [
        T.StructField(f.name, T.StructType([T.StructField("amount", T.StringType()), *f.dataType.fields[1:]]))
        if f.name == "billing_info" else f
        for f in schemas.DECODE_EVENT
    ]
)


def repair_time(text: Column) -> Column:
    """Event time text in the required form, if it is in one of the known others."""
    padded = F.regexp_replace(text, r"\b([0-9])\b", "0$1")
    return (
        F.when(text.rlike(_YEAR_FIRST), F.regexp_replace(text, _YEAR_FIRST, "$3-$2-$1 $4$5"))
        .when(text.rlike(_SHORT_DAY_FIRST), padded)
        .otherwise(text)
    )


def _only_element(value: Column) -> Column:
    """The object of a list that holds nothing else; any other text unchanged."""
    inner = F.regexp_extract(value, r"(?s)^\s*\[(.*)\]\s*$", 1)
    return F.when(is_json_object(inner), inner).otherwise(value)


def repair_records(rejected: DataFrame) -> DataFrame:
    """Rejected records with ``event``, ``event_timestamp`` and ``reason`` after all repairs.

    ``value`` keeps the raw text. ``reason`` is NULL for records that are now valid.
    """
    repaired = rejected.withColumn("raw", F.col("value")).withColumn("value", _only_element(F.col("value")))
    strict, event = decode_event("value"), F.from_json("value", _TEXT_AMOUNT, DECODE_OPTIONS)
    repaired = repaired.withColumn("strict", strict).withColumn("event", event)

    text, number = F.col("event.billing_info.amount"), F.col("strict.billing_info.amount")
    is_number = F.col("strict._corrupt_record").isNull() & ~F.coalesce(F.isnan(number - number), F.lit(False))
    amount = F.when(is_number, number).otherwise(F.regexp_extract(text, _AMOUNT_TEXT, 1).try_cast("double"))
    kind = F.col("event.event_type")
    same_kind = F.coalesce(F.lower(F.trim(kind)) == rec.topic_event_type(), F.lit(True))
    damaged = F.when(text.isNotNull() & amount.isNull(), F.col("value"))
    event = (
        F.col("event")
        .withField("billing_info", F.when(F.col("event.billing_info").isNotNull(),
                                          F.struct(amount.alias("amount"), F.col("event.billing_info.currency").alias("currency"))))
        .withField("event_type", F.when(same_kind, rec.topic_event_type()).otherwise(kind))
        .withField("timestamp", repair_time(F.col("event.timestamp")))
        .withField("_corrupt_record", F.coalesce("event._corrupt_record", damaged))
    )
    checked = rec.check_events(repaired.withColumn("event", event).drop("strict", "reason"))
    return checked.withColumn("value", F.col("raw")).drop("raw")

"""Erasing departed subscribers from stored data, while traffic and revenue stay as they were."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import dimensions, silver
from cellflow.plans.gold import GoldStore
from cellflow.session import step
from cellflow.storage import written

log = logging.getLogger(__name__)

#: for each silver table: the columns that name or describe a person, by side, and the message text
SMS_SIDES = {"sender": ["sender", "imei_sender"], "receiver": ["receiver", "imei_receiver"]}
CALL_SIDES = {"caller": ["caller", "device_caller"], "receiver": ["receiver", "device_receiver"]}


def departed_numbers(extracts: DataFrame) -> DataFrame:
    """Numbers (phone_number) that a dump listed, but whose subscribers the newest one no longer has.

    A number stays if the newest dump lists it, or any account that it ever belonged to.
    """
    newest = extracts.join(extracts.agg(F.max("extracted_at").alias("extracted_at")), "extracted_at")
    listed = extracts.where("phone_number is not null").select("phone_number", "customer_id").distinct()
    present = listed.join(newest.select("customer_id").distinct(), "customer_id").select("phone_number")
    return listed.select("phone_number").distinct().join(newest.select("phone_number").union(present), "phone_number", "left_anti")


def erase_numbers(events: DataFrame, departed: DataFrame, sides: dict[str, list[str]], texts: tuple[str, ...] = ()) -> DataFrame:
    """Events without the ``departed`` numbers.

    ``sides`` lists for each column of numbers all columns that become NULL with
    it; ``texts`` become NULL if any side is departed. No row comes or goes.
    """
    gone: dict[str, Column] = {}
    for i, number in enumerate(sides):
        flag = f"_gone_{i}"
        marked = departed.select(F.col("phone_number").alias(number), F.lit(True).alias(flag))
        events, gone[number] = events.join(marked, number, "left"), F.col(flag).isNotNull()
    kept = {c: F.when(~gone[number], F.col(c)) for number, columns in sides.items() for c in columns}
    for text in texts:
        kept[text] = F.when(~F.greatest(*gone.values()), F.col(text))
    return events.select(*[kept[c].alias(c) if c in kept else F.col(c) for c in events.columns if not c.startswith("_gone_")])


def erase_departed(extracts: DataFrame, sms_path: str, calls_path: str, store: GoldStore) -> list[str]:
    """Erase departed subscribers from both silver tables, the subscriber history and the subscriber dimension.

    Each table gets a new version, and the earlier ones are removed, so that no
    version that a reader can open holds an erased value. Only what this process
    wrote itself is removed: the paths returned belong to earlier runs and must be
    removed by the storage's own retention. Erasing again changes nothing.
    """
    spark = extracts.sparkSession
    gone = written(departed_numbers(extracts), "departed-numbers")
    with step(spark, "erasure: events"):
        left = silver.rewrite(spark, sms_path, lambda rows: erase_numbers(rows, gone, SMS_SIDES, ("body",)))
        left += silver.rewrite(spark, calls_path, lambda rows: erase_numbers(rows, gone, CALL_SIDES))
    with step(spark, "erasure: subscribers"):
        history = store.users.table
        history.write(rows=history.read("rows").join(gone, "phone_number", "left_anti"), applied=history.read("applied"))
        left += history.forget_earlier()
        store.dim_user.write(dimensions.dim_user(store.users.read()))
        left += store.dim_user.forget_earlier()
    log.info("erased departed subscribers; %d old paths left to the storage's retention", len(left))
    return left


def stored_events(spark: SparkSession, sms_path: str, calls_path: str) -> DataFrame:
    """Both silver tables in one shape; calls have no message text."""
    rest = ["status", "timestamp", "amount", "currency"]
    sms = silver.read(spark, sms_path).select("event_type", "sid", "sender", "imei_sender", "receiver", "imei_receiver", "body", *rest)
    calls = silver.read(spark, calls_path).select(
        "event_type", "sid", "caller", "device_caller", "receiver", "device_receiver", F.lit(None).cast("string"), *rest
    )
    return sms.union(calls)

"""Alerts on numbers whose charges of a calendar month pass a limit, kept up to date by a stream.

Charges are added up in the order in which the broker took them, which is not
the order in which they are read. So every micro-batch stores its charges by
month, and judges the numbers it touched anew from all their charges.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.operators import records as rec
from cellflow.storage import write_compact
from cellflow.streaming.jobs import PartialResults, _run

#: EGP a month
SPEND_LIMIT = 10
ACCOUNT = ["number", "month"]
_CHARGE = "decimal(28,4)"


def charges(records: DataFrame) -> DataFrame:
    """Rows (number, month, message, place, amount) of valid records; of equal messages on a topic, the first only.

    ``place`` orders the charges: broker time, then topic, partition and offset.
    """
    valid = rec.decode_records(records).where("reason is null and event.from.number is not null")
    rows = valid.select(
        F.col("event.from.number").alias("number"),
        F.trunc("event_timestamp", "month").alias("month"),
        F.sha2("value", 256).alias("message"),
        F.struct("kafka_ts", "topic", "kafka_partition", "kafka_offset").alias("place"),
        F.coalesce(F.round("event.billing_info.amount", 4).try_cast(_CHARGE), F.lit(0).cast(_CHARGE)).alias("amount"),
    )
    return first_of_each(rows)


def first_of_each(rows: DataFrame) -> DataFrame:
    """Charges without producer retries: equal messages of a topic count once, at their first place."""
    same = [*ACCOUNT, "message", F.col("place.topic").alias("topic")]
    return rows.groupBy(*same).agg(F.min("place").alias("place"), F.first("amount").alias("amount")).drop("topic")


def judge(rows: DataFrame, limit: float = SPEND_LIMIT) -> DataFrame:
    """Per number and month: ``alert_ts`` and ``spend_at_alert`` (NULL if never above the limit), and ``spend``.

    A number with very many charges is not added up by one task: hours are totalled
    first, and each hour is then followed from what was spent before it.
    """
    rows = rows.withColumn("hour", F.date_trunc("hour", "place.kafka_ts"))
    hours = rows.groupBy(*ACCOUNT, "hour").agg(F.sum("amount").alias("spent"))
    before = Window.partitionBy(*ACCOUNT).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.coalesce(F.sum("spent").over(before), F.lit(0)))
    # a month without a broker time is an hour of its own, the first
    keys = [F.col(f"r.{c}").eqNullSafe(F.col(f"h.{c}")) for c in (*ACCOUNT, "hour")]
    within = Window.partitionBy(*ACCOUNT, "hour").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    followed = rows.alias("r").join(hours.alias("h"), keys[0] & keys[1] & keys[2]).select("r.*", "h.before")
    total = followed.withColumn("total", F.col("before") + F.sum("amount").over(within))
    passed = F.min(F.when(F.col("total") > limit, F.struct("place", "total")))
    return total.groupBy(*ACCOUNT).agg(passed.alias("alert"), F.sum("amount").alias("spend")).select(
        *ACCOUNT,
        F.col("alert.place.kafka_ts").alias("alert_ts"),
        F.col("alert.total").cast("double").alias("spend_at_alert"),
        F.col("spend").cast("double").alias("spend"),
    )


def watch_spending(records: DataFrame, out_dir: str, limit: float = SPEND_LIMIT, trigger: dict | None = None) -> DataFrame:
    """Run the alerts over the stream; returns those that stand after the last micro-batch.

    A micro-batch that is run again stores its charges again, which then count
    once like any repeated message.
    """
    spark = records.sparkSession
    stored = f"{out_dir}/charges"
    verdicts = PartialResults(spark, f"{out_dir}/verdicts", ACCOUNT)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        new = charges(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if new.isEmpty():
                return
            write_compact(new, stored, partition_by=("month",), mode="append")
            months = [r.month for r in new.select("month").distinct().collect()]  # one row per calendar month
            known = spark.read.schema(new.schema).parquet(stored).where(F.col("month").isin(months))
            touched = known.join(new.select(*ACCOUNT).distinct(), ACCOUNT, "left_semi")
            verdicts.add(judge(first_of_each(touched.select(*new.columns)), limit), batch_id)
        finally:
            new.unpersist()

    _run(records.writeStream.foreachBatch(add_batch), f"{out_dir}/_checkpoint", trigger)
    found = verdicts.read("number string, month date, alert_ts timestamp, spend_at_alert double, spend double")
    latest = found.groupBy(*ACCOUNT).agg(F.max_by(F.struct("alert_ts", "spend_at_alert", "spend"), "batch_id").alias("v"))
    return latest.select(*ACCOUNT, "v.*").where("alert_ts is not null")

"""The streaming jobs: landing, running counts and per-minute revenue.

No job has a watermark: a record counts however late it is read and whatever
other records' clocks say. Copies are recognised by the keys of the records
taken earlier, and running results are sums over what each micro-batch added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import fs, schemas
from cellflow.operators import records as rec
from cellflow.sources import bronze
from cellflow.storage import write_compact
from cellflow.streaming.seen import SeenRecords

# a minute's revenue counts records arriving at most this long after the minute ends
LATENESS = "10 minutes"


def _run(query_builder, checkpoint: str, trigger: dict | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    q = writer.start()
    q.awaitTermination()
    return q


def session_name(batch_id: int) -> str:
    return f"{batch_id:09d}"


# --- landing ---------------------------------------------------------------------


def land_stream(records: DataFrame, bronze_dir: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Land the topic stream into bronze JSON Lines, one session per micro-batch.

    Each micro-batch writes its session's files and manifest; a replayed
    batch finds its session complete and lands nothing new.
    """
    seen = SeenRecords(records.sparkSession, f"{bronze_dir}/_seen")

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        # one write per topic: find the new records once
        fresh = seen.take(batch, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not fresh.isEmpty():
                bronze.land(fresh, bronze_dir, session_name(batch_id))
        finally:
            fresh.unpersist()

    _run(records.writeStream.foreachBatch(land_batch), checkpoint, trigger)


def landed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """All landed records, read through the session manifests."""
    files = bronze.manifest_files(spark, bronze_dir, bronze.sessions(spark, bronze_dir)).collect()
    good, _ = bronze.resolve(spark, bronze_dir, [r.file_name for r in files])
    return bronze.read(spark, bronze_dir, good)


# --- running totals -------------------------------------------------------------------


class PartialResults:
    """What each micro-batch adds to a running result, kept as rows with the batch's id.

    A replayed micro-batch appends the same rows again; readers take one row
    per batch and key, so the sums over all batches do not change.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.keys = keys

    def add(self, partial: DataFrame, batch_id: int) -> None:
        write_compact(partial.withColumn("batch_id", F.lit(batch_id)), self.path, mode="append")

    def read(self, schema: str) -> DataFrame:
        if not fs.exists(self.spark, f"{self.path}/_SUCCESS"):
            return self.spark.createDataFrame([], f"{schema}, batch_id int")
        return self.spark.read.parquet(self.path).dropDuplicates([*self.keys, "batch_id"])


def run_totals(records: DataFrame, out_dir: str, partial: Callable[[DataFrame, DataFrame], DataFrame],
               keys: list[str], trigger: dict | None = None) -> PartialResults:
    """Run ``partial(delivered rows, new records)`` on every micro-batch and keep its results."""
    spark = records.sparkSession
    seen = SeenRecords(spark, f"{out_dir}/seen")
    results = PartialResults(spark, f"{out_dir}/partial", keys)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            results.add(partial(batch, seen.take(batch, batch_id)), batch_id)
        finally:
            batch.unpersist()

    _run(records.writeStream.foreachBatch(add_batch), f"{out_dir}/_checkpoint", trigger)
    return results


def batch_counts(delivered: DataFrame, fresh: DataFrame) -> DataFrame:
    """Deliveries, new records and new empty records of one micro-batch by topic."""
    empty = F.col("value").isNull() | (F.col("value") == "")
    rows = delivered.groupBy("topic").agg(F.count(F.lit(1)).alias("n_deliveries"))
    new = fresh.groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(empty).alias("n_empty"))
    return rows.withColumns({"n_records": F.lit(0).cast("long"), "n_empty": F.lit(0).cast("long")}).unionByName(
        new.withColumn("n_deliveries", F.lit(0).cast("long"))
    ).groupBy("topic").agg(*[F.sum(c).alias(c) for c in COUNTS])


COUNTS = ("n_deliveries", "n_records", "n_empty")


def count_stream(records: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Running per-topic counts: deliveries, distinct records and empty records."""
    results = run_totals(records, out_dir, batch_counts, ["topic"], trigger)
    partial = results.read("topic string, n_deliveries bigint, n_records bigint, n_empty bigint")
    return partial.groupBy("topic").agg(*[F.sum(c).alias(c) for c in COUNTS])


# --- per-minute revenue ----------------------------------------------------------------


def minute_revenue(records: DataFrame) -> DataFrame:
    """Events, revenue and call minutes per event minute and topic, over distinct records.

    Only valid records that reached the broker at most LATENESS after the end
    of their minute count. The rule looks at each record alone, so the result
    does not depend on the order of arrival.
    """
    decoded = rec.decode_records(records)
    minute = F.date_trunc("minute", F.col("event_timestamp"))
    deadline = minute + F.expr("INTERVAL 1 MINUTE") + F.expr(f"INTERVAL {LATENESS}")
    in_time = decoded.where(F.col("reason").isNull() & (F.col("kafka_ts") <= deadline))
    minutes = F.when(F.col("topic") == schemas.CALL_TOPIC, F.col("event.call_duration_seconds"))
    return in_time.groupBy(minute.alias("window_start"), "topic").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.col("event.billing_info.amount").cast(schemas.MONEY)).alias("revenue"),
        F.sum(minutes).alias("call_minutes"),
    )


def late_records(records: DataFrame) -> DataFrame:
    """The valid records that ``minute_revenue`` leaves out, by topic, event day and how late they came.

    The lateness is measured from the end of the record's minute, so a limit
    raised to the upper end of a bucket would let the whole bucket in.
    """
    decoded = rec.decode_records(records)
    end = F.date_trunc("minute", F.col("event_timestamp")) + F.expr("INTERVAL 1 MINUTE")
    late = decoded.where(F.col("reason").isNull() & (F.col("kafka_ts") > end + F.expr(f"INTERVAL {LATENESS}")))
    bucket = F.lit(">1d")
    for name, limit in reversed(LATENESS_BUCKETS.items()):
        bucket = F.when(F.col("kafka_ts") <= end + F.expr(f"INTERVAL {limit}"), name).otherwise(bucket)
    return late.groupBy("topic", F.to_date("event_timestamp").alias("event_date"), bucket.alias("lateness")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("event.billing_info.amount").cast(schemas.MONEY)).alias("revenue"),
    )


#: upper end of each bucket of late records
LATENESS_BUCKETS = {"10m-30m": "30 minutes", "30m-1h": "1 hour", "1h-2h": "2 hours", "2h-1d": "24 hours"}


def late_stream(records: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Count the late records of the stream; the totals of all micro-batches."""
    keys = ["topic", "event_date", "lateness"]
    results = run_totals(records, out_dir, lambda _, fresh: late_records(fresh), keys, trigger)
    partial = results.read("topic string, event_date date, lateness string, n_records bigint, revenue decimal(38,12)")
    return partial.groupBy(*keys).agg(
        F.sum("n_records").alias("n_records"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")
    )


def revenue_stream(records: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Run the per-minute aggregate over the stream and return the totals of all micro-batches."""
    keys = ["window_start", "topic"]
    results = run_totals(records, out_dir, lambda _, fresh: minute_revenue(fresh), keys, trigger)
    partial = results.read(
        "window_start timestamp, topic string, n_events bigint, revenue decimal(38,12), call_minutes double"
    )
    return partial.groupBy(*keys).agg(
        F.sum("n_events").alias("n_events"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.sum("call_minutes").alias("call_minutes"),
    )

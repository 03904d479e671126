"""Which records of a stream earlier micro-batches have taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import fs, schemas
from cellflow.storage import write_compact


class SeenRecords:
    """Keys of the records taken from a stream, stored by broker day.

    A (topic, partition, offset) always carries the same record and broker
    time, so copies of a record share their broker day, however far apart they
    are read. A micro-batch is compared with the keys of its own days only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier micro-batch took, one row each.

        Their keys are stored with the batch's id before this returns. A
        replay ignores its own keys, so it takes the same records again.
        """
        day = F.coalesce(F.to_date("kafka_ts"), F.lit("1970-01-01").cast("date"))
        fresh = batch.dropDuplicates(schemas.RECORD_KEY)
        keys = batch.select(*schemas.RECORD_KEY, day.alias("day")).distinct()
        if fs.exists(self.spark, f"{self.path}/_SUCCESS"):
            days = [r.day for r in keys.select("day").distinct().collect()]  # one row per calendar day
            stored = self.spark.read.schema(
                "topic string, kafka_partition int, kafka_offset bigint, batch_id int, day date"
            ).parquet(self.path)
            old = stored.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select(
                *[F.col(c).alias(f"_seen_{c}") for c in schemas.RECORD_KEY]
            )
            same = [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in schemas.RECORD_KEY]
            fresh = fresh.join(old, same, "left_anti")
        write_compact(
            keys.withColumn("batch_id", F.lit(batch_id)), self.path, partition_by=("day",), mode="append"
        )
        return fresh

"""Streaming sources of topic records, with the columns of ``schemas.TOPIC_MESSAGE``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import schemas

TOPICS = (schemas.SMS_TOPIC, schemas.CALL_TOPIC)


def kafka_records(spark: SparkSession, servers: str, topics=TOPICS, starting: str = "earliest") -> DataFrame:
    """Both topics from a Kafka cluster, from the earliest offset on first start."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def file_records(spark: SparkSession, folder: str, pattern: str = "topic_messages*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records arriving as Parquet under ``folder``.

    Every entry matching ``pattern`` is read, whether it is one file or a
    folder of part files.
    """
    reader = spark.readStream.schema(schemas.TOPIC_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")

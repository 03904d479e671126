"""Ingest jobs: topic records to bronze, quarantine and silver.

The cleaning step reads each record once: a single aggregation collapses
redelivered copies (counting them), one JSON parse validates and decodes,
and the parsed batch is kept (memory and disk) while the silver tables,
the quarantine and the summary are written from it.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.operators import records as rec
from cellflow.operators import silver
from cellflow.session import run_dir, use_utc
from cellflow.sources import bronze
from cellflow.sources.tables import Tables
from cellflow.storage import LoadedTable
from cellflow.streaming.seen import SeenRecords

log = logging.getLogger(__name__)

SMS_SILVER_COLUMNS = [*schemas.SMS_COLUMNS, "event_timestamp"]
CALL_SILVER_COLUMNS = [*schemas.CALL_COLUMNS, "event_timestamp"]


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def dedupe_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (topic, value) with its copy count and first/last broker time."""
    return rec.landed_messages(_tables(spark, tables_dir).topic_messages)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that cannot become silver events, each with its first failing reason, written and read back."""
    store = SilverStore(spark, run_dir(spark, "silver"))
    messages = _tables(spark, tables_dir).topic_messages
    store.write_rejected(rec.decode_records(rec.distinct_records(messages)), batch_id=1)
    return store.quarantine().drop("batch_id")


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records reach the topics relative to their event time."""
    return rec.lag_profile(_tables(spark, tables_dir).topic_messages)


def keyed_records(records: DataFrame) -> DataFrame:
    """Distinct records with ``copies``: how many delivered rows carried each one."""
    return records.groupBy(*schemas.TOPIC_MESSAGE.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))


class SilverStore:
    """Silver SMS and call datasets and the quarantine under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sms_path = f"{self.root}/sms"
        self.calls_path = f"{self.root}/call_data"
        self.rejected = LoadedTable(spark, f"{self.root}/quarantine", ("batch_id",), replace_by="batch_id")

    def write(self, decoded: DataFrame, batch_id, batches: list[int] | None = None) -> None:
        """Write the batch's silver rows and rejected records.

        ``batch_id`` is the batch, or the column of each record's batch among ``batches``.
        """
        carry = (batch_id,) if isinstance(batch_id, str) else ()
        silver.write_batch(rec.sms_rows(decoded, carry), self.sms_path, batch_id, batches=batches)
        silver.write_batch(rec.call_rows(decoded, carry), self.calls_path, batch_id, batches=batches)
        self.write_rejected(decoded, batch_id, batches)

    def write_rejected(self, decoded: DataFrame, batch_id, batches: list[int] | None = None) -> None:
        """Write only the batch's rejected records; arguments as for ``write``."""
        several = isinstance(batch_id, str)
        batch = F.col(batch_id).cast("int") if several else F.lit(int(batch_id))
        rejected = rec.quarantine(decoded, batch.alias("batch_id"))
        self.rejected.write(rejected, replaces=batches if several else [int(batch_id)])

    def sms(self) -> DataFrame:
        return silver.read(self.spark, self.sms_path)

    def calls(self) -> DataFrame:
        return silver.read(self.spark, self.calls_path)

    def quarantine(self) -> DataFrame:
        return self.rejected.read()


def clean_records(records: DataFrame, store: SilverStore, batch_id: int) -> DataFrame:
    """Validate, decode and write one batch of delivered records; returns the summary.

    Summary rows are (topic, outcome, n_rows) with outcome ``silver``,
    ``quarantine`` or ``repeat`` (delivered rows beyond the first of a record).
    """
    decoded = rec.decode_records(keyed_records(records)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write(decoded, batch_id)
        return summarize(decoded)
    finally:
        decoded.unpersist()


SUMMARY = "topic string, outcome string, n_rows bigint"


def summarize(decoded: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Rows by topic and outcome; ``delivered`` also has the records that earlier runs took, all copies of which repeat."""
    taken = decoded.groupBy("topic").agg(
        F.count_if(F.col("reason").isNull()).alias("silver"), F.count_if(F.col("reason").isNotNull()).alias("quarantine")
    )
    all_rows = (decoded if delivered is None else delivered).groupBy("topic").agg(F.sum("copies").alias("rows"))
    counts = all_rows.join(taken, "topic", "left").fillna(0).withColumn("repeat", F.expr("rows - silver - quarantine"))
    stacked = counts.select(
        "topic",
        F.explode(
            F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("long").alias("n_rows")) for o in
                      ("silver", "quarantine", "repeat")])
        ).alias("o"),
    )
    out = stacked.select("topic", "o.outcome", "o.n_rows")
    rows = out.collect()  # one row per topic and outcome
    return decoded.sparkSession.createDataFrame(rows, SUMMARY)


def clean_sms_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS topic records decoded and flattened into partitioned silver, read back."""
    store = SilverStore(spark, run_dir(spark, "silver"))
    clean_records(_tables(spark, tables_dir).topic_messages, store, batch_id=1)
    return store.sms().select(*SMS_SILVER_COLUMNS)


def clean_calls_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call topic records decoded and flattened into partitioned silver, read back."""
    store = SilverStore(spark, run_dir(spark, "silver"))
    clean_records(_tables(spark, tables_dir).topic_messages, store, batch_id=1)
    return store.calls().select(*CALL_SILVER_COLUMNS)


# --- scheduled batch over bronze ---------------------------------------------------


class BronzeCleaner:
    """Cleans landed bronze sessions into silver, recording what it processed.

    Only files named in session manifests are read; names with an unknown
    prefix and files that do not exist are skipped and reported. Each
    session is written as its own silver batch (batch id = session
    number), so reprocessing a session replaces exactly its partitions.
    """

    def __init__(self, spark: SparkSession, bronze_dir: str, silver_root: str):
        self.spark = spark
        self.bronze_dir = bronze_dir.rstrip("/")
        self.store = SilverStore(spark, silver_root)
        self.processed_path = f"{self.store.root}/_processed"
        self.summaries_path = f"{self.store.root}/_summaries"
        self.skipped: list[tuple[str, str]] = []

    def processed(self) -> set[str]:
        from cellflow import fs

        if not fs.exists(self.spark, self.processed_path):
            return set()
        return {r[0] for r in self.spark.read.parquet(self.processed_path).select("session").distinct().collect()}

    def run(self, reprocess: bool = False) -> DataFrame:
        """Clean every unprocessed session (all sessions if ``reprocess``); returns the summary.

        Without new sessions nothing is written, and the summary is that of the latest run.
        """
        todo = bronze.sessions(self.spark, self.bronze_dir)
        if not reprocess:
            done = self.processed()
            todo = [s for s in todo if s not in done]
        if not todo:
            return self.last_summary()
        files = bronze.manifest_files(self.spark, self.bronze_dir, todo).collect()
        good, self.skipped = bronze.resolve(self.spark, self.bronze_dir, [r.file_name for r in files])
        session_of = {r.file_name: r.session for r in files}
        records = bronze.read(self.spark, self.bronze_dir, good)
        mapping = self.spark.createDataFrame(
            [(n, int(session_of[n])) for n in good], "file_name string, session_batch int"
        )
        tagged = records.join(mapping, "file_name").drop("file_name")
        keyed = tagged.groupBy(*schemas.TOPIC_MESSAGE.fieldNames()).agg(
            F.count(F.lit(1)).alias("copies"), F.min("session_batch").alias("session_batch")
        )
        # a record belongs to the first session that landed it, in this run or an earlier one
        fresh = SeenRecords(self.spark, f"{self.store.root}/_seen").take(keyed, int(todo[0]))
        decoded = rec.decode_records(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.store.write(decoded, "session_batch", [int(s) for s in todo])
            summary = summarize(decoded, keyed)
        finally:
            decoded.unpersist()
        summary.withColumn("last_session", F.lit(todo[-1])).write.mode("append").parquet(self.summaries_path)
        done_rows = self.spark.createDataFrame([(s,) for s in todo], "session string")
        done_rows.write.mode("append").parquet(self.processed_path)
        return summary

    def last_summary(self) -> DataFrame:
        """What the latest run did; no rows before the first."""
        from cellflow import fs

        if not fs.exists(self.spark, self.summaries_path):
            return self.spark.createDataFrame([], SUMMARY)
        runs = self.spark.read.parquet(self.summaries_path)
        latest = runs.agg(F.max("last_session").alias("last_session"))
        # a run that was repeated after a failure has stored its summary twice
        return runs.join(latest, "last_session").groupBy("topic", "outcome").agg(F.max("n_rows").alias("n_rows"))


def bronze_to_silver_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic records as one bronze session, then clean it into silver and quarantine."""
    messages = _tables(spark, tables_dir).topic_messages
    root = run_dir(spark, "bronze_batch")
    bronze.land(messages, f"{root}/bronze", session="000001")
    return BronzeCleaner(spark, f"{root}/bronze", f"{root}/silver").run()

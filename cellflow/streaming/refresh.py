"""The whole flow on the topic stream: land, clean, load silver and refresh gold per micro-batch.

Each micro-batch, in order:

1. lands its records as a bronze session (skipped if already complete);
2. writes its silver SMS and call rows and its quarantine as silver batch
   ``batch_id`` (a replay replaces them);
3. keeps the dimensions current: histories are advanced with extracts not
   yet applied, and the keyed dimensions are rebuilt unless they were
   completed from the present histories; new handset models and the batch's
   new event seconds are appended;
4. appends the batch's unseen event ids to the fact (ids already loaded
   are skipped, so a replay adds nothing).

Dimensions are written before the fact. A micro-batch interrupted between
its writes is replayed from the checkpoint and completes the missing
writes without duplicating the finished ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cellflow.operators import records as rec
from cellflow.operators.events import conform_events
from cellflow.plans.gold import GoldStore
from cellflow.plans.ingest import SilverStore
from cellflow.session import step
from cellflow.sources import bronze
from cellflow.sources.tables import Tables
from cellflow.streaming.jobs import _run, session_name
from cellflow.streaming.seen import SeenRecords


class StreamRefresh:
    def __init__(self, spark: SparkSession, root: str, lookups: Tables):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_dir = f"{self.root}/bronze"
        self.silver = SilverStore(spark, f"{self.root}/silver")
        self.gold = GoldStore(spark, f"{self.root}/gold")
        self.lookups = lookups
        self.seen = SeenRecords(spark, f"{self.root}/seen")

    def refresh_dimensions(self) -> None:
        self.gold.update_histories(self.lookups.users_extracts, self.lookups.cell_site_extracts)
        if self.gold.dimensions_are_current():
            self.gold.append_devices(self.lookups.device_tac_lookup)
        else:
            self.gold.rebuild_keyed_dimensions(self.lookups.device_tac_lookup)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # the micro-batch's new records feed several writes: find them once
        batch = self.seen.take(batch, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        if batch.isEmpty():  # nothing but copies of records taken earlier
            batch.unpersist()
            return
        decoded = rec.decode_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with step(self.spark, f"stream {batch_id}: bronze"):
                bronze.land(batch, self.bronze_dir, session_name(batch_id))
            with step(self.spark, f"stream {batch_id}: silver"):
                self.silver.write(decoded, batch_id)
            sms = rec.sms_rows(decoded).drop("event_timestamp")
            calls = rec.call_rows(decoded).drop("event_timestamp")
            self.refresh_dimensions()
            self.gold.append_dates(sms, calls)
            self.gold.load_fact(conform_events(sms, calls))
        finally:
            decoded.unpersist()
            batch.unpersist()

    def run(self, records: DataFrame, trigger: dict | None = None) -> DataFrame:
        _run(records.writeStream.foreachBatch(self), f"{self.root}/_checkpoint", trigger)
        return self.gold.fact()

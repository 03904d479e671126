"""Recovery of quarantined records: repairable ones move to silver, the others stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.operators import records as rec
from cellflow.operators import silver
from cellflow.operators.repair import repair_records
from cellflow.plans.ingest import SilverStore, _tables, clean_records
from cellflow.session import run_dir
from cellflow.storage import written


def recover(store: SilverStore) -> DataFrame:
    """Move every repairable record from the quarantine to silver; returns what became of each record.

    What is recovered from cleaning batch ``b`` is the silver batch ``-1 - b``.
    Silver is written first. So a run that failed before it changed the
    quarantine finds the same records again and replaces its own rows, and a
    run after a complete one finds nothing to add. Cleaning a batch again puts its
    records back into the quarantine; the next recovery then replaces their rows.
    """
    rejected = store.quarantine()
    repaired = repair_records(rejected.withColumn("first_reason", F.col("reason")))
    repaired = written(repaired.withColumn("recovered_batch", -1 - F.col("batch_id")), "repaired-records")
    valid = F.col("reason").isNull()
    # one row per cleaning batch that still had repairable records
    batches = [r.batch_id for r in repaired.where(valid).select("batch_id").distinct().collect()]
    if batches:
        own = [-1 - b for b in batches]
        carry = ("recovered_batch",)
        silver.write_batch(rec.sms_rows(repaired, carry), store.sms_path, "recovered_batch", batches=own)
        silver.write_batch(rec.call_rows(repaired, carry), store.calls_path, "recovered_batch", batches=own)
        left = repaired.where(~valid & F.col("batch_id").isin(batches)).withColumn("reason", F.col("first_reason"))
        store.rejected.write(left.select(*rejected.columns), replaces=batches)
    return repaired.select(
        *schemas.RECORD_KEY,
        F.col("first_reason").alias("reason"),
        valid.alias("recovered"),
        F.when(valid, F.col("event_timestamp")).alias("event_timestamp"),
        F.when(valid, F.col("event.billing_info.amount")).alias("amount"),
    )


def recover_quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the topic records, then recover those that were rejected for their form only."""
    store = SilverStore(spark, run_dir(spark, "silver"))
    clean_records(_tables(spark, tables_dir).topic_messages, store, batch_id=1)
    return recover(store)

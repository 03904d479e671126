"""The monthly bill run: who pays for which event, and what cannot be billed yet.

Every event ends in one ledger, either under the account that pays for it or in
suspense with the reason. Bills and suspense are sums over the ledger, and the
run fails if they do not add up to the events that went in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions import parse_event_time
from cellflow.plans.usage import _tables, dump_validity
from cellflow.session import small_tasks
from cellflow.storage import written

MONTH = "2024-03-01"


@dataclass
class BillRun:
    """``totals``: one row per billed account and per suspense reason; ``suspended``: the events kept for later."""

    totals: DataFrame
    ledger: DataFrame

    @property
    def bills(self) -> DataFrame:
        return self.totals.where("customer_id is not null").drop("suspense")

    @property
    def suspended(self) -> DataFrame:
        return self.ledger.where("suspense is not null").drop("customer_id")


def _finite(column: str) -> Column:
    c = F.col(column)
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def _sums() -> list[Column]:
    return [
        F.count_if(F.col("source") == "sms").alias("n_sms"),
        F.count_if(F.col("source") == "call").alias("n_calls"),
        F.coalesce(F.sum(_finite("call_duration_seconds")), F.lit(0.0)).alias("call_minutes"),
        F.coalesce(F.sum(_finite("amount")), F.lit(0.0)).alias("amount"),
    ]


def payers(extracts: DataFrame) -> DataFrame:
    """Accounts of every number in every subscriber dump, with the time in which that dump is in force."""
    listed = extracts.where("phone_number is not null").groupBy("phone_number", "extracted_at").agg(
        F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
    )
    account = F.when(F.col("lowest") == F.col("highest"), F.col("lowest"))
    return listed.select("phone_number", "extracted_at", account.alias("account")).join(dump_validity(extracts), "extracted_at")


def run_bills(sms: DataFrame, calls: DataFrame, extracts: DataFrame, month: str = MONTH) -> BillRun:
    """Bill the events of one month to the accounts of their senders; equal rows of a table count once.

    The account is looked up in the subscriber dump in force at the event time.
    Events that fit no account are suspended under the first reason that holds:
    ``bad_time``, ``bad_charge``, ``unknown_number`` or ``no_single_account``.
    """
    with small_tasks(sms.sparkSession, sms.count() + calls.count()):
        return _run_bills(sms, calls, extracts, month)


def _run_bills(sms: DataFrame, calls: DataFrame, extracts: DataFrame, month: str) -> BillRun:
    events = sms.distinct().withColumns({"source": F.lit("sms"), "number": F.col("sender")}).unionByName(
        calls.distinct().withColumns({"source": F.lit("call"), "number": F.col("caller")}), allowMissingColumns=True
    )
    events = written(events.withColumn("event_time", parse_event_time("timestamp")), "bill-events")
    start = F.lit(month).cast("timestamp")
    in_month = (F.col("event_time") >= start) & (F.col("event_time") < F.add_months(start, 1).cast("timestamp"))
    charged = _finite("amount").isNotNull() & (F.upper(F.trim("currency")) == "EGP")
    fault = F.when(~F.coalesce(in_month, F.lit(False)), "bad_time").when(~F.coalesce(charged, F.lit(False)), "bad_charge")

    dumps = payers(extracts)
    at = F.col("event_time")
    payer = (
        F.col("fault").isNull()
        & (F.col("number") == dumps["phone_number"])
        & (dumps["extracted_at"] <= at)
        & (dumps["valid_to"].isNull() | (at < dumps["valid_to"]))
    )
    looked_up = events.withColumn("fault", fault).join(dumps, payer, "left")
    reason = F.coalesce(
        "fault",
        F.when(F.col("phone_number").isNull(), "unknown_number"),
        F.when(F.col("account").isNull(), "no_single_account"),
    )
    ledger = looked_up.select(*events.columns, reason.alias("suspense"), F.col("account").alias("customer_id"))
    ledger = written(ledger, "bill-ledger")
    totals = written(ledger.groupBy("customer_id", "suspense").agg(*_sums()), "bills")
    check_totals(events.agg(*_sums()), totals)
    return BillRun(totals, ledger)


def check_totals(events: DataFrame, totals: DataFrame) -> None:
    """Fail unless counts and amounts of bills and suspense add up to those of the events."""
    expected = events.first().asDict()
    found = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in expected]).first().asDict()
    wrong = {c: (found[c], v) for c, v in expected.items() if abs(found[c] - v) > 1e-9 * max(abs(v), 1)}
    if wrong:
        raise ValueError(f"bills and suspense do not add up to the events (found, expected): {wrong}")


def monthly_bill_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill every account for March 2024; events that cannot be billed are held by reason."""
    t = _tables(spark, tables_dir)
    return run_bills(t.sms, t.call_data, t.users_extracts).totals

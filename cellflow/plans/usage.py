"""Usage, network and rating analytics over the silver SMS and call tables.

Unless a job says otherwise, whole-row repeats count once within each table
and only rows whose event time parses are used. Aggregations run as hash
aggregates with map-side partial aggregation, so a bulk sender or a busy
cell collapses before the shuffle; distinct counts are computed as a
second aggregation over (group, value) pairs, never by collecting a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.functions import (
    CALL_BILLABLE,
    CALL_RATE_PER_MINUTE,
    SMS_BILLABLE,
    parse_event_time,
    quarter_hour,
)
from cellflow.functions.rating import SMS_MAX_PRICE, SMS_MIN_PRICE
from cellflow.operators.history import union_all
from cellflow.plans.reports import manufacturer_names, money
from cellflow.session import use_utc
from cellflow.sources.tables import Tables

# start of the final seven days of the month, for dormancy
RECENT_SINCE = "2024-03-25 00:00:00"
# a sender sending this many SMS in one second is a bulk or machine sender
BULK_THRESHOLD = 20
# relative standard deviation of the distinct-count sketches (HyperLogLog++)
APPROX_RSD = 0.01
# accuracy of the quantile sketch: rank error about 1 / accuracy
QUANTILE_ACCURACY = 10_000


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def _timed(df: DataFrame) -> DataFrame:
    """Rows with their parsed event time and UTC date; unparsable times dropped."""
    return (
        df.withColumn("event_time", parse_event_time("timestamp"))
        .where(F.col("event_time").isNotNull())
        .withColumn("event_date", F.to_date("event_time"))
    )


def originations(t: Tables, distinct: bool = True) -> DataFrame:
    """Originating rows of both tables in one shape: number, imei, cell, type, time, amount, minutes."""
    sms = t.sms.distinct() if distinct else t.sms
    calls = t.call_data.distinct() if distinct else t.call_data
    a = sms.select(
        F.col("sender").alias("number"),
        F.col("imei_sender").alias("imei"),
        F.col("sender_cell_site").alias("cell_site"),
        F.col("receiver"),
        "event_type",
        "timestamp",
        "amount",
        F.lit(None).cast("double").alias("minutes"),
        F.lit("sms").alias("source"),
    )
    b = calls.select(
        F.col("caller").alias("number"),
        F.col("device_caller").alias("imei"),
        F.col("caller_cell_site").alias("cell_site"),
        F.col("receiver"),
        "event_type",
        "timestamp",
        "amount",
        F.col("call_duration_seconds").alias("minutes"),
        F.lit("call").alias("source"),
    )
    return _timed(a.unionByName(b))


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SMS with its event time and registration date parsed, NULL on bad text."""
    from cellflow.functions import parse_reg_date

    sms = _tables(spark, tables_dir).sms
    return sms.select(
        "sid",
        "timestamp",
        "registration_date",
        parse_event_time("timestamp").alias("event_timestamp"),
        parse_reg_date("registration_date").alias("reg_date"),
    )


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct rows of the SMS table over all 16 columns."""
    return _tables(spark, tables_dir).sms.distinct()


def approx_daily_active_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct originating numbers per day (HyperLogLog++, 1% rsd)."""
    rows = originations(_tables(spark, tables_dir), distinct=False).where(F.col("number").isNotNull())
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("number", APPROX_RSD).cast("double").alias("approx_active"),
    )


def approx_call_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of billed call minutes by call type."""
    calls = _tables(spark, tables_dir).call_data.distinct()
    billed = calls.where(F.col("status").isin(*CALL_BILLABLE) & F.col("call_duration_seconds").isNotNull())
    q = F.percentile_approx("call_duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = billed.groupBy("call_type").agg(F.count(F.lit(1)).alias("n_calls"), q.alias("q"))
    return out.select("call_type", "n_calls", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_handsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sender handsets per manufacturer over the month."""
    t = _tables(spark, tables_dir)
    imeis = t.sms.select(F.col("imei_sender").alias("imei")).unionByName(
        t.call_data.select(F.col("device_caller").alias("imei"))
    ).where(F.col("imei").isNotNull())
    names = manufacturer_names(t.device_tac_lookup)
    rows = imeis.withColumn("tac_code", F.substring("imei", 1, 8)).join(names, "tac_code", "left")
    return rows.groupBy(F.coalesce("manufacturer", F.lit("UNKNOWN")).alias("manufacturer")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("imei", APPROX_RSD).cast("double").alias("approx_handsets"),
    )


def bulk_sender_peak_rates(spark: SparkSession, tables_dir: str, threshold: int = BULK_THRESHOLD) -> DataFrame:
    """Senders whose SMS count in one second reaches ``threshold``, with peak and volume."""
    sms = _timed(_tables(spark, tables_dir).sms.distinct()).where(F.col("sender").isNotNull())
    per_second = sms.groupBy("sender", "event_time").agg(F.count(F.lit(1)).alias("n"))
    # the earliest second with the highest count: smallest (-n, second)
    peaks = per_second.groupBy("sender").agg(
        F.sum("n").alias("n_sms"), F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("event_time"))).alias("peak")
    )
    handsets = sms.where(F.col("imei_sender").isNotNull()).groupBy("sender").agg(
        F.count_distinct("imei_sender").alias("n_imeis")
    )
    out = peaks.select(
        "sender",
        F.col("n_sms").cast("long").alias("n_sms"),
        (-F.col("peak.neg_n")).cast("long").alias("peak_per_second"),
        F.col("peak.event_time").alias("peak_second"),
    ).where(F.col("peak_per_second") >= threshold)
    return out.join(handsets, "sender", "left").select(
        "sender", "n_sms", "peak_per_second", "peak_second", F.coalesce("n_imeis", F.lit(0)).alias("n_imeis")
    )


def call_outcomes_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of call statuses within each call type."""
    calls = _tables(spark, tables_dir).call_data.distinct()
    out = calls.groupBy("call_type", "status").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.coalesce(F.sum("call_duration_seconds"), F.lit(0.0)).alias("minutes"),
    )
    per_type = F.sum("n_calls").over(Window.partitionBy("call_type"))
    return out.select("call_type", "status", "n_calls", (F.col("n_calls") / per_type).alias("share"), "minutes")


def subscriber_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per originating number and day: SMS, calls, call minutes and spend."""
    rows = originations(_tables(spark, tables_dir)).where(F.col("number").isNotNull())
    return rows.groupBy("number", "event_date").agg(
        F.count_if(F.col("source") == "sms").alias("n_sms"),
        F.count_if(F.col("source") == "call").alias("n_calls"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("call_minutes"),
        money("amount").alias("spend"),
    )


def handset_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers seen with two or more handsets: each (number, IMEI) with first and last use."""
    rows = originations(_tables(spark, tables_dir), distinct=False).where(
        F.col("number").isNotNull() & F.col("imei").isNotNull()
    )
    pairs = rows.groupBy("number", "imei").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    # one row per (number, imei) now: a per-number window holds only its handsets
    n_imeis = F.count(F.lit(1)).over(Window.partitionBy("number"))
    return pairs.withColumn("n_imeis", n_imeis).where(F.col("n_imeis") >= 2)


def rate_sms_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS rows breaking the rating rule, with the first problem found."""
    sms = _tables(spark, tables_dir).sms
    rows = sms.groupBy(*sms.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    amount, billable = F.col("amount"), F.col("status").isin(*SMS_BILLABLE)
    billable = F.coalesce(billable, F.lit(False))
    cents = amount * 100
    whole_cents = F.abs(cents - F.round(cents)) <= F.lit(1e-9) * 100
    problem = (
        F.when(amount.isNull(), F.lit("null_amount"))
        .when(~billable & (amount != 0), F.lit("charged_free"))
        .when(billable & (amount == 0), F.lit("uncharged"))
        .when(
            billable & ((amount < SMS_MIN_PRICE - 1e-9) | (amount > SMS_MAX_PRICE + 1e-9) | ~whole_cents),
            F.lit("out_of_range"),
        )
    )
    return rows.select("sid", "status", "amount", problem.alias("problem"), "n_rows").where(
        F.col("problem").isNotNull()
    )


def rate_call_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call rows whose duration or amount disagree with re-rating at the per-minute rate."""
    calls = _tables(spark, tables_dir).call_data
    rows = calls.groupBy(*calls.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    minutes, amount = F.col("call_duration_seconds"), F.col("amount")
    billable = F.coalesce(F.col("status").isin(*CALL_BILLABLE), F.lit(False))
    expected = F.when(billable, minutes * F.lit(CALL_RATE_PER_MINUTE)).otherwise(
        F.when(minutes.isNotNull(), F.lit(0.0))
    )
    breaks = (
        amount.isNull()
        | minutes.isNull()
        | (~billable & ((minutes != 0) | (amount != 0)))
        | (F.abs(amount - expected) > 1e-9)
    )
    return rows.where(breaks).select(
        "sid", "status", "call_duration_seconds", "amount", expected.alias("expected_amount"), "n_rows"
    )


def busiest_cell_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest cell-site quarter-hours by originating SMS and calls."""
    rows = originations(_tables(spark, tables_dir)).where(F.col("cell_site").isNotNull())
    slots = rows.groupBy("cell_site", quarter_hour("event_time").alias("slot_start")).agg(
        F.count_if(F.col("source") == "sms").alias("n_sms"),
        F.count_if(F.col("source") == "call").alias("n_calls"),
    )
    slots = slots.withColumn("n_events", F.col("n_sms") + F.col("n_calls"))
    order = [F.col("n_events").desc(), F.col("cell_site").asc(), F.col("slot_start").asc()]
    top = slots.orderBy(*order).limit(10)
    # ten rows: ranking them in one partition is free
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "cell_site",
        "slot_start",
        "n_sms",
        "n_calls",
        "n_events",
    )


def top_sms_senders(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per day, the ``k`` numbers that sent the most SMS."""
    sms = _timed(_tables(spark, tables_dir).sms.distinct()).where(F.col("sender").isNotNull())
    counts = sms.groupBy("event_date", "sender").agg(F.count(F.lit(1)).alias("n_sms"))
    # rank <= k lets the planner keep only k rows per day in each partition before the shuffle
    rank = F.row_number().over(Window.partitionBy("event_date").orderBy(F.col("n_sms").desc(), F.col("sender")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("event_date", "rank", "sender", "n_sms")


def site_call_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed, busy and unanswered calls per originating cell and day."""
    calls = _timed(_tables(spark, tables_dir).call_data.distinct()).where(F.col("caller_cell_site").isNotNull())
    out = calls.groupBy("event_date", "caller_cell_site").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("status").isin("failed", "busy", "no-answer")).alias("n_failed"),
    )
    return out.withColumn("failure_rate", F.col("n_failed") / F.col("n_calls"))


def offnet_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of SMS and calls per day that go to numbers outside the subscriber base."""
    t = _tables(spark, tables_dir)
    rows = originations(t)
    base = t.users_extracts.where(F.col("phone_number").isNotNull()).select(
        F.col("phone_number").alias("receiver"), F.lit(True).alias("_onnet")
    ).distinct()
    rows = rows.join(base, "receiver", "left")
    onnet = F.col("receiver").isNotNull() & F.col("_onnet").isNotNull()
    offnet = F.col("receiver").isNotNull() & F.col("_onnet").isNull()
    out = rows.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(offnet).alias("n_offnet"), F.count_if(onnet).alias("n_onnet")
    )
    return out.withColumn("offnet_share", F.col("n_offnet") / F.col("n_events"))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver row accounted for: loadable, bad time, or a repeat of an earlier row."""
    t = _tables(spark, tables_dir)
    frames = []
    for name, df in (("sms", t.sms), ("call_data", t.call_data)):
        keyed = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        ok = parse_event_time("timestamp").isNotNull()
        frames.append(
            keyed.agg(
                F.sum("_copies").cast("long").alias("n_rows"),
                F.sum(F.col("_copies") - 1).cast("long").alias("n_repeats"),
                F.count_if(ok).alias("n_loadable"),
                F.count_if(~ok).alias("n_bad_time"),
                money(F.when(ok, F.col("amount"))).alias("revenue"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = union_all(frames)
    return out.fillna(0, ["n_rows", "n_repeats"])


def dormant_subscribers(spark: SparkSession, tables_dir: str, since: str = RECENT_SINCE) -> DataFrame:
    """Active subscribers of the latest extract with no SMS or call in the final seven days."""
    t = _tables(spark, tables_dir)
    users = t.users_extracts
    latest = users.agg(F.max("extracted_at").alias("extracted_at"))
    chosen = (
        users.join(latest, "extracted_at")
        .where((F.col("status") == "Active") & F.col("phone_number").isNotNull())
        .groupBy("phone_number")
        .agg(F.min("plan_type").alias("plan_type"))
    )
    origins = originations(t, distinct=False).where(F.col("number").isNotNull())
    activity = origins.groupBy(F.col("number").alias("phone_number")).agg(
        F.max("event_time").alias("last_event"),
    )
    recent = origins.where(F.col("event_time") >= F.lit(since).cast("timestamp")).select(
        F.col("number").alias("phone_number")
    ).distinct()
    dormant = chosen.join(recent, "phone_number", "left_anti")
    return dormant.join(activity, "phone_number", "left").select("phone_number", "plan_type", "last_event")


def events_by_city_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events attributed to the sender's home city as recorded when each event happened.

    Events are first reduced to (sender, type, second) counts, so a bulk
    burst becomes one row per second before the point-in-time join; the
    join matches the sender's history versions on the phone number and
    keeps the version whose validity contains the event second.
    """
    from cellflow.operators import history as hist

    t = _tables(spark, tables_dir)
    history = hist.advance_history(hist.USERS, None, t.users_extracts).select(
        F.col("phone_number").alias("number"), "city", "valid_from", "valid_to"
    )
    rows = originations(t)
    per_second = rows.groupBy("number", "event_type", "event_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast(schemas.MONEY)).alias("amt")
    )
    cond = (
        (per_second["number"] == history["number"])
        & (history["valid_from"] <= per_second["event_time"])
        & (history["valid_to"].isNull() | (per_second["event_time"] < history["valid_to"]))
    )
    joined = per_second.join(history, cond, "left")
    return joined.groupBy(
        F.to_date("event_time").alias("event_date"), F.col("city").alias("home_city"), "event_type"
    ).agg(
        F.sum("n").cast("long").alias("n_events"),
        F.coalesce(F.sum("amt").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def dump_validity(extracts: DataFrame) -> DataFrame:
    """Each dump time with the time the next dump replaced it (NULL for the latest).

    One row per dump: a handful of rows, so the ordering window is global.
    """
    times = extracts.select("extracted_at").distinct()
    return times.withColumn("valid_to", F.lead("extracted_at").over(Window.orderBy("extracted_at")))


def plan_mismatch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose sender plan differs from the subscriber's plan in the dump in force then.

    Each SMS or call (whole-row repeats once per table, parsable time, known
    sender) is matched with the subscriber dump in force at the event time
    (the latest dump taken at or before it); the subscriber plan is that
    dump's plan for the sender's number (the smallest if the dump lists
    several), NULL when the number is not in it or the event predates every
    dump. One row per (event_date, event_type, event_plan, subscriber_plan)
    with the event count and whether the two plans differ (NULL-safe).
    Events are reduced to (sender, type, plan, second) counts before the
    as-of join on the number.
    """
    t = _tables(spark, tables_dir)
    plans = (
        t.users_extracts.where(F.col("phone_number").isNotNull())
        .groupBy("phone_number", "extracted_at")
        .agg(F.min("plan_type").alias("subscriber_plan"))
        .join(dump_validity(t.users_extracts), "extracted_at")
    )
    sms = t.sms.distinct().select(F.col("sender").alias("number"), "event_type",
                                  F.col("sender_plan_type").alias("event_plan"), "timestamp")
    calls = t.call_data.distinct().select(F.col("caller").alias("number"), "event_type",
                                          F.col("caller_plan_type").alias("event_plan"), "timestamp")
    events = _timed(sms.unionByName(calls)).where(F.col("number").isNotNull())
    per_second = events.groupBy("number", "event_type", "event_plan", "event_time").agg(F.count(F.lit(1)).alias("n"))
    cond = (
        (per_second["number"] == plans["phone_number"])
        & (plans["extracted_at"] <= per_second["event_time"])
        & (plans["valid_to"].isNull() | (per_second["event_time"] < plans["valid_to"]))
    )
    joined = per_second.join(plans, cond, "left")
    out = joined.groupBy(
        F.to_date("event_time").alias("event_date"), "event_type", "event_plan", "subscriber_plan"
    ).agg(F.sum("n").cast("long").alias("n_events"))
    return out.withColumn("mismatch", ~F.col("event_plan").eqNullSafe(F.col("subscriber_plan")))

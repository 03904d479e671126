"""Forecast of the traffic that each cell site will originate in every hour of the coming week.

A cell's level is multiplied by a weekly pattern that all cells share: the hour of
the day, corrected for the day of the week as far as the data support it. Bursts, such
as one machine's messages of a single hour, are cut to what an hour could plausibly
bring, so that they do not return in the forecast every week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellflow.plans.usage import RECENT_SINCE, _tables, originations
from cellflow.storage import written

LEARN_SINCE = "2024-03-01 00:00:00"
WEEK_HOURS = 168
#: an hour counts at most this many standard deviations above its usual number of events, and a few events more
BURST_DEVIATIONS = 10
BURST_SLACK = 5
#: events by which the correction for a day of the week is drawn towards none
WEEKDAY_PRIOR = 200


def hourly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (cell_site, hour_start, n) of the SMS and calls that each cell originated."""
    events = originations(_tables(spark, tables_dir)).where("cell_site is not null")
    return events.groupBy("cell_site", F.date_trunc("hour", "event_time").alias("hour_start")).agg(F.count("*").alias("n"))


def without_bursts(learned: DataFrame, days: int) -> DataFrame:
    """Rows (cell_site, slot, n) with ``n`` cut to a plausible number for the cell and the hour of the day.

    A cell's usual day and the network's usual hours are medians over all days, which no burst moves.
    """
    middle = F.try_element_at(F.sort_array(F.collect_list("n"), asc=False), F.lit(days // 2 + 1))  # days without events count as 0

    def usual(key: str, name: str) -> DataFrame:
        by_day = learned.groupBy(key, F.to_date("hour_start").alias("day")).agg(F.sum("n").alias("n"))
        return by_day.groupBy(key).agg((F.coalesce(middle, F.lit(0)) + 1).alias(name))

    hours = usual("hour", "share")
    hours = hours.withColumn("share", F.col("share") / F.sum("share").over(Window.partitionBy(F.lit(0))))  # 24 rows
    expected = learned.join(usual("cell_site", "daily"), "cell_site").join(F.broadcast(hours), "hour")
    expected = expected.withColumn("mean", F.col("daily") * F.col("share"))
    most = F.ceil(F.col("mean") + BURST_DEVIATIONS * F.sqrt("mean") + BURST_SLACK)
    return expected.select("cell_site", "slot", F.least("n", most).alias("n"))


def weekly_pattern(learned: DataFrame, days: int) -> DataFrame:
    """Rows (slot, factor) for the hours of the coming week: traffic relative to the average hour."""
    slots = learned.sparkSession.range(WEEK_HOURS).select(F.col("id").cast("int").alias("slot"))
    week = slots.join(learned.groupBy("slot").agg(F.sum("n").alias("n")), "slot", "left").fillna(0)
    everything, same_hour = Window.partitionBy(F.lit(0)), Window.partitionBy(F.col("slot") % 24)  # 168 rows
    total = F.sum("n").over(everything)
    of_day = (F.sum("n").over(same_hour) + 1) / (total / 24 + 1)
    # how often this day of the week lies in the period learned from
    times = F.floor((days + F.floor(F.col("slot") / 24)) / 7)
    week = week.withColumn("of_day", of_day).withColumn("expected", total / (24 * days) * of_day * times)
    of_week = (F.col("n") + WEEKDAY_PRIOR) / (F.col("expected") + WEEKDAY_PRIOR)
    return week.select("slot", (F.col("of_day") * of_week).alias("factor"))


def forecast_week(counts: DataFrame, since: str, until: str) -> DataFrame:
    """Forecast the week from ``until`` on for every cell with events between ``since`` and ``until``.

    ``counts`` has rows (cell_site, hour_start, n), one for each hour with events; both limits are midnights.
    Rows (cell_site, hour_start, n_forecast, n_actual), where ``n_actual`` is what ``counts`` has for that week.
    """
    begin, end = F.lit(since).cast("timestamp"), F.lit(until).cast("timestamp")
    days = (dt.datetime.fromisoformat(until) - dt.datetime.fromisoformat(since)).days
    ahead = F.floor((F.unix_seconds("hour_start") - F.unix_seconds(end)) / 3600)
    learned = counts.where((F.col("hour_start") >= begin) & (F.col("hour_start") < end)).select(
        "cell_site", "hour_start", "n", F.hour("hour_start").alias("hour"), F.pmod(ahead, F.lit(WEEK_HOURS)).cast("int").alias("slot")
    )
    learned = written(without_bursts(learned, days), "usual-traffic")
    cells = learned.groupBy("cell_site").agg((F.sum("n") / (24 * days)).alias("level"))
    cells = cells.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    forecast = cells.join(F.broadcast(weekly_pattern(learned, days)), "slot")
    actual = counts.select("cell_site", ahead.cast("int").alias("slot"), F.col("n").alias("n_actual")).where(f"slot >= 0 and slot < {WEEK_HOURS}")
    return forecast.join(actual, ["cell_site", "slot"], "left").select(
        "cell_site",
        F.timestamp_seconds(F.unix_seconds(end) + F.col("slot") * 3600).alias("hour_start"),
        (F.col("level") * F.col("factor")).alias("n_forecast"),
        F.coalesce("n_actual", F.lit(0)).alias("n_actual"),
    )


def cell_traffic_forecast(spark: SparkSession, tables_dir: str, since: str = LEARN_SINCE, until: str = RECENT_SINCE) -> DataFrame:
    """Expected and actual events of every cell site in each hour of the week after the learning period."""
    return forecast_week(written(hourly_events(spark, tables_dir), "hourly-events"), since, until)

"""Jobs on the radio network: channel load of cells, and numbers seen in two places at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellflow.functions import parse_event_time
from cellflow.plans.gold import _gold, haversine_km
from cellflow.plans.usage import _tables

HOUR_MS = 3_600_000
#: calls that are said to last longer are errors
LONGEST_CALL_MINUTES = 1440
#: two sightings suggest a cloned SIM if they are at least this far apart, and further than one can travel
CLONE_KM = 50
TRAVEL_KM_PER_HOUR = 1000


def channel_load(calls: DataFrame) -> DataFrame:
    """Erlangs and peak simultaneous channels per cell and hour, for rows (cell_site, begin, end) in epoch milliseconds.

    Every holding is cut at the full hours, so each hour of a cell is swept on
    its own: a call carried over from an earlier hour begins with it. Changes at
    the same moment are added up before the sweep, so a call that starts when
    another ends does not overlap it, and a busy cell brings one row a
    millisecond at most.
    """
    held = calls.where("end > begin").withColumn(
        "hour", F.explode(F.sequence(F.floor(F.col("begin") / HOUR_MS), F.floor((F.col("end") - 1) / HOUR_MS)))
    )
    begin = F.greatest("begin", F.col("hour") * HOUR_MS)
    end = F.least("end", (F.col("hour") + 1) * HOUR_MS)
    changes = F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change"), (end - begin).alias("held")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("held")),
    )
    moments = (
        held.select("cell_site", "hour", F.explode(changes).alias("c"))
        .groupBy("cell_site", "hour", "c.at")
        .agg(F.sum("c.change").alias("change"), F.sum("c.held").alias("held"))
    )
    sweep = Window.partitionBy("cell_site", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        moments.withColumn("channels", F.sum("change").over(sweep))
        .groupBy("cell_site", "hour")
        .agg((F.sum("held") / HOUR_MS).alias("erlangs"), F.max("channels").alias("peak_channels"))
        .select("cell_site", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "erlangs", "peak_channels")
    )


def cell_channel_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic in erlangs and peak simultaneous calls of every cell site and hour.

    A call holds a channel at each side's cell. Calls without a parsable time
    or a plausible duration hold none.
    """
    minutes = F.col("call_duration_seconds")  # holds minutes
    calls = _tables(spark, tables_dir).call_data.distinct().where(
        minutes.isNotNull() & ~F.isnan(minutes) & (minutes > 0) & (minutes <= LONGEST_CALL_MINUTES)
    )
    begin = F.unix_millis(parse_event_time("timestamp"))
    calls = calls.select(
        F.explode(F.array("caller_cell_site", "receiver_cell_site")).alias("cell_site"),
        begin.alias("begin"),
        (begin + F.round(minutes * 60_000).cast("bigint")).alias("end"),
    )
    return channel_load(calls.where("cell_site is not null and begin is not null"))


def successive_sightings(sightings: DataFrame) -> DataFrame:
    """Each sighting (number, time, cell_id, ...) paired with the next one of its number: (number, here, next).

    Sightings are ordered by time, then cell. A busy number is cut into hours:
    pairs within an hour come from a window over that hour, and the last
    sighting of an hour is paired with the first one of the next hour that has any.
    """
    place = F.struct("time", "cell_id", *[c for c in sightings.columns if c not in ("number", "time", "cell_id")])
    rows = sightings.select("number", F.date_trunc("hour", "time").alias("hour"), place.alias("here"))
    within = rows.withColumn("next", F.lead("here").over(Window.partitionBy("number", "hour").orderBy("here")))
    hours = rows.groupBy("number", "hour").agg(F.min("here").alias("first"), F.max("here").alias("here"))
    across = hours.withColumn("next", F.lead("first").over(Window.partitionBy("number").orderBy("hour")))
    columns = ["number", "here", "next"]
    return within.select(*columns).union(across.select(*columns)).where("next is not null")


def cloned_sim_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers seen at two cell sites too far apart for the time between the events."""
    g = _gold(spark, tables_dir)
    sites = g.dim_cell_site().where("abs(latitude) <= 90 and abs(longitude) <= 180").select("cell_id", "latitude", "longitude")
    sides = []
    for table, pairs in (
        (g.tables.sms, [("sender", "sender_cell_site"), ("receiver", "receiver_cell_site")]),
        (g.tables.call_data, [("caller", "caller_cell_site"), ("receiver", "receiver_cell_site")]),
    ):
        places = F.array(*[F.struct(F.col(n).alias("number"), F.col(c).alias("cell_id")) for n, c in pairs])
        sides.append(table.select(F.explode(places).alias("s"), parse_event_time("timestamp").alias("time")))
    seen = sides[0].union(sides[1]).select("s.number", "time", "s.cell_id").dropna().distinct()
    pairs = successive_sightings(seen.join(sites, "cell_id").select("number", "time", "cell_id", "latitude", "longitude"))
    distance = haversine_km("here.latitude", "here.longitude", "next.latitude", "next.longitude")
    hours = (F.unix_micros("next.time") - F.unix_micros("here.time")) / 3.6e9
    return (
        pairs.select(
            "number",
            F.col("here.time").alias("from_time"),
            F.col("here.cell_id").alias("from_cell"),
            F.col("next.time").alias("to_time"),
            F.col("next.cell_id").alias("to_cell"),
            distance.alias("distance_km"),
            hours.alias("hours"),
        )
        .where((F.col("distance_km") >= CLONE_KM) & (F.col("distance_km") > TRAVEL_KM_PER_HOUR * F.col("hours")))
        .drop("hours")
    )

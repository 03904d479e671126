"""The event fact: one row per event id with seven dimension keys.

Steps:

1. rows without an event id are set aside (they could never be matched or
   deduplicated, and would block anti-joins on later loads);
2. one row per event id is kept: the smallest ``sid``, then the smallest
   values of the other columns in order, NULLs first. Rows that share the
   id but differ from the kept row are set aside as collisions;
3. the sender and receiver of each role are resolved against the
   dimensions as left lookups, so unmatched events stay with NULL keys;
   each dimension is first reduced to one row per natural key so that a
   repeated key can never multiply fact rows.

Joins: cell sites and handset models are small registers, joined directly for
each role, so that Spark can broadcast them. The subscriber base can be large.
A load, which needs whole events, moves them once: ``by_day`` deals them out by
day, and large days over several slots by event id. There they are ranked, meet
the keys of their subscribers and are written, each slot to its day's folder.
Both roles are resolved as one narrow join (``subscriber_keys``), in which only
(slot, row number, phone number) rows are shuffled. A report needs few columns of an
event, so ``build_fact`` joins the subscribers directly for each role: only the
columns that the report reads are shuffled, and ids are not sent along. Every
lookup has one row per key, so Spark drops those that a report does not use.
Adaptive skew handling splits the hot keys of bulk senders.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.functions import date_key

_ORDER = [c for c in schemas.EVENT_COLUMNS if c not in ("event_id", "sid")]
# the ordering that picks the kept row of an event id: smallest wins, NULLs first
RANK_COLUMNS = ["sid", *_ORDER]
# the stored fact keeps in this column what else ranks its rows, so later loads can compare with them
SOURCE = "source_row"
# where a load handles an event, and the event's number there
SLOT, ROW = "_slot", "_row"
# events of one day that are handled, and written to one file, together
SLOT_ROWS = 100_000


def rank_key() -> Column:
    """The kept-row ordering of an event as one comparable struct (struct order is NULLs first)."""
    return F.struct(*[F.col(c) for c in RANK_COLUMNS])


def source_row() -> Column:
    """The ranking columns of an event that the fact does not have."""
    return F.struct(*[c for c in RANK_COLUMNS if c not in schemas.FACT_COLUMNS]).alias(SOURCE)


def stored_rank_key() -> Column:
    """``rank_key`` of a row of the stored fact."""
    return F.struct(*[F.col(c if c in schemas.FACT_COLUMNS else f"{SOURCE}.{c}").alias(c) for c in RANK_COLUMNS])


def events_from_source(df: DataFrame) -> DataFrame:
    """Conformed event rows rebuilt from ``event_id`` and their ranking key, given as ``SOURCE``."""
    return df.select("event_id", *[F.col(f"{SOURCE}.{c}").alias(c) for c in RANK_COLUMNS]).select(
        *schemas.EVENT_COLUMNS
    )


def by_day(events: DataFrame, sizes: dict[int | None, int]) -> DataFrame:
    """Events with an id, dealt out by their ``SLOT``: a day, or a part of a large day. All rows of an id share a slot.

    ``sizes`` are the numbers of events by ``date_key`` (see ``event_days``).
    """
    parts: dict[int, list[int | None]] = {}
    for day, n in sizes.items():
        parts.setdefault(1 + n // SLOT_ROWS, []).append(day)
    part = F.lit(0)
    for n, days in parts.items():
        if n > 1:
            part = F.when(on_days(days), F.pmod(F.xxhash64("event_id"), F.lit(n))).otherwise(part)
    slot = F.coalesce("date_key", F.lit(0)).cast("long") * (max(parts, default=1) + 1) + part
    dealt = events.where(F.col("event_id").isNotNull()).withColumn("date_key", date_key("event_timestamp"))
    return dealt.withColumn(SLOT, slot).drop("date_key").repartition(SLOT)


def rank_event_rows(events: DataFrame) -> DataFrame:
    """Conformed rows with a non-NULL id, ranked within their id.

    Adds ``_rank`` (1 for the kept row) and ``_rows``, the number of rows with
    the id. One shuffle by event id, or none for events that ``by_day`` has
    dealt out, which also get their ``ROW``.
    """
    order = [F.col(c).asc_nulls_first() for c in RANK_COLUMNS]
    by_id = _rows_of_an_id(events).orderBy(*order)
    if SLOT in events.columns:
        events = events.withColumn(ROW, F.row_number().over(Window.partitionBy(SLOT).orderBy("event_id", *order)))
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        events.where(F.col("event_id").isNotNull())
        .withColumn("_rank", F.row_number().over(by_id))
        .withColumn("_rows", F.count("*").over(whole))
    )


def _rows_of_an_id(events: DataFrame) -> WindowSpec:
    return Window.partitionBy(*[c for c in (SLOT, "event_id") if c in events.columns])


def kept_events(ranked: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return ranked.where(F.col("_rank") == 1).select(*schemas.EVENT_COLUMNS, *carry)


def collisions(ranked: DataFrame) -> DataFrame:
    """Rows that share an id with the kept row but differ from it.

    Whole rows are compared only for ids that have several.
    """
    row = F.struct(*[F.col(c) for c in schemas.EVENT_COLUMNS])
    kept = F.first(row).over(_rows_of_an_id(ranked).orderBy("_rank"))
    repeated = ranked.where(F.col("_rows") > 1).withColumn("_same", row.eqNullSafe(kept))
    return repeated.where((F.col("_rank") > 1) & ~F.col("_same")).select(
        *schemas.EVENT_COLUMNS, F.lit("event_id_collision").alias("reason")
    )


def missing_ids(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_id").isNull()).select(
        *schemas.EVENT_COLUMNS, F.lit("null_event_id").alias("reason")
    )


def one_row_per_event(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The kept row of each event id (see module docstring), with ``carry`` columns."""
    return kept_events(rank_event_rows(events), carry)


# the subscriber of each role, and the event column that holds their number
SUBSCRIBER_ROLES = {"sender_id": "sender", "receiver_id": "receiver"}


def _subscribers(dim_user: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """One ``user`` (key and attributes) for each phone number."""
    users = dim_user.where(F.col("phone_number").isNotNull())
    return users.groupBy("phone_number").agg(F.min(F.struct("user_id", *attributes)).alias("user"))


def subscriber_keys(events: DataFrame, dim_user: DataFrame) -> DataFrame:
    """``SLOT`` and ``ROW`` of events with the subscriber keys of both roles (NULL when unmatched).

    Each event's numbers are unpivoted into (slot, row, role, number) rows,
    joined once with one row per number, and pivoted back in their slot. A hot
    sender (bulk gateway) is a skewed join key that adaptive execution splits.
    """
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("phone_number")) for role, c in SUBSCRIBER_ROLES.items()])
    numbers = events.select(SLOT, ROW, F.explode(roles).alias("r")).select(SLOT, ROW, "r.*").where(F.col("phone_number").isNotNull())
    users = _subscribers(dim_user).select("phone_number", "user.user_id")
    found = numbers.join(users, "phone_number").select(SLOT, ROW, "role", "user_id").repartition(SLOT)
    return found.groupBy(SLOT, ROW).agg(
        *[F.max(F.when(F.col("role") == role, F.col("user_id"))).alias(role) for role in SUBSCRIBER_ROLES]
    )


def _lookup(events: DataFrame, dim: DataFrame, natural: str, key: str, roles: dict[str, str]) -> DataFrame:
    """Left-join the ``key`` of ``dim`` for each role ``{event column: name of its key}``."""
    keys = dim.where(F.col(natural).isNotNull()).groupBy(natural).agg(F.min(key).alias(key))
    for column, name in roles.items():
        events = events.join(keys.select(F.col(natural).alias(column), F.col(key).alias(name)), column, "left")
    return events


def resolve_keys(
    events: DataFrame,
    dim_user: DataFrame,
    dim_cell_site: DataFrame,
    dim_device_tac: DataFrame,
    carry: tuple[str | Column, ...] = (),
) -> DataFrame:
    """Attach the seven dimension keys to one-row-per-id events and project the fact (plus the ``carry`` columns).

    The events come with their ``SLOT`` and ``ROW``, which take less room than their ids.
    """
    joined = events.join(subscriber_keys(events, dim_user), [SLOT, ROW], "left")
    return _with_registers(joined, dim_cell_site, dim_device_tac).select(*schemas.FACT_COLUMNS, *carry)


def _with_registers(events: DataFrame, dim_cell_site: DataFrame, dim_device_tac: DataFrame) -> DataFrame:
    """Events with the keys of cell sites, handset models and dates."""
    joined = _lookup(events, dim_cell_site, "cell_id", "site_id",
                     {"sender_cell_site": "sender_site_id", "receiver_cell_site": "receiver_site_id"})
    joined = _lookup(joined, dim_device_tac, "tac_code", "tac_id",
                     {"sender_tac": "sender_device_id", "receiver_tac": "receiver_device_id"})
    return joined.withColumn("date_key", date_key("event_timestamp"))


def build_fact(
    events: DataFrame,
    dim_user: DataFrame,
    dim_cell_site: DataFrame,
    dim_device_tac: DataFrame,
    sender_attributes: tuple[str, ...] = (),
) -> DataFrame:
    """The full fact from conformed events and the three keyed dimensions, for readers of some of its columns.

    ``sender_attributes`` of the sending subscriber's row come along as columns.
    """
    joined = one_row_per_event(events)
    for role, column in SUBSCRIBER_ROLES.items():
        extra = sender_attributes if role == "sender_id" else ()
        found = _subscribers(dim_user, extra).select(
            F.col("phone_number").alias(column), F.col("user.user_id").alias(role), *[F.col(f"user.{a}").alias(a) for a in extra]
        )
        joined = joined.join(found, column, "left")
    return _with_registers(joined, dim_cell_site, dim_device_tac).select(*schemas.FACT_COLUMNS, *sender_attributes)


def event_days(events: DataFrame) -> dict[int | None, int]:
    """The ``date_key`` values of the events, a handful per batch, with the number of events of each.

    An event's id embeds its time, so its ``date_key`` never changes: a load
    only ever needs the fact partitions of its own days.
    """
    return {r[0]: r[1] for r in events.groupBy(date_key("event_timestamp")).count().collect()}


def on_days(days: Collection[int | None]) -> Column:
    """A filter on ``date_key``; None stands for events without a time."""
    on = F.col("date_key").isin([d for d in days if d is not None])
    return on | F.col("date_key").isNull() if None in days else on

"""Gold layer jobs: histories, dimensions, the event fact and the scheduled refresh."""

from __future__ import annotations

import logging
from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellflow import fs, schemas
from cellflow.functions import date_key
from cellflow.operators import dimensions as dims
from cellflow.operators import fact as fact_ops
from cellflow.operators import history as hist
from cellflow.operators.events import conform_events as conform
from cellflow.operators.events import union_event_times as event_times
from cellflow.session import joins_in_place, plain_cache, run_dir, small_tasks, step, task_count, use_utc
from cellflow.sources.tables import Tables
from cellflow.storage import LoadedTable, VersionedTable

log = logging.getLogger(__name__)

# the moment of the point-in-time subscriber view
USERS_AS_OF = "2024-03-15 12:00:00"


@dataclass
class Gold:
    """The gold tables derived lazily from one folder of source tables."""

    tables: Tables

    def users_history(self) -> DataFrame:
        return hist.advance_history(hist.USERS, None, self.tables.users_extracts)

    def cell_site_history(self) -> DataFrame:
        return hist.advance_history(hist.CELL_SITES, None, self.tables.cell_site_extracts)

    def dim_user(self) -> DataFrame:
        return dims.dim_user(self.users_history())

    def dim_cell_site(self) -> DataFrame:
        return dims.dim_cell_site(self.cell_site_history())

    def dim_device_tac(self) -> DataFrame:
        return dims.dim_device_tac(self.tables.device_tac_lookup)

    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.tables.sms, self.tables.call_data)

    def events(self) -> DataFrame:
        return conform(self.tables.sms, self.tables.call_data)

    def fact(self) -> DataFrame:
        return self.fact_with_sender(())

    def fact_with_sender(self, attributes: tuple[str, ...]) -> DataFrame:
        """The fact with columns of the sender's subscriber row, found in the same lookup as its key."""
        events, spark = self.events(), self.tables.spark
        tasks = task_count(spark, events.count())
        if tasks > task_count(spark, 0):  # too many rows for the session's own number of tasks to rank in memory
            events = events.repartition(tasks, "event_id")
        return fact_ops.build_fact(
            events, self.dim_user(), self.dim_cell_site(), self.dim_device_tac(), sender_attributes=attributes
        )


def _gold(spark: SparkSession, tables_dir: str) -> Gold:
    use_utc(spark)
    return Gold(Tables(spark, tables_dir))


def _new_store(spark: SparkSession, tables_dir: str) -> tuple[Gold, GoldStore]:
    """The source tables, and a new, empty gold layer to write to."""
    return _gold(spark, tables_dir), GoldStore(spark, run_dir(spark, "gold"))


def conform_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS and call rows in one event shape with event id, TACs and parsed times."""
    return _gold(spark, tables_dir).events()


def union_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event seconds over SMS and calls: the spine of the time dimension."""
    g = _gold(spark, tables_dir)
    return event_times(g.tables.sms, g.tables.call_data)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension: one row per distinct event second with calendar attributes, written and read back."""
    g, store = _new_store(spark, tables_dir)
    store.append_dates(g.tables.sms, g.tables.call_data)
    return store.dim_date()


def dim_date_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension keyed by the MD5 of the event second."""
    g = _gold(spark, tables_dir)
    return dims.dim_date_hashed(g.tables.sms, g.tables.call_data)


def dim_device_tac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handset-model dimension: the TAC lookup with a hashed key, written and read back."""
    g, store = _new_store(spark, tables_dir)
    store.append_devices(g.tables.device_tac_lookup)
    return store.dim_device_tac()


def _stored_history(spark: SparkSession, spec: hist.HistorySpec, extracts: DataFrame) -> DataFrame:
    store = hist.VersionedHistory(spark, run_dir(spark, f"{spec.name}_history"), spec)
    store.apply(extracts)
    return store.read().select(*spec.columns)


def users_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 subscriber history over all extracts, written as a new version and read back."""
    g = _gold(spark, tables_dir)
    return _stored_history(spark, hist.USERS, g.tables.users_extracts)


def cell_site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 cell-site history over all extracts, written as a new version and read back."""
    g = _gold(spark, tables_dir)
    return _stored_history(spark, hist.CELL_SITES, g.tables.cell_site_extracts)


def dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber dimension from the open history versions, written and read back."""
    g, store = _new_store(spark, tables_dir)
    store.dim_user.write(g.dim_user())
    return store.dim_user.read()


def dim_cell_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-site dimension from the open history versions, written and read back."""
    g, store = _new_store(spark, tables_dir)
    store.dim_cell_site.write(g.dim_cell_site())
    return store.dim_cell_site.read()


def users_as_of(spark: SparkSession, tables_dir: str, t: str = USERS_AS_OF) -> DataFrame:
    """The subscriber versions valid at instant ``t`` (UTC)."""
    g = _gold(spark, tables_dir)
    return hist.as_of(hist.USERS, g.users_history(), t).select(
        "user_id", "phone_number", "first_name", "last_name", "city", "email", "sex", "valid_from"
    )


def subscriber_city_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded change of a subscriber's home city."""
    g = _gold(spark, tables_dir)
    moves = hist.tracked_changes(hist.USERS, g.users_history(), "city")
    return moves.select(
        "user_id",
        "phone_number",
        F.col("_old").alias("old_city"),
        F.col("city").alias("new_city"),
        F.col("valid_from").alias("changed_at"),
    )


def history_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each extract did to both histories: new, changed, unchanged and absent keys."""
    g = _gold(spark, tables_dir)
    return hist.change_summary(hist.USERS, None, g.tables.users_extracts).unionByName(
        hist.change_summary(hist.CELL_SITES, None, g.tables.cell_site_extracts)
    )


def history_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 laws of both histories: one open version per key, versions chain without gaps."""
    g = _gold(spark, tables_dir)
    return hist.integrity(hist.USERS, g.users_history(), "users_history").unionByName(
        hist.integrity(hist.CELL_SITES, g.cell_site_history(), "cell_site_history")
    )


def fact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event fact: one row per event id with seven dimension keys.

    The fact is written by day and read back; events that it cannot take are
    written to the quarantine beside it.
    """
    g, store = _new_store(spark, tables_dir)
    store.dim_user.write(g.dim_user())
    store.dim_cell_site.write(g.dim_cell_site())
    store.append_devices(g.tables.device_tac_lookup)
    store.load_fact(g.events())
    return store.fact()


# --- the scheduled refresh -------------------------------------------------------


class GoldStore:
    """The gold layer on storage, under one base folder.

    Every change to a table makes a new version of it, and readers see only
    complete ones. Histories and the dimensions built from them are written
    anew; the time and handset dimensions, the fact and its quarantine grow by
    loads, the last two by day (``date_key``). Rows the fact cannot take (no
    event id, or an id shared with a different kept row) go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.users = hist.VersionedHistory(spark, f"{self.base}/users_history", hist.USERS)
        self.sites = hist.VersionedHistory(spark, f"{self.base}/cell_site_history", hist.CELL_SITES)
        self.dim_user = VersionedTable(spark, f"{self.base}/dim_user")
        self.dim_cell_site = VersionedTable(spark, f"{self.base}/dim_cell_site")
        self.devices = LoadedTable(spark, f"{self.base}/dim_device_tac")
        self.dates = LoadedTable(spark, f"{self.base}/dim_date")
        self.fact_rows = LoadedTable(spark, f"{self.base}/fact_events", ("date_key",), replace_by="date_key")
        self.rejected = LoadedTable(spark, f"{self.base}/quarantine", ("date_key",))

    def fact(self) -> DataFrame | None:
        df = self.fact_rows.read()  # also holds each row's ranking key
        return None if df is None else df.select(*schemas.FACT_COLUMNS)

    def dim_date(self) -> DataFrame | None:
        return self.dates.read()

    def dim_device_tac(self) -> DataFrame | None:
        return self.devices.read()

    def quarantine(self) -> DataFrame | None:
        df = self.rejected.read()
        return None if df is None else df.drop("date_key")

    # steps, in the order a refresh runs them

    def update_histories(self, users_extracts: DataFrame, site_extracts: DataFrame) -> None:
        with step(self.spark, "gold: histories"):
            self.users.apply(users_extracts)
            self.sites.apply(site_extracts)

    def rebuild_dimensions(self, device_tac_lookup: DataFrame, sms: DataFrame, calls: DataFrame) -> None:
        self.rebuild_keyed_dimensions(device_tac_lookup)
        self.append_dates(sms, calls)

    def rebuild_keyed_dimensions(self, device_tac_lookup: DataFrame) -> None:
        """Replace the user and site dimensions; append TACs not yet present."""
        with step(self.spark, "gold: keyed dimensions"):
            self._rebuild_keyed_dimensions(device_tac_lookup)

    def _rebuild_keyed_dimensions(self, device_tac_lookup: DataFrame) -> None:
        marker = self._dimensions_marker()
        self.dim_user.write(dims.dim_user(self.users.read()))
        self.dim_cell_site.write(dims.dim_cell_site(self.sites.read()))
        self.append_devices(device_tac_lookup)
        fs.write_text(self.spark, marker, "")

    def _dimensions_marker(self) -> str:
        """Written once all keyed dimensions are complete for the present history versions."""
        versions = f"users-{self.users.table.latest()}-sites-{self.sites.table.latest()}"
        return f"{self.base}/_dimensions/{versions}"

    def dimensions_are_current(self) -> bool:
        return fs.exists(self.spark, self._dimensions_marker())

    def append_devices(self, device_tac_lookup: DataFrame) -> None:
        """Append the handset models not yet in their dimension."""
        self.devices.add_missing(dims.new_tacs(dims.dim_device_tac(device_tac_lookup), self.dim_device_tac()))

    def append_dates(self, sms: DataFrame, calls: DataFrame) -> None:
        """Append the event seconds not yet in the time dimension."""
        with step(self.spark, "gold: time dimension"):
            self.dates.add_missing(dims.new_dates(dims.dim_date(sms, calls), self.dim_date()))

    def _dims(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.dim_user.read(), self.dim_cell_site.read(), self.dim_device_tac()

    def _quarantine(self, rejected: DataFrame, days: Collection[int | None]) -> None:
        """Add rejected event rows of these days, unless quarantined before (NULL-safe on every column)."""
        rejected = rejected.withColumn("date_key", date_key("event_timestamp"))
        held = self.rejected.read()
        if held is not None:
            cols = [*schemas.EVENT_COLUMNS, "reason"]
            known = held.where(fact_ops.on_days(days)).select(*[F.col(c).alias(f"_q_{c}") for c in cols]).distinct()
            cond = [rejected[c].eqNullSafe(known[f"_q_{c}"]) for c in cols]
            rejected = rejected.join(known, cond, "left_anti")
        self.rejected.add_missing(rejected)

    def load_fact(self, events: DataFrame) -> int:
        """Load a batch of conformed events into the fact; returns the number of new ids.

        Ids new to the fact are added. An id already in the fact keeps
        whichever row ranks first (smallest sid, then the other columns): if
        the batch's row ranks first, the days holding the id are rewritten
        with it and the displaced row is quarantined; if it ranks later, the
        batch's row is quarantined. So the fact does not depend on how events
        are split into batches, and replaying a batch changes nothing.
        Rows without an id are quarantined. New rows and rewritten days make
        one load: an interrupted one leaves the fact as it was.
        """
        days = fact_ops.event_days(events)
        with small_tasks(self.spark, sum(days.values())):
            return self._load_fact(events, days)

    def _load_fact(self, events: DataFrame, days: dict[int | None, int]) -> int:
        reason = F.lit("event_id_collision").alias("reason")
        source, old = fact_ops.rank_key(), F.col("_old")
        stored = self.fact_rows.read()
        # a first load may be a whole history, of which much would not fit in memory uncompressed
        with plain_cache(self.spark) if stored is not None else nullcontext():
            ranked = fact_ops.rank_event_rows(fact_ops.by_day(events, days)).persist()
        batch = None
        try:
            kept = fact_ops.kept_events(ranked, carry=(fact_ops.SLOT, fact_ops.ROW))
            rejected = [fact_ops.missing_ids(events), fact_ops.collisions(ranked)]
            rewritten = []
            # events of days that the fact has no rows of are all new: they stay where they were dealt out
            all_new = stored is None or stored.where(fact_ops.on_days(days)).isEmpty()
            if all_new:
                new = kept.withColumn("_new", F.lit(True))
            else:
                held = stored.where(fact_ops.on_days(days)).select("event_id", fact_ops.stored_rank_key().alias("_old"))
                batch = kept.join(held, "event_id", "left").persist()
                better = batch.where(source < old)
                displaced = fact_ops.events_from_source(better.select("event_id", old.alias(fact_ops.SOURCE)))
                rejected += [batch.where(source > old).select(*schemas.EVENT_COLUMNS, reason), displaced.select("*", reason)]
                rewritten = fact_ops.event_days(better)
                new = batch.where(old.isNull() | (source < old)).withColumn("_new", old.isNull()).drop("_old")
            with step(self.spark, "fact: quarantine"):
                self._quarantine(hist.union_all(rejected), days)
            with step(self.spark, "fact: check new rows"):
                if new.isEmpty() and stored is not None:
                    log.info("fact_events: no new rows")
                    return 0
            with step(self.spark, "fact: resolve keys and write"), joins_in_place(self.spark):
                added = Observation("fact_rows")
                rows = fact_ops.resolve_keys(new, *self._dims(), carry=(fact_ops.source_row(), "_new"))
                rows = rows.observe(added, F.count_if("_new").alias("n")).drop("_new")
                if rewritten:
                    rest = stored.where(fact_ops.on_days(rewritten)).join(better.select("event_id"), "event_id", "left_anti")
                    rows = rows.unionByName(rest)
                self.fact_rows.write(rows, replaces=rewritten, grouped=all_new)
            n = int(added.get["n"])
            log.info("fact_events: added %d ids, rewrote %d days", n, len(rewritten))
            return n
        finally:
            ranked.unpersist()
            if batch is not None:
                batch.unpersist()

    def sizes(self) -> DataFrame:
        names = [
            ("users_history", self.users.read()),
            ("cell_site_history", self.sites.read()),
            ("dim_user", self.dim_user.read()),
            ("dim_cell_site", self.dim_cell_site.read()),
            ("dim_device_tac", self.dim_device_tac()),
            ("dim_date", self.dim_date()),
            ("fact_events", self.fact()),
        ]
        frames = [
            df.select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for n, df in names
        ]
        return hist.union_all(frames)


class StoredGold:
    """The gold tables of a ``GoldStore``, with the same accessors as ``Gold``,
    so that every report can run over the stored layer instead of recomputing it."""

    def __init__(self, store: GoldStore):
        self.store = store

    def fact(self) -> DataFrame:
        return self.store.fact()

    def fact_with_sender(self, attributes: tuple[str, ...]) -> DataFrame:
        users = self.dim_user().select(F.col("user_id").alias("sender_id"), *attributes)
        return self.fact().join(users, "sender_id", "left")

    def dim_user(self) -> DataFrame:
        return self.store.dim_user.read()

    def dim_cell_site(self) -> DataFrame:
        return self.store.dim_cell_site.read()

    def dim_device_tac(self) -> DataFrame:
        return self.store.dim_device_tac()

    def dim_date(self) -> DataFrame:
        return self.store.dim_date()

    def users_history(self) -> DataFrame:
        return self.store.users.read()

    def cell_site_history(self) -> DataFrame:
        return self.store.sites.read()


def refresh(store: GoldStore, tables: Tables) -> DataFrame:
    """One gold run: histories, then dimensions, then the fact. Returns table sizes."""
    store.update_histories(tables.users_extracts, tables.cell_site_extracts)
    store.rebuild_dimensions(tables.device_tac_lookup, tables.sms, tables.call_data)
    store.load_fact(conform(tables.sms, tables.call_data))
    return store.sizes()


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A scheduled gold refresh into a new gold folder, reporting each table's size."""
    g, store = _new_store(spark, tables_dir)
    return refresh(store, g.tables)


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def cell_site_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded move of a cell site's coordinates, with the distance moved.

    From the site history: one row per consecutive pair of versions of a
    site whose latitude or longitude differs (NULL against a value counts);
    distance_km is NULL when either position is incomplete.
    """
    g = _gold(spark, tables_dir)
    history = g.cell_site_history()
    from pyspark.sql import Window

    by_key = Window.partitionBy("site_id").orderBy("valid_from")
    paired = (
        history.withColumn("old_latitude", F.lag("latitude").over(by_key))
        .withColumn("old_longitude", F.lag("longitude").over(by_key))
        .withColumn("_n", F.row_number().over(by_key))
    )
    moved = paired.where(
        (F.col("_n") > 1)
        & (
            ~F.col("latitude").eqNullSafe(F.col("old_latitude"))
            | ~F.col("longitude").eqNullSafe(F.col("old_longitude"))
        )
    )
    return moved.select(
        "site_id",
        "cell_id",
        "old_latitude",
        "old_longitude",
        F.col("latitude").alias("new_latitude"),
        F.col("longitude").alias("new_longitude"),
        haversine_km("old_latitude", "old_longitude", "latitude", "longitude").alias("distance_km"),
        F.col("valid_from").alias("moved_at"),
    )

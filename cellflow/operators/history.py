"""Type-2 change histories of subscribers and cell sites.

A history holds one row per version of a key: the stored columns from the
extract that inserted it, ``snapshot_timestamp = valid_from`` (the extract
time), ``valid_to`` (NULL while open) and ``scd_id``.

Extracts are full dumps. Within one extract identical rows count once and
a key with several different rows is treated as absent. For a key present
in an extract: with no open version a version is inserted; if a tracked
column differs from the open version (NULL against a value differs) the
open version is closed at the extract time and a new one inserted;
otherwise nothing happens. Keys absent from an extract stay open.

``advance_history`` applies any number of new extracts in one pass: the
open versions and the new extract rows are shuffled once by key and
compared with ``lag`` in extract order, so the work does not grow with the
number of extracts and no key's group holds more rows than there are
extracts (plus one open version).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions import surrogate_key

SCD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class HistorySpec:
    """What a history is keyed on, what it stores and which columns it tracks."""

    name: str
    natural_key: str
    key: str
    stored: tuple[str, ...]  # stored columns after the key, in output order
    tracked: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.stored, "snapshot_timestamp", "scd_id", "valid_from", "valid_to"]


USERS = HistorySpec(
    name="users",
    natural_key="phone_number",
    key="user_id",
    stored=("first_name", "last_name", "phone_number", "city", "email", "sex"),
    tracked=("city", "email"),
)
CELL_SITES = HistorySpec(
    name="cell_site",
    natural_key="cell_id",
    key="site_id",
    stored=("cell_id", "city", "latitude", "longitude", "site_name"),
    tracked=("city", "site_name", "latitude", "longitude"),
)


def scd_id(key: Column | str, valid_from: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    valid_from = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat(key, F.date_format(valid_from, SCD_TIME_FORMAT)))


def extract_rows(spec: HistorySpec, extracts: DataFrame) -> DataFrame:
    """One row per (key, extract) for keys present without conflict in that extract.

    Rows with a NULL natural key are ignored. Identical rows collapse; if the
    remaining rows of a key in one extract still differ, the key is absent
    from it. ``min``/``max`` of the whole row detect that in one aggregation
    with bounded memory, whatever the size of a group.
    """
    value_cols = [c for c in extracts.columns if c != "extracted_at"]
    row = F.struct(*[F.col(c) for c in value_cols])
    grouped = (
        extracts.where(F.col(spec.natural_key).isNotNull())
        .groupBy(spec.natural_key, "extracted_at")
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("_lo").eqNullSafe(F.col("_hi")))
    )
    stored = [F.col(f"_lo.{c}").alias(c) for c in spec.stored if c != spec.natural_key]
    return grouped.select(
        surrogate_key(spec.natural_key).alias(spec.key),
        F.col(spec.natural_key),
        *stored,
        F.col("extracted_at").alias("as_of"),
    ).select(spec.key, *spec.stored, "as_of")


def _empty_history(spec: HistorySpec, like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([], history_schema(spec, like))


def history_schema(spec: HistorySpec, extracts: DataFrame):
    from pyspark.sql import types as T

    types = {f.name: f.dataType for f in extracts.schema.fields}
    fields = [T.StructField(spec.key, T.StringType())]
    fields += [T.StructField(c, types[c]) for c in spec.stored]
    fields += [
        T.StructField("snapshot_timestamp", T.TimestampType()),
        T.StructField("scd_id", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
    return T.StructType(fields)


def classify_extract_rows(spec: HistorySpec, history: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """Open versions and new extract rows per key, in time order, with the change flags.

    Output columns: the key, stored columns, ``as_of``, ``_base`` (true for an
    existing open version), ``_prev`` (the tracked values of the previous
    row of the key, NULL for its first row) and ``_start`` (true when the row
    opens a new version).
    """
    rows = extract_rows(spec, extracts).withColumn("_base", F.lit(False))
    if history is not None:
        open_rows = history.where(F.col("valid_to").isNull()).select(
            spec.key, *spec.stored, F.col("valid_from").alias("as_of"), F.lit(True).alias("_base")
        )
        rows = open_rows.unionByName(rows)
    tracked = F.struct(*[F.col(c) for c in spec.tracked])
    by_key = Window.partitionBy(spec.key).orderBy("as_of")
    rows = rows.withColumn("_tracked", tracked).withColumn("_prev", F.lag("_tracked").over(by_key))
    start = ~F.col("_base") & (F.col("_prev").isNull() | ~F.col("_tracked").eqNullSafe(F.col("_prev")))
    return rows.withColumn("_start", start)


def advance_history(spec: HistorySpec, history: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """The history after applying every extract in ``extracts`` in time order.

    All extract times must be later than the last one already applied to
    ``history`` (the caller checks this; see ``VersionedHistory``).
    """
    flagged = classify_extract_rows(spec, history, extracts)
    by_key = Window.partitionBy(spec.key).orderBy("as_of")
    versions = (
        flagged.where(F.col("_base") | F.col("_start"))
        .withColumn("valid_to", F.lead("as_of").over(by_key))
    )
    new_or_open = versions.select(
        spec.key,
        *spec.stored,
        F.col("as_of").alias("snapshot_timestamp"),
        scd_id(spec.key, "as_of").alias("scd_id"),
        F.col("as_of").alias("valid_from"),
        "valid_to",
    )
    if history is None:
        return new_or_open
    # open versions come back through new_or_open with their scd_id and
    # snapshot time unchanged (both derive from valid_from)
    closed = history.where(F.col("valid_to").isNotNull()).select(*spec.columns)
    return closed.unionByName(new_or_open)


def change_summary(spec: HistorySpec, history: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """Per extract: keys new, changed, unchanged, and open keys absent from it."""
    flagged = classify_extract_rows(spec, history, extracts).where(~F.col("_base"))
    per_extract = flagged.groupBy("as_of").agg(
        F.count_if(F.col("_prev").isNull()).alias("n_new"),
        F.count_if(F.col("_prev").isNotNull() & F.col("_start")).alias("n_changed"),
        F.count_if(F.col("_prev").isNotNull() & ~F.col("_start")).alias("n_unchanged"),
    )
    # every extract time, including ones where no key was present
    times = extracts.select(F.col("extracted_at").alias("as_of")).distinct()
    per_extract = times.join(per_extract, "as_of", "left").fillna(0, ["n_new", "n_changed", "n_unchanged"])
    base_open = 0
    if history is not None:
        base_open = history.where(F.col("valid_to").isNull()).count()
    # a handful of rows (one per extract): a global window is fine here
    earlier = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.lit(base_open) + F.coalesce(F.sum("n_new").over(earlier), F.lit(0))
    return per_extract.select(
        F.lit(spec.name).alias("table_name"),
        "as_of",
        F.col("n_new").cast("long"),
        F.col("n_changed").cast("long"),
        F.col("n_unchanged").cast("long"),
        (open_before - F.col("n_changed") - F.col("n_unchanged")).cast("long").alias("n_absent"),
    )


def current_versions(spec: HistorySpec, history: DataFrame) -> DataFrame:
    return history.where(F.col("valid_to").isNull())


def as_of(spec: HistorySpec, history: DataFrame, t) -> DataFrame:
    """The version of each key valid at instant ``t``."""
    t = F.lit(t).cast("timestamp")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def tracked_changes(spec: HistorySpec, history: DataFrame, column: str) -> DataFrame:
    """Consecutive version pairs of a key whose ``column`` differs (NULL-safe)."""
    by_key = Window.partitionBy(spec.key).orderBy("valid_from")
    return (
        history.withColumn("_old", F.lag(column).over(by_key))
        .withColumn("_n", F.row_number().over(by_key))
        .where((F.col("_n") > 1) & ~F.col(column).eqNullSafe(F.col("_old")))
    )


def integrity(spec: HistorySpec, history: DataFrame, table_name: str) -> DataFrame:
    """Counts of keys, versions and open versions, and keys breaking the type-2 laws.

    A key is bad if it has other than exactly one open version, or if its
    versions in valid_from order do not chain (each closed version's
    valid_to equals the next valid_from, and valid_from < valid_to).
    """
    by_key = Window.partitionBy(spec.key).orderBy("valid_from", "valid_to")
    checked = history.withColumn("_next_from", F.lead("valid_from").over(by_key)).withColumn(
        "_bad_link",
        F.col("valid_to").isNotNull()
        & (
            F.col("_next_from").isNull()
            | ~F.col("valid_to").eqNullSafe(F.col("_next_from"))
            | (F.col("valid_from") >= F.col("valid_to"))
        )
        | (F.col("valid_to").isNull() & F.col("_next_from").isNotNull()),
    )
    per_key = checked.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.count_if(F.col("valid_to").isNull()).alias("_open"),
        F.max(F.col("_bad_link").cast("int")).alias("_bad"),
    )
    return per_key.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("_versions").cast("long").alias("n_versions"),
        F.sum("_open").cast("long").alias("n_open"),
        F.count_if((F.col("_open") != 1) | (F.col("_bad") == 1)).alias("n_bad_keys"),
    ).select(F.lit(table_name).alias("table_name"), "n_keys", "n_versions", "n_open", "n_bad_keys")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class VersionedHistory:
    """A history kept as versioned Parquet, advanced by applying extracts.

    Each application writes the whole new history as a new version together
    with the list of extract times applied so far. Extract times already
    applied are skipped, so reapplying an extract changes nothing; a new
    extract time not later than the last applied one is rejected, since a
    type-2 history cannot be rewritten into the past.
    """

    def __init__(self, spark, base: str, spec: HistorySpec):
        from cellflow.storage import VersionedTable

        self.spec = spec
        self.table = VersionedTable(spark, base, parts=("rows", "applied"))
        self.spark = spark

    def read(self) -> DataFrame | None:
        return self.table.read("rows")

    def applied(self) -> list:
        df = self.table.read("applied")
        if df is None:
            return []
        return sorted(r[0] for r in df.collect())

    def apply(self, extracts: DataFrame) -> bool:
        """Apply every extract in ``extracts`` not applied yet; True if a version was written."""
        done = self.applied()
        times = sorted(r[0] for r in extracts.select("extracted_at").distinct().collect())
        fresh = [t for t in times if t not in set(done)]
        if not fresh:
            return False
        if done and fresh[0] <= done[-1]:
            raise ValueError(
                f"{self.spec.name}: extract time {fresh[0]} is not later than the last applied {done[-1]}"
            )
        todo = extracts.where(F.col("extracted_at").isin(fresh))
        new_history = advance_history(self.spec, self.read(), todo)
        applied = self.spark.createDataFrame([(t,) for t in done + fresh], "as_of timestamp")
        self.table.write(rows=new_history, applied=applied)
        return True

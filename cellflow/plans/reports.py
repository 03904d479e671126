"""Reports and audits over the gold tables.

Every report aggregates the fact with a hash aggregate (partial
aggregation before the shuffle, so hot groups such as a bulk gateway or a
busy cell collapse map-side). Lookups of a dimension attribute join the
dimension reduced to its key and the needed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.functions import date_key, parse_event_time
from cellflow.operators import fact as fact_ops
from cellflow.operators.history import union_all
from cellflow.plans.gold import _gold


def money(c: str | Column) -> Column:
    """Sum of an amount, NULLs ignored, 0.0 when every value is NULL.

    Summed as a decimal so that the result does not depend on the order
    in which partial sums are combined, then returned as a double.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c.cast(schemas.MONEY)).cast("double"), F.lit(0.0))


def _attribute(df: DataFrame, key: str, dim: DataFrame, dim_key: str, cols: dict[str, str]) -> DataFrame:
    """Left-join dimension attributes ``{dim_col: alias}`` onto ``df`` by key."""
    lookup = dim.select(F.col(dim_key).alias(key), *[F.col(c).alias(a) for c, a in cols.items()])
    return df.join(lookup, key, "left")


def cell_sites(fact: DataFrame, dim_cell_site: DataFrame) -> DataFrame:
    with_city = _attribute(fact, "sender_site_id", dim_cell_site, "site_id", {"city": "city"})
    return with_city.groupBy("date_key", "city", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), money("amount").alias("revenue")
    )


def report_cell_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and revenue by day, city of the sending cell site, and event type."""
    return cell_sites_report(_gold(spark, tables_dir))


def cell_sites_report(g) -> DataFrame:
    """``report_cell_sites`` over any gold source (lazy ``Gold`` or ``StoredGold``)."""
    return cell_sites(g.fact(), g.dim_cell_site())


def report_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, revenue and call minutes by day, event type and status."""
    return overview_report(_gold(spark, tables_dir))


def overview_report(g) -> DataFrame:
    fact = g.fact()
    return fact.groupBy("date_key", "event_type", "status").agg(
        F.count(F.lit(1)).alias("n_events"),
        money("amount").alias("revenue"),
        F.sum("call_duration_seconds").alias("call_minutes"),
    )


def report_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active senders, events and spend by the sender's home city, sex and plan."""
    return users_report(_gold(spark, tables_dir))


def users_report(g) -> DataFrame:
    rows = g.fact_with_sender(("city", "sex"))
    return rows.groupBy("city", "sex", "plan_sender").agg(
        F.count_distinct("sender_id").alias("n_active_senders"),
        F.count(F.lit(1)).alias("n_events"),
        money("amount").alias("spend"),
    )


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy-hour profile: events, revenue and average events per day by hour and type."""
    return hourly_profile_report(_gold(spark, tables_dir))


def hourly_profile_report(g) -> DataFrame:
    fact = g.fact().where(F.col("event_timestamp").isNotNull())
    out = fact.groupBy(F.hour("event_timestamp").alias("hour_24"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        money("amount").alias("revenue"),
        F.count_distinct(F.to_date("event_timestamp")).alias("n_days"),
    )
    return out.withColumn("avg_events_per_day", F.col("n_events") / F.col("n_days"))


def city_pair_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic matrix between the cities of the sending and receiving cells."""
    return city_pairs_report(_gold(spark, tables_dir))


def city_pairs_report(g) -> DataFrame:
    sites = g.dim_cell_site()
    rows = _attribute(g.fact(), "sender_site_id", sites, "site_id", {"city": "from_city"})
    rows = _attribute(rows, "receiver_site_id", sites, "site_id", {"city": "to_city"})
    out = rows.groupBy("from_city", "to_city", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), money("amount").alias("revenue")
    )
    same = F.coalesce(F.col("from_city") == F.col("to_city"), F.lit(False))
    return out.withColumn("same_city", same)


def manufacturer_names(lookup: DataFrame) -> DataFrame:
    """One manufacturer per TAC: trimmed, upper-cased, the smallest if several differ.

    Blank or NULL names give no row, so such TACs fall to ``UNKNOWN``.
    """
    name = F.upper(F.trim(F.col("manufacturer")))
    return (
        lookup.where(F.col("tac_code").isNotNull())
        .select("tac_code", F.when(name != "", name).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("tac_code")
        .agg(F.min("name").alias("manufacturer"))
    )


def revenue_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct handsets and revenue by the manufacturer of the sending handset.

    The sender IMEI rides along with the conformed rows: the event id hashes
    it, so every row of an id carries the same IMEI and the kept row's IMEI
    is the event's.
    """
    from cellflow.operators.events import conform_calls, conform_sms

    g = _gold(spark, tables_dir)
    events = conform_sms(g.tables.sms, (F.col("imei_sender").alias("sender_imei"),)).unionByName(
        conform_calls(g.tables.call_data, (F.col("device_caller").alias("sender_imei"),))
    )
    kept = fact_ops.one_row_per_event(events, carry=("sender_imei",))
    names = manufacturer_names(g.tables.device_tac_lookup)
    rows = kept.join(names.withColumnRenamed("tac_code", "sender_tac"), "sender_tac", "left")
    return rows.groupBy(F.coalesce("manufacturer", F.lit("UNKNOWN")).alias("manufacturer"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("sender_imei").alias("n_handsets"),
        money("amount").alias("revenue"),
    )


def audit_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every NULL or repeated value of the declared keys of the five gold tables."""
    return unique_keys_audit(_gold(spark, tables_dir))


def unique_keys_audit(g) -> DataFrame:
    checks = [
        ("fact_events", "event_id", g.fact().select(F.col("event_id").alias("k"))),
        ("dim_user", "user_id", g.dim_user().select(F.col("user_id").alias("k"))),
        ("dim_cell_site", "site_id", g.dim_cell_site().select(F.col("site_id").alias("k"))),
        ("dim_device_tac", "tac_id", g.dim_device_tac().select(F.col("tac_id").alias("k"))),
        ("dim_date", "date_key", g.dim_date().select(F.col("date_key").cast("string").alias("k"))),
    ]
    frames = []
    for table, column, keys in checks:
        counted = keys.groupBy("k").agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(
            counted.where(F.col("k").isNull() | (F.col("n_rows") > 1)).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("key_column"),
                F.col("k").alias("key_value"),
                "n_rows",
            )
        )
    return union_all(frames)


FK_ROLES = [
    "sender_id", "receiver_id", "sender_site_id", "receiver_site_id", "sender_device_id",
    "receiver_device_id", "date_key",
]


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose dimension key did not resolve, per relationship."""
    return foreign_keys_audit(_gold(spark, tables_dir))


def foreign_keys_audit(g) -> DataFrame:
    fact = g.fact()
    counts = fact.agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in FK_ROLES]
    )
    stacked = counts.select(
        "n_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("role"), F.col(c).alias("n")) for c in FK_ROLES])).alias("r"),
    )
    return stacked.select(
        F.col("r.role").alias("role"),
        "n_rows",
        F.col("r.n").alias("n_unresolved"),
        F.when(F.col("n_rows") > 0, F.col("r.n") / F.col("n_rows")).otherwise(F.lit(0.0)).alias("share"),
    )


def silver_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows and revenue against fact rows and revenue, per day and type."""
    g = _gold(spark, tables_dir)
    silver = union_all(
        [
            t.distinct().select(
                date_key(parse_event_time("timestamp")).alias("date_key"), "event_type", "amount"
            )
            for t in (g.tables.sms, g.tables.call_data)
        ]
    )
    s = silver.groupBy("date_key", "event_type").agg(
        F.count(F.lit(1)).alias("silver_rows"), money("amount").alias("silver_revenue")
    )
    f = g.fact().groupBy("date_key", "event_type").agg(
        F.count(F.lit(1)).alias("fact_rows"), money("amount").alias("fact_revenue")
    )
    keys = ["date_key", "event_type"]
    cond = [s[k].eqNullSafe(f[k]) for k in keys]
    both = s.join(f, cond, "full")
    out = both.select(
        *[F.coalesce(s[k], f[k]).alias(k) for k in keys],
        F.coalesce(s["silver_rows"], F.lit(0)).alias("silver_rows"),
        F.coalesce(f["fact_rows"], F.lit(0)).alias("fact_rows"),
        F.coalesce(s["silver_revenue"], F.lit(0.0)).alias("silver_revenue"),
        F.coalesce(f["fact_revenue"], F.lit(0.0)).alias("fact_revenue"),
    )
    return out.select(
        "date_key",
        "event_type",
        "silver_rows",
        "fact_rows",
        (F.col("silver_rows") - F.col("fact_rows")).alias("lost_rows"),
        "silver_revenue",
        "fact_revenue",
    )


def event_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids shared by different events (same type, second and handset)."""
    events = _gold(spark, tables_dir).events().where(F.col("event_id").isNotNull()).distinct()
    out = events.groupBy("event_id").agg(
        F.min("event_type").alias("event_type"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sid").alias("n_sids"),
    )
    return out.where(F.col("n_rows") >= 2)

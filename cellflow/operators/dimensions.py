"""The four dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions import calendar_columns, surrogate_key
from cellflow.operators.events import union_event_times


def dim_user(users_history: DataFrame) -> DataFrame:
    """One row per subscriber: its open version, with id, names, phone and city present."""
    return users_history.where(F.col("valid_to").isNull()).dropna(
        subset=["user_id", "first_name", "last_name", "phone_number", "city"]
    ).select("user_id", "first_name", "last_name", "phone_number", "city", "email", "sex")


def dim_cell_site(site_history: DataFrame) -> DataFrame:
    """One row per site: its open version, with both ids present."""
    return site_history.where(F.col("valid_to").isNull()).dropna(subset=["site_id", "cell_id"]).select(
        "site_id", "cell_id", "city", "latitude", "longitude", "site_name"
    )


def dim_device_tac(lookup: DataFrame) -> DataFrame:
    """The TAC lookup with its hashed key; no filtering, trimming or dedupe."""
    return lookup.select(surrogate_key("tac_code").alias("tac_id"), "manufacturer", "tac_code")


def _date_rows(times: DataFrame) -> DataFrame:
    return times.select(F.col("event_timestamp").alias("full_date"), *calendar_columns("event_timestamp"))


def dim_date(sms: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per distinct event second, with calendar and clock attributes.

    Seconds are deduplicated once, before any attribute is derived.
    """
    return _date_rows(union_event_times(sms, calls))


def dim_date_hashed(sms: DataFrame, calls: DataFrame) -> DataFrame:
    """``dim_date`` keyed by the MD5 of the second written as ``yyyy-MM-dd HH:mm:ss``."""
    rows = _date_rows(union_event_times(sms, calls))
    return rows.withColumn("date_key", F.md5(F.date_format("full_date", "yyyy-MM-dd HH:mm:ss")))


def new_dates(dates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows of ``dates`` whose ``full_date`` is not yet in ``existing`` (append-only dimension)."""
    if existing is None:
        return dates
    return dates.join(existing.select("full_date"), "full_date", "left_anti")


def new_tacs(tacs: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows of ``tacs`` whose ``tac_code`` is not yet present (NULL matches NULL)."""
    if existing is None:
        return tacs
    known = existing.select(F.col("tac_code").alias("_known")).distinct()
    return tacs.join(known, tacs["tac_code"].eqNullSafe(known["_known"]), "left_anti")

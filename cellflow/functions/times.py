"""Parsing and calendar expressions for event times.

Event times are wall-clock text ``dd-MM-yyyy HH:mm:ss`` without a zone and
are read as UTC (see ``cellflow.session.use_utc``). Parsing never raises:
text that is not exactly in the expected shape, or not a real calendar
time, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"
_EVENT_TIME_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_FIRST_DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Strict, NULL-on-failure parse of ``dd-MM-yyyy HH:mm:ss`` as a UTC timestamp."""
    c = _c(c)
    return F.when(c.rlike(_EVENT_TIME_SHAPE), F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT)))


def parse_reg_date(c: Column | str) -> Column:
    """Registration date as ``yyyy-MM-dd``, else ``dd-MM-yyyy``, at midnight UTC."""
    c = _c(c)
    iso = F.when(c.rlike(_ISO_DATE_SHAPE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    day_first = F.when(c.rlike(_DAY_FIRST_DATE_SHAPE), F.try_to_timestamp(c, F.lit("dd-MM-yyyy")))
    return F.coalesce(iso, day_first)


def date_key(ts: Column | str) -> Column:
    """The UTC day of a timestamp as an integer such as 20240307."""
    ts = _c(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def quarter_hour(ts: Column | str) -> Column:
    """The timestamp rounded down to :00, :15, :30 or :45."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 900) * 900)


def calendar_columns(ts: Column | str) -> list[Column]:
    """Calendar and clock attributes of a time dimension row, in column order.

    day_of_week counts Sunday as 0; names are full, unpadded English; the
    12-hour label is two digits, a space and AM or PM (00:05 gives 12 AM).
    """
    ts = _c(ts)
    return [
        date_key(ts).alias("date_key"),
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        F.date_format(ts, "EEEE").alias("day_name"),
        F.date_format(ts, "MMMM").alias("month_name"),
        F.quarter(ts).alias("quarter"),
        (F.dayofweek(ts) - 1).alias("day_of_week"),
        F.dayofyear(ts).alias("day_of_year"),
        F.hour(ts).alias("hour_24"),
        F.date_format(ts, "HH:mm").alias("hour_minute"),
        F.date_format(ts, "hh a").alias("hour_am_pm"),
        F.concat(F.lit("Q"), F.quarter(ts).cast("string")).alias("quarter_name"),
    ]


def format_event_time(ts: Column | str) -> Column:
    """A timestamp as the wire form ``dd-MM-yyyy HH:mm:ss`` (UTC)."""
    return F.date_format(_c(ts), EVENT_TIME_FORMAT)


def format_day(ts: Column | str) -> Column:
    """A timestamp's UTC day as ``yyyy-MM-dd``."""
    return F.date_format(_c(ts), "yyyy-MM-dd")


def session_label(ts: Column | str) -> Column:
    """A session label from a timestamp, such as ``20240301_1430``."""
    return F.date_format(_c(ts), "yyyyMMdd_HHmm")


def days_back(day: Column | str, days: int | Column) -> Column:
    """The date ``days`` days before ``day``."""
    return F.date_sub(_c(day), days)

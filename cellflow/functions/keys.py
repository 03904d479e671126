"""Hashed keys: surrogate keys of dimensions and the event id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of a natural key (phone, cell id, TAC); NULL stays NULL."""
    return F.md5(_c(c))


def event_id(event_type: Column | str, timestamp: Column | str, imei: Column | str) -> Column:
    """MD5 of event type, raw timestamp text and sender IMEI, with no separator.

    ``concat`` yields NULL when any part is NULL, so an event missing one of
    the three has no id (and is quarantined by the fact load).
    """
    return F.md5(F.concat(_c(event_type), _c(timestamp), _c(imei)))


def tac(imei: Column | str) -> Column:
    """Type allocation code: the first 8 characters of an IMEI (shorter text kept whole)."""
    return F.substring(_c(imei), 1, 8)

"""Rating rules for SMS and calls.

SMS: only sent and delivered messages are charged; the price is an input.
Calls: ringing, in-progress and completed calls pay a rate per minute of
the stored duration (which holds minutes); other statuses have zero
duration and zero amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# statuses that are charged
SMS_BILLABLE = ("sent", "delivered")
CALL_BILLABLE = ("ringing", "in-progress", "completed")
# EGP per minute of call
CALL_RATE_PER_MINUTE = 0.16
# SMS price range in EGP
SMS_MIN_PRICE = 0.50
SMS_MAX_PRICE = 5.00


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_sms(status: Column | str, price: Column | str) -> Column:
    """Amount of an SMS: the price rounded to cents if billable, else 0."""
    return F.when(_c(status).isin(*SMS_BILLABLE), F.round(_c(price), 2)).otherwise(F.lit(0.0))


def rate_call_minutes(status: Column | str, minutes: Column | str) -> Column:
    """Stored duration of a call: the minutes if billable, else 0."""
    return F.when(_c(status).isin(*CALL_BILLABLE), _c(minutes)).otherwise(F.lit(0.0))


def rate_call_amount(status: Column | str, minutes: Column | str, rate: float = CALL_RATE_PER_MINUTE) -> Column:
    """Amount of a call: minutes x rate, unrounded, if billable, else 0."""
    return F.when(_c(status).isin(*CALL_BILLABLE), _c(minutes) * F.lit(rate)).otherwise(F.lit(0.0))


def round_money(c: Column | str) -> Column:
    """An amount rounded to cents (ties away from zero)."""
    return F.round(_c(c), 2)


def minutes_to_seconds(minutes: Column | str) -> Column:
    """A duration in minutes as seconds."""
    return _c(minutes) * F.lit(60.0)

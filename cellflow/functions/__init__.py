"""Column expressions shared by all jobs. Every function returns a Column."""

from cellflow.functions.keys import event_id, surrogate_key, tac
from cellflow.functions.rating import (
    CALL_BILLABLE,
    CALL_RATE_PER_MINUTE,
    SMS_BILLABLE,
    rate_call_amount,
    rate_call_minutes,
    rate_sms,
)
from cellflow.functions.times import (
    EVENT_TIME_FORMAT,
    calendar_columns,
    date_key,
    parse_event_time,
    parse_reg_date,
    quarter_hour,
)

__all__ = [
    "CALL_BILLABLE", "CALL_RATE_PER_MINUTE", "EVENT_TIME_FORMAT", "SMS_BILLABLE",
    "calendar_columns", "date_key", "event_id", "parse_event_time", "parse_reg_date",
    "quarter_hour", "rate_call_amount", "rate_call_minutes", "rate_sms", "surrogate_key", "tac",
]

"""JSON codecs for topic records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellflow import schemas

DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def decode_event(value: Column | str) -> Column:
    """Parse a record value with the shared event schema.

    A record whose numeric field holds a non-number, or whose ``from``,
    ``to`` or ``billing_info`` is not an object, comes back with its text in
    ``_corrupt_record``.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.from_json(value, schemas.DECODE_EVENT, DECODE_OPTIONS)


def is_json_object(value: Column | str) -> Column:
    """True when the text is exactly one JSON object: not cut off, no array or scalar, nothing after it.

    Spark's JSON functions stop reading at the end of the first value. So the
    text is also read inside a list, which must then have one element, and as
    a field that another field follows, where strict quoting applies.
    """
    value = F.col(value) if isinstance(value, str) else value
    framed = F.from_json(
        F.concat(F.lit('{"record":'), value, F.lit(',"end":1}')),
        "record string, end int",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.json_object_keys(value).isNotNull() & F.coalesce(alone & (framed["end"] == 1), F.lit(False))


def encode(c: Column) -> Column:
    """A struct as JSON text, writing NULL fields as JSON null instead of omitting them."""
    return F.to_json(c, {"ignoreNullFields": "false"})

"""Nested SMS and call events delivered as JSON files (one array per file, or JSON Lines).

Files are read with the fixed nested schema of their event type, chosen by
the file-name prefix (``sms...`` or ``call...``). In array files one bad
value marks every row of its file, so such a file is quarantined once, by
name. JSON Lines files are read line by line and only the bad lines are
quarantined, with their text. The layout must be stated: reading JSON
Lines as a multi-line file would silently return only its first record.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow import schemas
from cellflow.sources.lookups import CORRUPT, read_json_array
from cellflow.storage import written

log = logging.getLogger(__name__)

EVENT_SCHEMAS = {"sms": schemas.SMS_EVENT, "call": schemas.CALL_EVENT}


def event_kind(file_name: str) -> str | None:
    """``sms`` or ``call`` from a file name's prefix; None for other names."""
    base = file_name.rstrip("/").rsplit("/", 1)[-1]
    for kind in EVENT_SCHEMAS:
        if base.startswith(kind):
            return kind
    return None


def read_events(
    spark: SparkSession, paths: list[str], kind: str, json_lines: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``(events, quarantine)`` for files of one event type.

    ``events`` has the nested schema; ``quarantine`` has ``file_name``,
    ``reason`` and, for JSON Lines, the bad line's text in ``raw``.
    """
    schema = EVENT_SCHEMAS[kind]
    if not json_lines:
        rows, bad = read_json_array(spark, paths, schema)
        return rows, bad.withColumn("raw", F.lit(None).cast("string"))
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(paths)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    # the corrupt column may only be queried from a stored result
    raw = written(raw, "parsed-json")
    good = raw.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(
        "file_name", F.lit("unreadable_json").alias("reason"), F.col(CORRUPT).alias("raw")
    )
    return good, bad


def read_by_prefix(
    spark: SparkSession, paths: list[str], json_lines: bool = False
) -> tuple[dict[str, DataFrame], DataFrame, list[str]]:
    """Dispatch files by prefix: ``({kind: events}, quarantine, skipped names)``."""
    by_kind: dict[str, list[str]] = {}
    skipped = []
    for p in paths:
        kind = event_kind(p)
        if kind is None:
            skipped.append(p)
            log.warning("events: skipping %s (unknown prefix)", p)
        else:
            by_kind.setdefault(kind, []).append(p)
    out, bad = {}, []
    for kind, files in by_kind.items():
        rows, q = read_events(spark, files, kind, json_lines)
        out[kind] = rows
        bad.append(q)
    quarantine = bad[0] if bad else spark.createDataFrame([], "file_name string, reason string, raw string")
    for q in bad[1:]:
        quarantine = quarantine.unionByName(q)
    return out, quarantine, skipped

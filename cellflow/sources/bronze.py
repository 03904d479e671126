"""Bronze: immutable JSON Lines files of topic records, by topic and session.

Each landing session writes, per topic, one folder named after the
topic's file prefix and the session (``sms_events_<session>/``,
``call_events_<session>/``) holding JSON Lines files, one record per line
with its topic, partition, offset, broker time and raw value. A session
folder that is complete (``_SUCCESS``) is never written again. After the
files, a manifest lists them relative to the bronze root; readers take
their file list from manifests, never from a directory scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import fs, schemas

log = logging.getLogger(__name__)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MANIFEST = "_manifest"


def session_folder(topic: str, session: str) -> str:
    return f"{schemas.TOPIC_FILE_PREFIX[topic]}{session}"


def land(records: DataFrame, bronze_dir: str, session: str) -> list[str]:
    """Write one session of records as JSON Lines, then its manifest. Returns the file names.

    Records of other topics are not landed. A topic with no records in the
    session gets no folder and no manifest entry. Rewriting a session that
    is already complete is skipped, so a replayed session lands nothing new.
    """
    spark = records.sparkSession
    names: list[str] = []
    for topic in schemas.TOPIC_FILE_PREFIX:
        folder = _session_target(spark, bronze_dir, session_folder(topic, session))
        target = f"{bronze_dir}/{folder}"
        if not fs.exists(spark, f"{target}/_SUCCESS"):
            part = records.where(F.col("topic") == topic).select(*schemas.TOPIC_MESSAGE.fieldNames())
            (
                part.write.mode("errorifexists")
                .option("ignoreNullFields", "false")
                .option("timestampFormat", TIMESTAMP_FORMAT)
                .json(target)
            )
        names += [f"{folder}/{f}" for f in fs.list_files(spark, target)]
    write_manifest(spark, bronze_dir, session, names)
    return names


def _session_target(spark: SparkSession, bronze_dir: str, folder: str) -> str:
    """The session's complete folder if there is one, else a name not used yet.

    A folder left incomplete by an interrupted write is never reused or
    removed; the retry writes beside it under a numbered name.
    """
    attempt = 0
    while True:
        name = folder if attempt == 0 else f"{folder}-r{attempt}"
        path = f"{bronze_dir}/{name}"
        if fs.exists(spark, f"{path}/_SUCCESS") or not fs.exists(spark, path):
            return name
        attempt += 1


def write_manifest(spark: SparkSession, bronze_dir: str, session: str, names: list[str]) -> None:
    """The session's manifest: a CSV with header and one column, ``file_name``."""
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    name = _session_target(spark, f"{bronze_dir}/{MANIFEST}", f"session={session}")
    path = f"{bronze_dir}/{MANIFEST}/{name}"
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


def sessions(spark: SparkSession, bronze_dir: str) -> list[str]:
    """Sessions with a complete manifest."""
    out = set()
    for name in fs.list_children(spark, f"{bronze_dir}/{MANIFEST}", dirs_only=True):
        if name.startswith("session=") and fs.exists(spark, f"{bronze_dir}/{MANIFEST}/{name}/_SUCCESS"):
            out.add(name[len("session="):].split("-r")[0])
    return sorted(out)


def manifest_files(spark: SparkSession, bronze_dir: str, session_ids: list[str]) -> DataFrame:
    """``(session, file_name)`` for the given sessions' manifests."""
    if not session_ids:
        return spark.createDataFrame([], "session string, file_name string")
    root = f"{bronze_dir}/{MANIFEST}"
    paths = [f"{root}/{_session_target(spark, root, f'session={s}')}" for s in session_ids]
    return (
        spark.read.schema("file_name string")
        .option("header", True)
        .csv(paths)
        .select(
            F.regexp_extract(F.col("_metadata.file_path"), r"session=([^/]+?)(-r[0-9]+)?/", 1).alias("session"),
            "file_name",
        )
    )


def resolve(spark: SparkSession, bronze_dir: str, names: list[str]) -> tuple[list[str], list[tuple[str, str]]]:
    """Split manifest names into readable files and skipped ones with a reason.

    Names must start with a known topic prefix; the file must exist.
    """
    good, skipped = [], []
    prefixes = tuple(schemas.TOPIC_FILE_PREFIX.values())
    # one listing for each session folder, not one call for each file
    known = [n for n in names if n.startswith(prefixes)]
    present = {
        f"{folder}/{name}"
        for folder in {n.rpartition("/")[0] for n in known}
        for name in fs.list_files(spark, f"{bronze_dir}/{folder}")
    }
    for name in names:
        if not name.startswith(prefixes):
            skipped.append((name, "unknown_prefix"))
        elif name not in present:
            skipped.append((name, "missing"))
        else:
            good.append(name)
    for name, why in skipped:
        log.warning("bronze: skipping %s (%s)", name, why)
    return good, skipped


def read(spark: SparkSession, bronze_dir: str, names: list[str]) -> DataFrame:
    """The records of the named bronze files, with ``file_name`` relative to the bronze root."""
    if not names:
        return spark.createDataFrame([], schemas.TOPIC_MESSAGE).withColumn("file_name", F.lit(None).cast("string"))
    root = bronze_dir.rstrip("/")
    df = (
        spark.read.schema(schemas.TOPIC_MESSAGE)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json([f"{root}/{n}" for n in names])
    )
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)
    return df.select(*schemas.TOPIC_MESSAGE.fieldNames(), folder.alias("file_name"))

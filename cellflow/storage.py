"""Versioned Parquet tables: every write goes to a new folder, readers take the newest complete one.

Plain Parquet has no transactional overwrite, and overwriting a path that
the same plan reads would empty it. A table therefore lives under a base
folder as ``v=<n>/<part>/`` version folders (most tables have the single
part ``data``; a history also stores the extract times it has applied). A
version is complete once Spark's commit wrote the ``_SUCCESS`` marker of
every part; an interrupted write leaves an incomplete version that readers
skip and the next write never reuses. One writer per table is assumed.

Tables too large to rewrite at every change grow by loads instead
(``LoadedTable``), with the same promise to readers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow import fs
from cellflow.session import run_dir

_PREFIX = "v="


class VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        base: str,
        partition_by: tuple[str, ...] = (),
        parts: tuple[str, ...] = ("data",),
    ):
        self.spark = spark
        self.base = base.rstrip("/")
        self.partition_by = tuple(partition_by)
        self.parts = tuple(parts)

    def _versions(self) -> list[int]:
        out = []
        for name in fs.list_children(self.spark, self.base, dirs_only=True):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def _folder(self, version: int) -> str:
        return f"{self.base}/{_PREFIX}{version:06d}"

    def path(self, version: int, part: str | None = None) -> str:
        return f"{self._folder(version)}/{part or self.parts[0]}"

    def _complete(self, version: int) -> bool:
        return all(fs.exists(self.spark, f"{self.path(version, p)}/_SUCCESS") for p in self.parts)

    def latest(self) -> int | None:
        for v in reversed(self._versions()):
            if self._complete(v):
                return v
        return None

    def read(self, part: str | None = None) -> DataFrame | None:
        """The newest complete version (of one part), or None if there is none."""
        v = self.latest()
        if v is None:
            return None
        return self.spark.read.parquet(self.path(v, part))

    def write(self, df: DataFrame | None = None, **parts: DataFrame) -> int:
        """Write the next version; a single-part table takes ``df``. Returns the version."""
        if df is not None:
            parts = {self.parts[0]: df, **parts}
        if set(parts) != set(self.parts):
            raise ValueError(f"expected parts {self.parts}, got {sorted(parts)}")
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        for name in self.parts:
            writer = parts[name].write.mode("errorifexists")
            if self.partition_by and name == self.parts[0]:
                writer = writer.partitionBy(*self.partition_by)
            writer.parquet(self.path(nxt, name))
        fs.note_made(self._folder(nxt))
        return nxt

    def forget_earlier(self) -> list[str]:
        """Remove every version but the newest complete one; returns the folders that another process made, which stay."""
        latest = self.latest()
        return fs.remove_made(self.spark, [self._folder(v) for v in self._versions() if v != latest])


class LoadedTable:
    """A Parquet table that grows by loads, each of which may also replace some groups of rows.

    The rows of a load go to ``rows/load=<n>/``, with the partition columns
    below. The load takes effect when ``versions/<n>.json`` appears, which
    holds all that a reader must know: the schema, the loads that failed, and
    for each replaced group the load from which its rows count. So readers see
    a load whole or not at all, earlier versions stay readable, and no file is
    ever changed. Groups are the values of ``replace_by``, a partition column:
    readers skip the folders of replaced rows without opening them. One writer
    per table is assumed.
    """

    def __init__(self, spark: SparkSession, base: str, partition_by: tuple[str, ...] = (), replace_by: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.partition_by = tuple(partition_by)
        self.replace_by = replace_by

    def latest(self) -> int | None:
        names = fs.list_files(self.spark, f"{self.base}/versions")
        return max((int(n.removesuffix(".json")) for n in names), default=None)

    def _state(self, version: int) -> dict:
        return json.loads(fs.read_text(self.spark, f"{self.base}/versions/{version}.json"))

    def note(self) -> str | None:
        """What the writer of the latest load noted about the table."""
        version = self.latest()
        return None if version is None else self._state(version)["note"]

    def _group(self) -> Column:
        return F.coalesce(F.col(self.replace_by).cast("string"), F.lit(""))

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table after its latest load, or after load ``version``; None before the first."""
        version = version or self.latest()
        if version is None:
            return None
        state = self._state(version)
        schema = T.StructType.fromJson(state["schema"])
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.LongType())])).parquet(
            f"{self.base}/rows"
        )
        rows = rows.where(F.col("load") <= version)
        if state["failed"]:
            rows = rows.where(~F.col("load").isin(state["failed"]))
        if state["since"]:
            since = F.from_json(F.lit(json.dumps(state["since"])), "map<string,bigint>")
            rows = rows.where(F.col("load") >= F.coalesce(F.try_element_at(since, self._group()), F.lit(0)))
        return rows.select(*schema.fieldNames())

    def write(self, df: DataFrame, replaces: Iterable = (), note: str | None = None, grouped: bool = False) -> int:
        """Add the rows of ``df`` as one load, in place of all earlier rows of the groups ``replaces``.

        Rows are first moved together by folder, unless they are ``grouped`` so that each folder's rows are in few tasks.
        """
        before = self.latest()
        state = {"failed": [], "since": {}} if before is None else self._state(before)
        begun = [int(n.removeprefix("load=")) for n in fs.list_children(self.spark, f"{self.base}/rows") if n.startswith("load=")]
        load = max([*begun, before or 0]) + 1
        groups = ["" if g is None else str(g) for g in replaces]
        if before is not None and groups:  # only groups that have rows need an entry
            held = self.read(before).select(self._group().alias("g")).where(F.col("g").isin(groups)).distinct()
            state["since"].update({r.g: load for r in held.collect()})
        # one shuffle that groups rows by folder, so that each task writes few files
        out = df.hint("rebalance", *self.partition_by) if self.partition_by and not grouped else df
        out.write.mode("errorifexists").option("compression", "zstd").partitionBy(*self.partition_by).parquet(f"{self.base}/rows/load={load}")
        state["failed"] += range((before or 0) + 1, load)
        state |= {"schema": json.loads(df.schema.json()), "note": note}
        fs.publish_text(self.spark, f"{self.base}/versions/{load}.json", json.dumps(state))
        fs.note_made(f"{self.base}/rows/load={load}")
        fs.note_made(f"{self.base}/versions/{load}.json")
        return load

    def rewrite(self, df: DataFrame) -> list[str]:
        """Put ``df`` in place of all rows and remove the earlier loads with every version that reads them.

        The new version is complete before the first file goes. Returns the files
        and folders that another process made: they stay, and hold the old rows
        until whoever keeps that storage removes them.
        """
        before = self.latest()
        groups = [] if before is None else [r.g for r in self.read(before).select(self._group().alias("g")).distinct().collect()]
        load = self.write(df, replaces=groups, note=self.note() if before else None)
        old = [n for n in fs.list_files(self.spark, f"{self.base}/versions") if n != f"{load}.json"]
        rows = [n for n in fs.list_children(self.spark, f"{self.base}/rows") if n.startswith("load=") and n != f"load={load}"]
        return fs.remove_made(self.spark, [f"{self.base}/versions/{n}" for n in old] + [f"{self.base}/rows/{n}" for n in rows])

    def add_missing(self, df: DataFrame) -> None:
        """Add rows found to be missing; without any, an existing table stays at its version."""
        if self.latest() is None or not df.isEmpty():
            self.write(df)


def write_compact(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    max_records_per_file: int | None = None,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write Parquet with few, well-sized files.

    By default rows are rebalanced on the partition columns (adaptive
    execution splits large partitions and merges small ones). A single
    output file is written only on request, since it funnels all rows
    through one task.
    """
    out = df.coalesce(1) if single_file else df.hint("rebalance", *partition_by)
    writer = out.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder of the shared folder and read it back.

    Its lineage ends there, so a lost executor costs a read and no recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

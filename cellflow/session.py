"""Session settings and shared-folder helpers used by every job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# rows of whole events that one task sorts at a time
TASK_ROWS = 250_000


def use_utc(spark: SparkSession) -> None:
    """Event times are zone-less wall-clock text and are read as UTC.

    Parsing, date keys and calendar parts all depend on the session zone,
    so every job pins it before building its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). When neither is set, a folder in the warehouse directory is
    used, which the executors share as well.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_cellflow"
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's directory
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cellflow-runs/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Use other ``spark.sql`` settings for the plans that are run inside."""
    values = {f"spark.sql.{k.replace('__', '.')}": v for k, v in values.items()}
    before = {k: spark.conf.get(k) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def joins_in_place(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins take rows where they lie if they are dealt out by some of the join's keys, not only by all of them.

    For plans that deal their rows out evenly by such keys on purpose.
    """
    return settings(spark, requireAllClusterKeysForCoPartition="false")


def plain_cache(spark: SparkSession) -> AbstractContextManager[None]:
    """Cache frames without compressing their columns.

    For rows that fit in memory and are read only a few times, compression costs more than it saves.
    """
    return settings(spark, inMemoryColumnarStorage__compressed="false")


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks to shuffle ``rows`` to: as many as the session is set to, or more if each would get over ``TASK_ROWS``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def small_tasks(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Shuffle ``rows`` to so many tasks that each can sort its own in memory, however many rows there are."""
    return settings(spark, shuffle__partitions=str(task_count(spark, rows)))


class step:
    """Label the Spark jobs of a pipeline step (shown in the event log and history UI).

    ``with step(spark, "fact: append"): ...`` sets the job description for the
    current thread and restores the previous one afterwards.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.sc = spark.sparkContext
        self.name = name
        self.previous = None

    def __enter__(self):
        self.previous = self.sc.getLocalProperty("spark.job.description")
        self.sc.setJobDescription(self.name)
        return self

    def __exit__(self, *exc):
        self.sc.setJobDescription(self.previous)
        return False

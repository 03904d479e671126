"""Small file-system helpers over the Hadoop FileSystem of the session.

Paths may live on any file system Spark can write to (local, HDFS, object
stores), so listing and existence checks go through Hadoop's API rather
than the local ``os`` module.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names (not paths) of the entries directly under ``path``; [] if absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        if dirs_only and not status.isDirectory():
            continue
        out.append(status.getPath().getName())
    return sorted(out)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly under ``path`` (skips ``_`` and ``.`` entries)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, reports) atomically enough for one writer."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that other readers see whole or not at all; it must not exist yet."""
    fs, jpath = _fs(spark, path)
    folder, _, name = path.rpartition("/")
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_text(spark, unfinished, text)
    if fs.exists(jpath) or not fs.rename(_fs(spark, unfinished)[1], jpath):
        raise FileExistsError(f"{path} was published by another writer")


#: folders and files that this process wrote as versions of tables
_made: set[str] = set()


def note_made(path: str) -> None:
    """Remember that this process made ``path``, so that it may remove it later."""
    _made.add(path)


def remove_made(spark: SparkSession, paths: list[str]) -> list[str]:
    """Remove those of ``paths`` that this process made; returns the others that exist, which stay."""
    left = []
    for path in paths:
        if path in _made:
            fs, jpath = _fs(spark, path)
            fs.delete(jpath, True)
            _made.discard(path)
        elif exists(spark, path):
            left.append(path)
    return left

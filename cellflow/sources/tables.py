"""Read the source tables of one data folder by name, with their fixed schemas.

A data folder holds one Parquet dataset per table (``<name>.parquet``).
Giving the schema means no inference pass and a stable plan; the scan
still prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow import schemas

TABLE_SCHEMAS = {
    "topic_messages": schemas.TOPIC_MESSAGE,
    "sms": schemas.SMS,
    "call_data": schemas.CALL,
    "users_extracts": schemas.USERS_EXTRACT,
    "cell_site_extracts": schemas.CELL_SITE_EXTRACT,
    "device_tac_lookup": schemas.DEVICE_TAC,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of ``folder`` as a DataFrame with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).sms``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register every source table of ``folder`` as a temporary view under its name."""
    names = []
    for name in TABLE_SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(name)
        names.append(name)
    return names


def read_parquet_tree(spark: SparkSession, root: str, schema, pattern: str = "*.parquet") -> DataFrame:
    """Every Parquet file under ``root``, at any depth, as one DataFrame; empty if there is none.

    Folders are not read as partitions (no partition columns are added).
    """
    from cellflow import fs

    if not fs.exists(spark, root):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .parquet(root)
    )

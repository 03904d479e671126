"""Lookups delivered as multi-line JSON arrays (site register, customer file).

Files are read with a fixed schema and no inference. A file that does not
parse is quarantined once, by name, rather than turned into empty rows:
in multi-line mode one bad value marks every row of its file, so a file is
either wholly good or wholly rejected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow.storage import written

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"


def read_json_array(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)``: the elements of good files, and one row per unreadable file."""
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.schema(with_corrupt)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(paths)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    # the corrupt column may only be queried from a stored result
    raw = written(raw, "parsed-json")
    bad_files = raw.where(F.col(CORRUPT).isNotNull()).select("file_name").distinct()
    quarantine = bad_files.select("file_name", F.lit("unreadable_json").alias("reason"))
    rows = raw.join(bad_files, "file_name", "left_anti").select(*schema.fieldNames())
    return rows, quarantine

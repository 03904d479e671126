"""Small helpers shared by the operators: column names and shared-folder tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from cellflow.session import run_dir

#: size of the bitmap that tells which keys have a match
MATCH_BITS = 1 << 24
#: bits that one value of Spark's bitmap functions holds
BLOCK_BITS = 1 << 15


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with a number, whichever the frame does not have yet in any letter case."""
    taken = {c.lower() for c in df.columns}
    candidate, n = name, 1
    while candidate.lower() in taken:
        n += 1
        candidate = f"{name}_{n}"
    return candidate


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread and no recomputation,
    and several readers of the result share one run of what made it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def possible_matches(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be among ``keys``, a frame of one column of the same type.

    All rows with a match stay, and a few others, which a join drops afterwards. That
    join then shuffles few long rows, however many keys there are. Only a bitmap of
    fixed size passes through the driver.
    """

    def place(column: str) -> Column:
        return F.xxhash64(column).bitwiseAND(F.lit(MATCH_BITS - 1))

    places = keys.select(place(keys.columns[0]).alias("place"))
    block, bit = F.floor(F.col("place") / BLOCK_BITS), F.col("place") % BLOCK_BITS
    bits = np.zeros((MATCH_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for number, part in places.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit)).collect():
        bits[number] = np.frombuffer(part, np.uint8)
    bits = bits.reshape(-1)

    @arrow_udf(BooleanType())
    def is_set(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool))

    return df.where(is_set(place(key)))


def small_batches(df: DataFrame, rows: int = 2_000, max_bytes: int = 16 << 20) -> None:
    """Make the session hand long texts to Python in small batches, so that workers need little memory.

    Lower limits that the session already has are kept.
    """
    conf = df.sparkSession.conf
    for key, limit in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", max_bytes)):
        key = f"spark.sql.execution.arrow.{key}"
        now = conf.get(key).lower().removesuffix("b")
        if not now.isdigit() or not 0 < int(now) <= limit:
            conf.set(key, str(limit))

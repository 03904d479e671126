"""Near-duplicate documents by MinHash signatures.

A document is the set of its distinct three-word shingles. For each of 192
universal hash functions its signature keeps the minimum over the set; two sets
agree in such a minimum with a probability that is their Jaccard similarity.
Six minima make a band, and documents that share one of 32 bands are compared:
a pair at the threshold of 0.85 is missed with a probability below one in a million.

Equal sets are one. Within a bucket all sets are compared with one of them, the
same one in most of the buckets that they share, and only sets that this leaves
in different components are compared with each other. A pair is compared by its
signatures first, then, once, by its whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from cellflow.llm import shingles, textscan
from cellflow.llm.components import connected_components
from cellflow.llm.frames import small_batches, stored
from cellflow.llm.shingles import set_ids, shingle_sets

SHINGLE = 3
THRESHOLD = 0.85
BANDS = 32
BAND_ROWS = 6
MINIMA = BANDS * BAND_ROWS
#: signatures may show this much less than the threshold: five standard deviations of their estimate
SLACK = 5 * (THRESHOLD * (1 - THRESHOLD) / MINIMA) ** 0.5

_RANDOM = np.random.default_rng(20240512)
_FACTORS = _RANDOM.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, MINIMA, dtype=np.uint64)

_SKETCH = StructType(
    [
        StructField("n", LongType()),
        StructField("set_id", LongType()),
        StructField("bands", ArrayType(LongType())),
        StructField("signature", BinaryType()),
    ]
)


def minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The signatures of non-empty sets: one row of MINIMA 32-bit values each."""
    out = np.empty((len(bounds) - 1, MINIMA), np.uint32)
    starts = bounds[:-1]
    scratch = np.empty_like(hashes)
    for i in range(MINIMA):
        np.multiply(hashes, _FACTORS[i], out=scratch)
        scratch += _SHIFTS[i]
        out[:, i] = np.minimum.reduceat(scratch, starts) >> np.uint64(32)
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for i in range(BAND_ROWS):
        keys = textscan.mix(keys + signatures[:, i::BAND_ROWS].astype(np.uint64))
    return keys


@arrow_udf(_SKETCH)
def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        parts = []
        for texts in textscan.slices(batch, 1 << 20):
            hashes, bounds = shingle_sets(texts, SHINGLE)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            keys, low = np.zeros((0, BANDS), np.uint64), np.zeros((0, MINIMA), np.uint8)
            if len(full):
                found = minima(hashes, np.append(bounds[:-1][full], len(hashes)))
                keys, low = band_keys(found), found.astype(np.uint8)  # a byte of each is enough to compare them
            ends = np.cumsum(n > 0)
            parts.append(
                pa.StructArray.from_arrays(
                    [
                        pa.array(n),
                        pa.array(set_ids(hashes, bounds)),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends * BANDS), pa.int32()), pa.array(keys.reshape(-1).view(np.int64))),
                        pa.Array.from_buffers(
                            pa.binary(), len(n), [None, pa.py_buffer(np.append(0, ends * MINIMA).astype(np.int32)), pa.py_buffer(low.tobytes())]
                        ),
                    ],
                    names=_SKETCH.names,
                )
            )
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n", pa.int64()), ("set_id", pa.int64()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())]))


@arrow_udf(DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal minima: an estimate of the Jaccard similarity."""
    x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(-1, MINIMA) for v in (a, b))
    return pa.array((x == y).mean(axis=1), pa.float64())


def _compared(pairs: DataFrame, near: DataFrame, packed: DataFrame) -> DataFrame:
    """Rows (a, b, overlap, linked) for pairs of set ids whose signatures agree enough, each pair once."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side, sign, size in (("a", "x", "n_a"), ("b", "y", "n_b")):
        pairs = pairs.join(near.select(F.col("set_id").alias(side), F.col("signature").alias(sign), F.col("n").alias(size)), side)
    pairs = stored(pairs.where(_agreement("x", "y") >= THRESHOLD - SLACK).select("a", "b", "n_a", "n_b"), "similar-signatures")
    for side, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(packed.select(F.col("set_id").alias(side), F.col("shingles").alias(name)), side)
    pairs = pairs.withColumn("overlap", shingles.overlap("x", "y"))
    linked = 100 * F.col("overlap") >= round(100 * THRESHOLD) * (F.col("n_a") + F.col("n_b") - F.col("overlap"))
    return stored(pairs.select("a", "b", "overlap", linked.alias("linked")), "compared-sets")


def similar_sets(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For documents (id, text): the table (id, n, set_id), and (node, root) of linked set ids."""
    small_batches(documents)
    documents = documents.withColumn("digest", F.xxhash64("id", "text"))
    members = stored(documents.withColumn("s", _sketch("text")).select("id", "digest", "s.*"), "signatures")
    sets = members.where("n > 0").groupBy("set_id").agg(
        F.min("digest").alias("digest"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    )
    sets = stored(sets, "signature-sets")

    # sets that share a band with another one; everything below concerns these alone
    banded = sets.select("set_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("sets")).where("sets > 1")
    banded = stored(banded.join(shared.select("bucket"), "bucket"), "shared-bands")
    near = sets.join(banded.select("set_id").distinct(), "set_id").select("set_id", "digest", "n", "bands", "signature")
    near = stored(near, "near-sets")
    texts = documents.join(near.select("digest", "set_id"), "digest").dropDuplicates(["digest"])
    packed = stored(texts.select("set_id", shingles.packed(SHINGLE)("text").alias("shingles")), "near-shingles")

    # the set with the smallest part of its own is the most likely to be linked with the others of a bucket
    alone = shingles.unshared(packed).groupBy("set_id").agg(F.count("*").alias("unshared"))
    own = near.select("set_id", "n").join(alone, "set_id", "left").fillna(0, ["unshared"])
    banded = stored(banded.join(own, "set_id"), "shared-bands")
    hub = F.min(F.struct((F.col("unshared") / F.col("n")).alias("part"), "set_id"))["set_id"]
    banded = banded.join(banded.groupBy("bucket").agg(hub.alias("hub")), "bucket")
    compared = _compared(banded.where("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")), near, packed)
    links = compared.where("linked").select("a", "b")
    roots = connected_components(links)

    # What is still apart: sets of a bucket that lie in more than one component. How much two of them can have
    # in common follows from what each shares with the bucket's hub, and with any other set outside the hub
    placed = banded.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    placed = placed.withColumns({"a": F.least("set_id", "hub"), "b": F.greatest("set_id", "hub")})
    placed = placed.join(compared.select("a", "b", "overlap"), ["a", "b"], "left")
    shared_shingles = F.col("n") - F.col("unshared")
    inside = F.when(F.col("set_id") == F.col("hub"), F.col("n")).otherwise(F.col("overlap"))
    placed = placed.withColumns({"common": shared_shingles, "inside": inside}).withColumn("outside", F.greatest(F.col("common") - F.col("inside"), F.lit(0)))
    placed = placed.select("bucket", "set_id", "root", "n", "common", "inside", "outside")
    least = THRESHOLD / (1 + THRESHOLD)
    sizes = placed.groupBy("bucket").agg(F.min("n").alias("smallest"))
    placed = placed.join(sizes, "bucket").where(F.col("common") >= least * (F.col("n") + F.col("smallest")) - 1e-6).drop("smallest")
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = placed.join(mixed.select("bucket"), "bucket").join(near.select("set_id", "bands"), "set_id")
    earlier = F.slice("bands", F.lit(1), (F.array_position("bands", F.col("bucket")) - 1).cast("int"))
    apart = stored(apart.withColumn("earlier", earlier).drop("bands"), "unlinked-sets")
    x, y = apart.alias("x"), apart.alias("y")
    known = F.col("x.inside").isNotNull() & F.col("y.inside").isNotNull()
    most = F.least("x.common", "y.common")
    most = F.when(known, F.least(most, F.least("x.inside", "y.inside") + F.least("x.outside", "y.outside"))).otherwise(most)
    wanted = (F.col("x.root") < F.col("y.root")) & (most >= least * (F.col("x.n") + F.col("y.n")) - 1e-6)
    once = ~F.arrays_overlap("x.earlier", "y.earlier")  # a pair counts in the first bucket that it shares
    rest = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & wanted & once)
    more = _compared(rest.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")), near, packed)
    more = more.where("linked").select("a", "b")
    return members, roots if more.isEmpty() else connected_components(links.union(more))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_shingles, component_id), one for each document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. A NULL id takes part, but names a component only if no other id
    is in it. NULL, empty and blank texts have no shingles and are linked with
    nothing. Repeated rows give repeated results; other columns are ignored.
    """
    members, roots = similar_sets(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    lowest = members.where("n > 0").groupBy("set_id").agg(F.min("id").alias("low"))
    lowest = lowest.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    named = lowest.join(lowest.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("set_id", "component_id")
    return members.join(named, "set_id", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are near copies of an earlier one, and which stay."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))

"""Near-duplicate documents by a Jaccard join on word n-grams.

A document is the set of its distinct five-word shingles; two documents are
linked if their sets overlap by at least ``threshold``. Such a pair must share a
shingle among the first few of each set, if all sets are sorted alike. Equal
sets count as one throughout.

The join has two passes. The first sorts by approximate frequency. It takes
longer prefixes, in which similar sets must share more than one shingle, and
finds the sets that share as many with any others. Among these alone, the second counts which shingles a single set has. They come first in the order, so
they fill the prefixes of sets that differ too much from all others, and these
drop out. The sets left are joined on their prefix shingles. Their lengths, the
places of the shared shingle, and what follows it rule out most pairs before
whole sets are compared, once per pair.

Within a shingle, all sets are first compared with one hub, the same one in most
of the shingles that they share. Only sets that this leaves in different
components are then paired with each other, so a large group of copies costs one
comparison for each member, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from cellflow.llm import shingles, textscan
from cellflow.llm.components import connected_components
from cellflow.llm.frames import fresh_name, possible_matches, small_batches, stored

SHINGLE = 5
THRESHOLD = 0.75
#: counters for the frequencies of shingles; more frequent ones stand out whatever shares their counter
COUNTERS = 1 << 17
#: hash ranges that the part of a set behind a shared shingle is split into
RANGES = 16
#: share of a set's shingles that the prefixes of the first pass are longer by
EXTRA = 0.1
#: sets of one shingle that are handled together
GROUP_ROWS = 20_000

_SKETCH = StructType([StructField("n", LongType()), StructField("set_id", LongType())])


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


@arrow_udf(_SKETCH)
def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for texts in textscan.slices(batch):
            hashes, bounds = shingles.shingle_sets(texts, SHINGLE)
            sizes.append(np.diff(bounds))
            ids.append(shingles.set_ids(hashes, bounds))
        yield pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(ids))], names=_SKETCH.names)


def _shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How many documents' shingles fall on each counter, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in textscan.slices(batch.column(0)):
                total += np.bincount(_counter(shingles.shingle_sets(part, SHINGLE)[0]), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    rows = texts.mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, np.int64)
    out[rows["counter"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def _prefix_length(n: np.ndarray, threshold: float) -> np.ndarray:
    """How many of a set's first shingles hold one that it shares with every set similar to it."""
    return np.where(n > 0, n - np.ceil(threshold * n - 1e-9).astype(np.int64) + 1, 0)


def _parts(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """How many parts the sets of each shingle are dealt out over: one, but for very frequent shingles."""
    return 1 + np.maximum(frequencies[_counter(hashes)] - int(np.median(frequencies)), 0) // GROUP_ROWS


def _prefixes(texts: DataFrame, frequencies: np.ndarray, threshold: float) -> DataFrame:
    """Rows (shingle, part, split, set_id) of the rarest shingles of each set; ``split`` ones have several parts.

    The prefixes are so long that a set shares EXTRA of its own size, or of the other's if that is smaller, with
    the prefix of every set similar to it.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are passed on once
        for batch in batches:
            for part in textscan.slices(batch.column(0)):
                hashes, bounds = shingles.shingle_sets(part, SHINGLE)
                n, ids = np.diff(bounds), shingles.set_ids(hashes, bounds)
                length = np.minimum(_prefix_length(n, threshold) + np.maximum((EXTRA * n).astype(np.int64) - 1, 0), n)
                length[[x in seen or seen.add(x) is not None for x in ids.tolist()]] = 0
                order = np.lexsort((frequencies[_counter(hashes)], np.repeat(np.arange(len(n)), n)))  # ties by hash
                at, owner = textscan.expand(bounds[:-1], bounds[:-1] + length)
                kept, ids = hashes[order[at]], ids[owner]
                parts = _parts(kept, frequencies)
                dealt = (textscan.mix(ids.view(np.uint64)) % parts.astype(np.uint64)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kept.view(np.int64)), pa.array(dealt), pa.array(parts > 1), pa.array(ids)],
                    names=["shingle", "part", "split", "set_id"],
                )

    return texts.mapInArrow(emit, "shingle bigint, part int, split boolean, set_id bigint")


def _rare_prefixes(sets: DataFrame, frequencies: np.ndarray, threshold: float) -> DataFrame:
    """Prefixes of packed sets (set_id, shingles, own), where ``own`` are the shingles that no other set has.

    Rows (shingle, part, parts, set_id, n, common, place, behind): the size of the set, how many shingles it has
    in common with any others, the place of this one, and how many follow it in each hash range.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, packed, own in zip(*batch.columns, strict=True):
                hashes = np.frombuffer(packed.as_buffer(), np.uint64)
                own = own.values.to_numpy().view(np.uint64) if own.is_valid else np.zeros(0, np.uint64)
                length = int(_prefix_length(np.array([len(hashes)]), threshold)[0]) - len(own)
                if length <= 0:
                    continue
                common = np.setdiff1d(hashes, own, assume_unique=True)
                common = common[np.lexsort((common, frequencies[_counter(common)]))]
                kept = common[:length]
                ranges = (common >> np.uint64(60)).astype(np.int64)
                passed = np.cumsum(ranges[: len(kept), None] == np.arange(RANGES), axis=0)
                behind = np.minimum(np.bincount(ranges, minlength=RANGES) - passed, 127).astype(np.int8)
                parts = _parts(kept, frequencies)
                dealt = textscan.mix(np.array([set_id.as_py()]).view(np.uint64)) % parts.astype(np.uint64)
                n = len(kept)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(kept.view(np.int64)),
                        pa.array(dealt.astype(np.int32)),
                        pa.array(parts.astype(np.int32)),
                        pa.array(np.full(n, set_id.as_py())),
                        pa.array(np.full(n, len(hashes), np.int32)),
                        pa.array(np.full(n, len(common), np.int32)),
                        pa.array(np.arange(len(own), len(own) + n, dtype=np.int32)),
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * RANGES, pa.int32()), pa.array(behind.reshape(-1))),
                    ],
                    names=["shingle", "part", "parts", "set_id", "n", "common", "place", "behind"],
                )

    return sets.select("set_id", "shingles", "own").mapInArrow(
        emit, "shingle bigint, part int, parts int, set_id bigint, n int, common int, place int, behind array<tinyint>"
    )


def _least_overlap(x: str, y: str, threshold: float) -> Column:
    return F.ceil(threshold / (1 + threshold) * (F.col(f"{x}.n") + F.col(f"{y}.n")) - 1e-9)


def _may_match(x: str, y: str, threshold: float) -> Column:
    """Whether two sets can be similar if this is the first shingle that they share.

    Their lengths must be close, and enough shingles must follow the shared one. Those that follow it can only be
    equal within a hash range, so the differences in number, range by range, must leave enough as well.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    left, right = n - F.col(f"{x}.place") - 1, m - F.col(f"{y}.place") - 1
    least = _least_overlap(x, y, threshold)
    apart = F.aggregate(
        F.zip_with(f"{x}.behind", f"{y}.behind", lambda a, b: F.abs(a.cast("int") - b.cast("int"))), F.lit(0), lambda s, d: s + d
    )
    close = F.least(n, m) >= threshold * F.greatest(n, m) - 1e-9
    return close & (1 + F.least(left, right) >= least) & (apart <= left + right - 2 * (least - 1))


def _compared(pairs: DataFrame, packed: DataFrame, threshold: float) -> DataFrame:
    """Rows (a, b, overlap, linked) for pairs of set ids, by their whole sets."""
    pairs = stored(pairs, "pairs-to-compare")
    packed = possible_matches(packed, "set_id", pairs.select(F.explode(F.array("a", "b"))))
    for side, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(packed.select(F.col("set_id").alias(side), F.col("shingles").alias(name)), side)
    total = (F.length("x") + F.length("y")) / 8
    pairs = pairs.select("a", "b", total.alias("total"), shingles.overlap("x", "y").alias("overlap"))
    linked = F.col("overlap") >= threshold * (F.col("total") - F.col("overlap")) - 1e-9
    return stored(pairs.select("a", "b", "overlap", linked.alias("linked")), "compared-sets")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def similar_sets(documents: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """For documents (id, text): the table (id, digest, n, set_id), and (node, root) of linked set ids."""
    small_batches(documents)
    documents = documents.withColumn("digest", F.xxhash64("id", "text"))
    members = stored(documents.withColumn("s", _sketch("text")).select("id", "digest", "s.*"), "shingle-sets")
    texts = documents.select("text")
    frequencies = _shingle_frequencies(texts)

    # sets that share enough of their prefix with others; everything below concerns these alone.
    # A set alone in its part may still share the shingle with sets in the other parts
    dealt = _prefixes(texts, frequencies, threshold).repartition("shingle", "part").dropDuplicates(["shingle", "part", "set_id"])
    size = F.count("*").over(Window.partitionBy("shingle", "part"))
    near = dealt.withColumn("size", size).where("size > 1 or split").groupBy("set_id").agg(F.count("*").alias("shared"))
    sets = members.where("n > 0").groupBy("set_id").agg(F.min("digest").alias("digest"), F.first("n").alias("n"))
    smallest = F.ceil(threshold * F.col("n") - 1e-9)  # of the sets that can be similar
    near = sets.join(near, "set_id").where(F.col("shared") >= F.floor(EXTRA * smallest))
    near = stored(near.select("set_id", "digest"), "near-sets")
    chosen = possible_matches(documents, "digest", near.select("digest")).join(near, "digest").dropDuplicates(["digest"])
    packed = stored(chosen.select("set_id", shingles.packed(SHINGLE)("text").alias("shingles")), "near-shingles")

    own = shingles.unshared(packed).groupBy("set_id").agg(F.collect_list("shingle").alias("own"))
    rare = stored(_rare_prefixes(packed.join(own, "set_id", "left"), frequencies, threshold), "rare-shingles")

    # the set with the smallest part of its own is the most likely to be similar to the others
    hub = F.min(F.struct((-F.col("common") / F.col("n")).alias("order"), "set_id", "n", "place", "behind"))
    hubs = rare.groupBy("shingle").agg(hub.alias("h"), F.max("parts").alias("parts"), F.count("*").alias("sets")).where("sets > 1")
    hubs = hubs.select("shingle", "h", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    placed = stored(rare.join(hubs.select("shingle", "part", "h"), ["shingle", "part"]).withColumn("hub", F.col("h.set_id")), "shared-shingles")
    near_hub = placed.alias("x").where((F.col("set_id") != F.col("hub")) & _may_match("x", "h", threshold))
    compared = _compared(near_hub.select(*_pair("set_id", "hub")).distinct(), packed, threshold)
    roots = connected_components(compared.where("linked").select("a", "b"))

    # What is still apart: sets of a shingle that lie in more than one component. How much two of them can have
    # in common follows from what each shares with the hub, and with any other set outside the hub
    placed = placed.drop("h", "part", "parts").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("root", F.coalesce("root", "set_id"))
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = placed.join(mixed.select("shingle"), "shingle").select("*", *_pair("set_id", "hub"))
    apart = apart.join(compared.select("a", "b", "overlap"), ["a", "b"], "left").drop("a", "b")
    inside = F.when(F.col("set_id") == F.col("hub"), F.col("n")).otherwise(F.col("overlap"))
    apart = apart.withColumn("inside", inside).withColumn("outside", F.greatest(F.col("common") - F.col("inside"), F.lit(0)))
    apart = stored(apart.drop("hub", "overlap"), "unlinked-sets")
    most = F.least("x.inside", "y.inside") + F.least("x.outside", "y.outside")
    known = F.col("x.inside").isNotNull() & F.col("y.inside").isNotNull()
    enough = ~known | (most >= _least_overlap("x", "y", threshold))
    rest = apart.alias("x").join(
        apart.alias("y"),
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root")) & enough & _may_match("x", "y", threshold),
    )
    rest = rest.select(*_pair("x.set_id", "y.set_id")).distinct().join(compared, ["a", "b"], "left_anti")
    more = _compared(rest, packed, threshold).where("linked").select("a", "b")
    if more.isEmpty():
        return members, roots
    return members, connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Rows (id, digest, n_shingles, component_id, component), one for each document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; NULL ids take part but name no component that has another id.
    Unrelated documents may share an id, so ``component`` tells components apart.
    NULL, empty and blank texts have no shingles and are linked with nothing.
    Repeated rows give repeated results.
    """
    members, roots = similar_sets(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), threshold)
    groups = members.where("n > 0").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    groups = groups.groupBy("set_id", F.coalesce("root", "set_id").alias("root")).agg(F.min("id").alias("low"))
    lowest = groups.groupBy("root").agg(F.min("low").alias("component_id"))
    named = groups.join(lowest, "root").select("set_id", "component_id", F.col("root").alias("component"))
    return members.join(named, "set_id", "left").select(
        "id",
        "digest",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        "component",
    )


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, with its own columns.

    Of a group's rows with that id, one stays; a NULL id counts only if the group has no other.
    Documents without shingles all stay.
    """
    digest, n, kept_id, kept_digest, component = (
        fresh_name(documents, c) for c in ("text_hash", "row_number", "kept_id", "kept_digest", "component")
    )
    found = near_duplicates(documents, id_col, text_col)
    kept = found.where((F.col("n_shingles") > 0) & F.col("id").eqNullSafe(F.col("component_id")))
    kept = kept.groupBy(F.col("component").alias(component), F.col("id").alias(kept_id)).agg(F.min("digest").alias(kept_digest))
    marked = documents.withColumn(digest, F.xxhash64(F.col(id_col), F.col(text_col)))
    full = F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    same = F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(digest) == F.col(kept_digest))
    best = marked.where(full).join(kept, same, "left_semi")
    once = Window.partitionBy(id_col, digest).orderBy(F.lit(0))
    first = best.withColumn(n, F.row_number().over(once)).where(F.col(n) == 1)
    return first.select(*documents.columns).union(documents.where(~full))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near duplicates and number of distinct shingles of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")

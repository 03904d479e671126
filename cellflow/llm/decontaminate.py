"""Benchmark decontamination: find passages of test items inside training documents.

The training documents of one Arrow batch form a shard. Its words are indexed
once (an FM-index), and all windows of the benchmark are then searched
backwards together. The documents are never shuffled; the benchmark, the
smaller side, travels to them in blocks of bounded size.

A window is ``WINDOW`` consecutive words of an item, or the whole item if it is
shorter. Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cellflow.llm import textscan
from cellflow.llm.fm_index import FMIndex
from cellflow.llm.frames import fresh_name, small_batches

WINDOW = 13
#: benchmark text sent to the executors at a time
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 6 << 20

_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
_PASSAGES = StructType(
    [
        StructField("n_words", LongType()),
        StructField("spans", ArrayType(_SPAN)),
        StructField("items", ArrayType(StringType())),
    ]
)


class Phrases:
    """The distinct windows of some benchmark items, over the items' own vocabulary.

    Symbol 0 stands for every other word. An item without an id marks words but is not listed.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        column = pa.array(texts, pa.string())
        hashes, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for part in textscan.slices(column):
            words = textscan.scan_words(part, textscan.ALPHANUMERIC, fold_case=True)
            hashes.append(words.hashes)
            bounds.append(words.bounds[1:] + bounds[-1][-1])
        bounds = np.concatenate(bounds)
        self.vocabulary, symbols = np.unique(np.concatenate(hashes), return_inverse=True)
        symbols = symbols + 1
        self.bits = int(len(self.vocabulary)).bit_length()

        size = np.diff(bounds)
        n_windows = np.where(size >= window, size - window + 1, np.minimum(size, 1))
        owner = np.repeat(np.arange(len(size)), n_windows)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows) + bounds[:-1][owner]
        length = np.minimum(size[owner], window)
        place = np.arange(window)
        grid = np.where(place < length[:, None], np.append(symbols, np.zeros(window, int))[start[:, None] + place], 0)
        self.patterns, which = np.unique(grid, axis=0, return_inverse=True) if len(grid) else (grid, np.zeros(0, int))
        which = which.reshape(-1)
        self.lengths = (self.patterns > 0).sum(axis=1)
        # the items of each distinct window, one after the other
        pairs = np.unique(np.stack([which, owner]), axis=1)
        self.items = pairs[1]
        self.item_bounds = np.searchsorted(pairs[0], np.arange(len(self.patterns) + 1))
        self.ids = np.array(ids, dtype=object)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Symbol of each word of a document, 0 for words that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def search_shard(texts: textscan.Texts, phrases: Phrases) -> tuple[textscan.Words, np.ndarray, np.ndarray]:
    """Words of the shard, which of them are inside a window, and unique (document, item) pairs."""
    words = textscan.scan_words(texts, textscan.ALPHANUMERIC, fold_case=True)
    hit, nothing = np.zeros(len(words.starts), dtype=bool), np.zeros((2, 0), dtype=np.int64)
    if not len(phrases.patterns) or not len(words.starts):
        return words, hit, nothing
    # a break (symbol 0) stands before each document, and one stands for each run of unknown words
    full = words.bounds[:-1][np.diff(words.bounds) > 0]
    symbols = np.insert(phrases.symbols(words.hashes), full, 0)
    place = np.insert(np.arange(len(words.starts)), full, -1)
    kept = (symbols > 0) | np.append(True, symbols[:-1] > 0)
    symbols, place = symbols[kept], place[kept]

    index = FMIndex(symbols, phrases.bits)
    rows, pattern = textscan.expand(*index.search(phrases.patterns, phrases.lengths))
    if not len(rows):
        return words, hit, nothing
    start = place[index.locate(rows)]
    hit = textscan.covered(start, phrases.lengths[pattern], len(hit))
    document = np.searchsorted(words.bounds, start, side="right") - 1
    found = np.unique(document * len(phrases.patterns) + pattern)
    document, pattern = np.divmod(found, len(phrases.patterns))
    at, source = textscan.expand(phrases.item_bounds[pattern], phrases.item_bounds[pattern + 1])
    return words, hit, np.unique(np.stack([document[source], phrases.items[at]]), axis=1)


def _passages(phrases: Phrases):
    @arrow_udf(_PASSAGES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            n_words, n_spans, starts, ends, n_items, items = ([np.zeros(0, np.int64)] for _ in range(6))
            for texts in textscan.slices(batch, SHARD_BYTES):
                words, hit, pairs = search_shard(texts, phrases)
                edge = np.zeros(len(hit) + 1, dtype=bool)  # a new span starts with each document
                edge[words.bounds] = True
                first = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
                last = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False)))
                n_words.append(np.diff(words.bounds))
                n_spans.append(np.diff(np.searchsorted(first, words.bounds)))
                shift = words.bounds[np.searchsorted(words.bounds, first, side="right") - 1]
                starts.append(first - shift)
                ends.append(last + 1 - shift)
                named = pairs[:, [phrases.ids[i] is not None for i in pairs[1]]] if pairs.size else pairs
                n_items.append(np.bincount(named[0], minlength=len(texts)))
                items.append(named[1])
            offsets = [pa.array(np.append(0, np.cumsum(np.concatenate(x))), pa.int32()) for x in (n_spans, n_items)]
            spans = pa.StructArray.from_arrays([np.concatenate(starts), np.concatenate(ends)], names=["start", "end"])
            names = pa.array([phrases.ids[i] for i in np.concatenate(items)], pa.string())
            yield pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate(n_words)),
                    pa.ListArray.from_arrays(offsets[0], spans),
                    pa.ListArray.from_arrays(offsets[1], names),
                ],
                names=_PASSAGES.names,
            )

    return search


def _joined_spans(spans: Column) -> Column:
    """Sorted spans with overlapping ones made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(ArrayType(_SPAN)), add)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Documents with a struct column ``passages`` (numbered if taken): n_words, spans, items.

    ``spans`` are the word ranges [start, end) that benchmark windows cover, and
    ``items`` the ids of the items that have a window in the document. Each input
    row gives one output row, repeated rows too; a NULL or empty text has no
    words, and an empty benchmark has no windows. A benchmark of more than
    ``block_bytes`` is searched block by block, each in a pass over the documents.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col("text")).where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    small_batches(documents)
    name = fresh_name(documents, "passages")
    found = []
    for block in range(n_blocks):
        part = items if n_blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block)
        rows = part.collect()
        search = _passages(Phrases([r.id for r in rows], [r.text for r in rows]))
        found.append(search(F.col(text_col)))
    if n_blocks == 1:
        return documents.withColumn(name, found[0])
    temporary = [fresh_name(documents, f"{name}_{i}") for i in range(n_blocks)]
    merged = F.struct(
        F.col(temporary[0])["n_words"].alias("n_words"),
        _joined_spans(F.flatten(F.array(*(F.col(t)["spans"] for t in temporary)))).alias("spans"),
        F.array_distinct(F.flatten(F.array(*(F.col(t)["items"] for t in temporary)))).alias("items"),
    )
    return documents.withColumns(dict(zip(temporary, found, strict=True))).withColumn(name, merged).drop(*temporary)


def n_hit(passages: Column) -> Column:
    """Number of words that the spans cover."""
    return F.aggregate(passages["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(passages: Column, min_percent: int = 5) -> Column:
    """True if at least one word, and at least ``min_percent`` of all, lie in benchmark passages."""
    return (n_hit(passages) > 0) & (100 * n_hit(passages) >= min_percent * passages["n_words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged and with their own columns."""
    name = fresh_name(documents, "passages")
    found = find_passages(documents, benchmark, text_col)
    return found.where(~is_contaminated(F.col(name))).select(*documents.columns)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    p = F.col("passages")
    ids = F.array_sort(F.array_distinct(p["items"]))
    return found.select(
        "doc_id",
        p["n_words"].alias("n_words"),
        n_hit(p).alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(p).alias("contaminated"),
    )

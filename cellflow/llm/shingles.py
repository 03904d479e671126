"""Sets of word shingles: how texts become sets, and how two sets are compared.

Words are what stands between ASCII white space, with A-Z lower-cased. A text of
fewer words than a shingle has one shingle, of all its words; one without words
has none. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType

from cellflow.llm import textscan


def shingle_sets(texts: textscan.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document in ascending order, and the bounds of each document's part."""
    words = textscan.scan_words(texts, textscan.NON_SPACE, fold_case=True)
    owners, n = words.owners(), np.diff(words.bounds)
    at = textscan.whole_windows(words.bounds, size)
    documents, hashes = [owners[at]], [textscan.window_hashes(words.hashes, size)[at]]
    for k in range(1, size):
        short = np.flatnonzero(n == k)
        documents.append(short)
        hashes.append(textscan.mix(textscan.window_hashes(words.hashes, k)[words.bounds[short]] + np.uint64(k)))
    documents, hashes = np.concatenate(documents), np.concatenate(hashes)
    order = np.lexsort((hashes, documents))
    documents, hashes = documents[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (documents[1:] != documents[:-1])
    return hashes[new], np.searchsorted(documents[new], np.arange(len(texts) + 1))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever the order of its shingles."""
    total = np.append(np.uint64(0), np.cumsum(textscan.mix(hashes + np.uint64(0x2545F491)), dtype=np.uint64))
    return textscan.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def packed(size: int):
    """A function of texts that gives the shingles of each as one binary value."""

    @arrow_udf(BinaryType())
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for texts in textscan.slices(batch):
                hashes, bounds = shingle_sets(texts, size)
                out += [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.array(out, pa.binary())

    return pack


@arrow_udf(LongType())
def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two packed sets have in common."""
    out = []
    for x, y in zip(a, b, strict=True):
        both = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)]), kind="stable")
        out.append(int((both[1:] == both[:-1]).sum()))
    return pa.array(out, pa.int64())


def unshared(sets: DataFrame) -> DataFrame:
    """Rows (shingle, set_id) of the shingles that only one of the packed sets (set_id, shingles) has."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, shingles in zip(batch.column(0), batch.column(1), strict=True):
                hashes = np.frombuffer(shingles.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(hashes), ids.as_py()))], names=["shingle", "set_id"])

    rows = sets.select("set_id", "shingles").mapInArrow(spread, "shingle bigint, set_id bigint")
    return rows.groupBy("shingle").agg({"*": "count", "set_id": "min"}).toDF("shingle", "sets", "set_id").where("sets = 1").drop("sets")

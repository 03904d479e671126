"""Removal of every string of ``LENGTH`` bytes that occurs more than once.

Equal strings must meet without sending every string of the corpus around.
In each string, the short gram with the smallest hash is its anchor, so equal
strings have equal anchors. Only anchors that occur twice or more are followed
up: the bytes that all strings of such an anchor span, its context, go to the
anchor's partition. There the contexts are put into one text whose suffixes are
sorted by Lyndon groups, and neighbours that agree in their first ``LENGTH``
bytes are repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from cellflow.llm import textscan
from cellflow.llm.frames import fresh_name, small_batches, stored
from cellflow.llm.lyndon import suffix_order

LENGTH = 200
GRAM = 32
#: an anchor's distinct contexts up to this size are sorted as one text; the strings of larger groups are hashed
SORTED_BYTES = 256 << 10
_PLACE_BITS = 28
#: strings that follow each other and share an anchor are fewer than 2**8, so their number is packed with the first start
_RUN_BITS = 8
_SLICE_BYTES = 1 << 20
#: UTF-8 has no bytes from 0xF5 on, so all move up by one and 0 can part the contexts
_UP = bytes([*range(1, 256), 255])

_PLACE = StructType([StructField("anchor", LongType()), StructField("place", LongType())])
_CUT = StructType(
    [StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", BinaryType())]
)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    n = len(data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(textscan.BYTE_VALUES[data] * textscan.powers(textscan.BASE, n), out=total[1:])
    return textscan.mix((total[size:] - total[:-size]) * textscan.powers(textscan.INVERSE, n)[: n - size + 1])


def find_anchors(texts: textscan.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, anchor hash, first, last): the strings that start from first to last share that anchor."""
    n, span = len(texts.data), LENGTH - GRAM + 1
    if n < LENGTH:
        return tuple(np.zeros((4, 0), dtype=np.int64))
    hashes = _gram_hashes(texts.data, GRAM)
    places = np.arange(len(hashes), dtype=np.uint64)
    keys = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    keys[: len(hashes)] = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places
    blocks = keys.reshape(-1, span)  # the least of any span is that of a block's end and the next block's beginning
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    starts = np.arange(n - LENGTH + 1)
    owner = (np.minimum(behind[starts], ahead[starts + span - 1]) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    document = np.searchsorted(texts.offsets, starts, side="right") - 1
    inside = starts + LENGTH <= texts.offsets[document + 1]
    starts, owner, document = starts[inside], owner[inside], document[inside]
    new = np.ones(len(starts) + 1, dtype=bool)
    new[1:-1] = (owner[1:] != owner[:-1]) | (document[1:] != document[:-1])
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    shift = texts.offsets[document[first]]
    return document[first], hashes[owner[first]].view(np.int64), starts[first] - shift, starts[last] - shift


@arrow_udf(ArrayType(_PLACE))
def _anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        sizes, anchors, places = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for texts in textscan.slices(batch, _SLICE_BYTES):
            document, anchor, first, last = find_anchors(texts)
            sizes.append(np.bincount(document, minlength=len(texts)))
            anchors.append(anchor)
            places.append(first << _RUN_BITS | last - first)
        found = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(anchors)), pa.array(np.concatenate(places))], names=["anchor", "place"]
        )
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), found)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, row, start, context) of the anchors given for each text."""
    for batch in batches:
        found = batch.column(2)
        which = found.value_parent_indices()
        anchors, places = found.flatten().flatten()
        places = places.to_numpy()
        first = places >> _RUN_BITS
        end = first + (places & (1 << _RUN_BITS) - 1) + LENGTH
        texts = batch.column(1).cast(pa.binary())
        contexts, at, text = [], -1, b""
        for i, a, b in zip(which.to_pylist(), first.tolist(), end.tolist(), strict=True):
            if i != at:
                at, text = i, texts[i].as_py()
            contexts.append(text[a:b])
        yield pa.RecordBatch.from_arrays(
            [anchors, batch.column(0).take(which), pa.array(first), pa.array(contexts, pa.binary())],
            names=["anchor", "row", "start", "context"],
        )


def sharing(contexts: list[bytes]) -> list[int]:
    """The contexts that may hold a repeated string: the others have none whose hash occurs again."""
    text = b"".join(contexts)
    if len(text) > SORTED_BYTES:
        return list(range(len(contexts)))
    hashes = _gram_hashes(np.frombuffer(text, np.uint8), LENGTH)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    ends = np.cumsum([len(c) for c in contexts])
    return np.unique(np.searchsorted(ends, order[np.concatenate([same, same + 1])], side="right")).tolist()


def repeated_strings(contexts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Where strings of LENGTH bytes that occur twice start in the joined contexts, by context, and where each begins."""
    sizes = [len(c) for c in contexts]
    begins = np.cumsum([0, *(s + 1 for s in sizes)])[:-1]
    text = b"\0".join(c.translate(_UP) for c in contexts)
    if len(text) <= SORTED_BYTES:
        whole = b"".join(b"\1" * (s - LENGTH + 1) + bytes(LENGTH) for s in sizes)  # where a string of that length starts
        order = [i for i in suffix_order(text) if whole[i]]
        same = [i for a, b in zip(order, order[1:], strict=False) if text[a : a + LENGTH] == text[b : b + LENGTH] for i in (a, b)]
        places = np.unique(np.array(same, dtype=np.int64))
    else:
        hashes = _gram_hashes(np.frombuffer(text, np.uint8), LENGTH)
        starts, _ = textscan.expand(begins, begins + np.array(sizes) - LENGTH + 1)
        _, which, copies = np.unique(hashes[starts], return_inverse=True, return_counts=True)
        places = starts[copies[which] > 1]
    return np.split(places, np.searchsorted(places, begins[1:])) if len(places) else [places] * len(contexts), begins


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges (row, start, end) of repeated strings; the input is sorted by anchor and context."""

    def rows() -> Iterator[tuple[int, int, int, bytes]]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    out: list[tuple[int, int, int]] = []
    for _, group in groupby(rows(), key=lambda r: r[0]):
        single: list[tuple[int, int, int, bytes]] = []  # contexts that occur once; the others are repeated as a whole
        contexts: list[bytes] = []
        for context, copies in groupby(group, key=lambda r: r[3]):
            first, second = next(copies), next(copies, None)
            contexts.append(context)
            single.append(first if second is None else None)
            if second is not None:
                out += [(r[1], r[2], r[2] + len(context)) for r in (first, second)]
                out += [(r[1], r[2], r[2] + len(context)) for r in copies]
        if len(contexts) > 1 and any(single):
            near = sharing(contexts)
            contexts, single = [contexts[i] for i in near], [single[i] for i in near]
        if len(contexts) > 1 and any(single):
            found, begins = repeated_strings(contexts)
            for row, places, begin in zip(single, found, begins, strict=True):
                if row is not None and len(places):
                    places = places - begin + row[2]
                    cuts = np.flatnonzero(np.diff(places) > 1)
                    lows, highs = places[np.append(0, cuts + 1)], places[np.append(cuts, len(places) - 1)]
                    out += [(row[1], a, b + LENGTH) for a, b in zip(lows.tolist(), highs.tolist(), strict=True)]
        if len(out) > 50_000:
            yield _ranges(out)
            out = []
    yield _ranges(out)


def _ranges(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["row", "start", "end"])


@arrow_udf(_CUT)
def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts.cast(pa.binary()), ranges, strict=True):
        text, kept, at, removed, n = text.as_py() or b"", [], 0, 0, 0
        end = -1
        for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
            if span[0] > end:
                kept.append(text[at : span[0]])
                n, end = n + 1, span[0]
            removed += max(0, span[1] - end)
            at = end = max(end, span[1])
        kept.append(text[at:])
        out.append({"n_removed": removed, "n_spans": n, "kept": b"".join(kept)})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with a struct column ``unrepeated`` (numbered if taken): n_removed, n_spans, kept.

    ``kept`` are the UTF-8 bytes outside repeated strings, ``n_removed`` counts
    the others, and ``n_spans`` their unbroken runs. All occurrences are
    removed, the first one too. Repeated rows repeat each other's text. NULL
    counts as empty, and texts below LENGTH bytes stay whole.
    """
    small_batches(documents)
    row, out = fresh_name(documents, "row_hash"), fresh_name(documents, "unrepeated")
    spans = fresh_name(documents, "spans")
    keyed = documents.withColumn(row, F.xxhash64(F.col(id_col), F.col(text_col)))
    texts = keyed.select(F.col(row).alias("row"), F.col(text_col).alias("text"))

    places = texts.select("row", F.inline_outer(_anchors("text"))).where("anchor is not null")
    repeated = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    followed = places.join(repeated, "anchor").groupBy("row").agg(F.collect_set(F.struct("anchor", "place")).alias("places"))
    contexts = texts.join(followed, "row").mapInArrow(_contexts, "anchor bigint, row bigint, start bigint, context binary")
    together = contexts.repartition("anchor").sortWithinPartitions("anchor", "context")
    ranges = stored(together.mapInArrow(_repeats, "row bigint, start bigint, end bigint"), "repeated-ranges")
    removed = ranges.distinct().groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "end")).alias(spans))
    joined = keyed.join(removed, row, "left").withColumn(out, _cut(F.col(text_col), F.col(spans)))
    return joined.select(*documents.columns, out)


def unrepeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document that lie in repeated strings, and a digest of the others."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    u = F.col("unrepeated")
    return remove_repeated_strings(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        u["n_removed"].alias("n_removed"),
        u["n_spans"].alias("n_spans"),
        F.sha2(u["kept"], 256).alias("kept_sha256"),
    )

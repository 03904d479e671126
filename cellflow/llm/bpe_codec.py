"""BPE encoding and decoding of documents.

Words that share a prefix share the work of encoding it. The distinct words of
a batch are visited in sorted order, which is a depth-first walk of their trie:
each node keeps only the last token of its prefix's encoding, worked out when
a word below it asks for it. That token is the
one vocabulary entry that ends the prefix and that merging would leave apart
from the last token before it, so a node follows from its ancestors, and a
word's tokens are read off by stepping back from its end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType

from cellflow.llm import textscan
from cellflow.llm.bpe import SPACED_WORDS, BytePairs, byte_characters, splitter
from cellflow.llm.frames import fresh_name, small_batches

#: distinct words remembered by a worker before it forgets the later half; frequent words tend to come early
CACHED_WORDS = 150_000
_SLICE_BYTES = 512 << 10
_NEVER = 1 << 60
_DEEP = 200
_CACHED_PAIRS = 300_000
_CACHED_EDGES = 20_000


class PrefixEncoder:
    """Encodes many words at once, each shared prefix once."""

    def __init__(self, pairs: BytePairs):
        ids = pairs.ids
        values = byte_characters()
        self.tokens = {bytes(values[c] for c in token): i for token, i in ids.items()}
        self.longest = max(map(len, self.tokens))
        self.merge_rank = {(ids[a], ids[b]): rank for (a, b), rank in pairs.merges.items()}
        self.made = {ids[a + b]: (ids[a], ids[b], rank) for (a, b), rank in reversed(pairs.merges.items())}
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart: dict[int, bool] = {}  # by left token * 2**32 + right token

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The token's outermost part over time: (part, rank of the merge that absorbs it), bytes first."""
        known = self.edges[side].get(token)
        if known is None:
            part, known = token, [(token, _NEVER)]
            while part in self.made:
                until = self.made[part][2]
                part = self.made[part][side]
                known.append((part, until))
            known.reverse()
            if len(self.edges[side]) > _CACHED_EDGES:
                self.edges[side].clear()
            self.edges[side][token] = known
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens.

        Merges happen in order of rank, so the parts at the border are known at
        every rank. The tokens are torn if a merge across the border comes
        before the merges that absorb those parts; the left one of equals wins.
        """
        known = self.apart.get(left << 32 | right)
        if known is None:
            a, b = self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            while True:
                (x, x_until), (y, y_until) = a[i], b[j]
                rank = self.merge_rank.get((x, y), _NEVER)
                if rank < x_until and rank <= y_until and rank < _NEVER:
                    known = False
                    break
                if x_until == y_until == _NEVER:
                    known = True
                    break
                if x_until <= y_until:
                    i += 1
                if y_until <= x_until:
                    j += 1
            if len(self.apart) > _CACHED_PAIRS:
                self.apart.clear()
            self.apart[left << 32 | right] = known
        return known

    def encode(self, words: list[bytes]) -> Iterator[list[int]]:
        """Token ids of each of the sorted words."""
        states: list[tuple[int, int] | None] = [None]  # (last token, its size) of the current word's prefixes, once known
        before, tokens, longest = b"", self.tokens, self.longest
        apart, test_apart = self.apart, self.stay_apart

        def last_token(word: bytes, end: int) -> tuple[int, int]:
            for start in range(end - longest if end > longest else 0, end):
                token = tokens.get(word[start:end])
                if token is not None:
                    if not start:
                        break
                    left = (states[start] or last_token(word, start))[0]
                    fits = apart.get(left << 32 | token)
                    if fits or (fits is None and test_apart(left, token)):
                        break
            states[end] = found = (token, end - start)
            return found

        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            states[shared + 1 :] = [None] * (len(word) - shared)
            if len(word) > _DEEP:  # from the left, so that the steps back stay shallow
                for end in range(shared + 1, len(word)):
                    states[end] or last_token(word, end)
            out, end = [], len(word)
            while end:
                token, size = states[end] or last_token(word, end)
                out.append(token)
                end -= size
            yield out[::-1]
            before = word


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Texts to token ids; remembers the words seen so far."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.splitter, self.prefixes = pairs, splitter(SPACED_WORDS), PrefixEncoder(pairs)
        special = self.pairs.special
        self.numbers = _Numbers(zip(special, range(len(special)), strict=True))
        self.ids = np.array(list(special.values()), dtype=np.int32)  # of all numbered words, one after the other
        self.bounds = np.arange(len(special) + 1)

    def _forget(self, keep: int) -> None:
        self.numbers = _Numbers(islice(self.numbers.items(), keep))
        self.bounds = self.bounds[: keep + 1].copy()
        self.ids = self.ids[: self.bounds[-1]].copy()

    def _words(self, text: str) -> list[str]:
        parts = self.pairs.split_special(text)
        if len(parts) == 1:
            return self.splitter(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.splitter(part))]

    def _learn(self, words: list[str]) -> None:
        """Encode the words numbered since the last time."""
        spelled = [w.encode("utf-8") for w in words]
        order = sorted(range(len(words)), key=spelled.__getitem__)
        found: list[list[int]] = [[]] * len(words)
        for i, ids in zip(order, self.prefixes.encode([spelled[i] for i in order]), strict=True):
            found[i] = ids
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + self.bounds[-1]
        self.bounds = np.concatenate([self.bounds, ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text begins."""
        if len(self.numbers) > CACHED_WORDS:
            self._forget(CACHED_WORDS // 2)
        known = len(self.numbers)
        words, sizes = [], [0]
        for text in texts:
            words += self._words(text)
            sizes.append(len(words))
        which = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        starts, ends = self.bounds[which], self.bounds[which + 1]
        at, _ = textscan.expand(starts, ends)
        return self.ids[at], np.append(0, np.cumsum(ends - starts))[sizes]


_ENCODERS: dict[str, Encoder] = {}


def _encoder(pairs: BytePairs) -> Encoder:
    """The vocabulary's encoder, kept with its words for the later tasks of a Python process."""
    if pairs.digest not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[pairs.digest] = Encoder(pairs)
    return _ENCODERS[pairs.digest]


def encoder(pairs: BytePairs):
    """A function of a text column that gives its token ids; NULL gives none (an empty array)."""

    @arrow_udf(ArrayType(IntegerType(), False))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = _encoder(pairs)
        for batch in batches:
            ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for part in textscan.slices(batch, _SLICE_BYTES):
                data = part.data.tobytes()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(part.offsets, part.offsets[1:], strict=False)]
                flat, bounds = state.encode(texts)
                ids.append(flat)
                sizes.append(np.diff(bounds))
            offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
            yield pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))

    return encode


def decoder(pairs: BytePairs):
    """A function of an id column that gives the text; special tokens give their strings, bad UTF-8 gives U+FFFD.

    NULL and empty arrays give an empty text; ids that the vocabulary does not have give nothing.
    """
    values = byte_characters()
    pieces = {i: bytes(values[c] for c in token) for token, i in pairs.ids.items()}
    pieces |= {i: text.encode("utf-8") for text, i in pairs.special.items()}
    table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]

    @arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        joined = np.frombuffer(b"".join(table), np.uint8)
        ends = np.cumsum([len(x) for x in table])
        starts = np.append(0, ends[:-1])
        for batch in batches:
            texts = []
            for ids in batch:
                ids = np.asarray(ids.values.fill_null(-1) if ids.is_valid else [], dtype=np.int64)
                ids = ids[(ids >= 0) & (ids < len(table))]
                at, _ = textscan.expand(starts[ids], ends[ids])
                texts.append(joined[at].tobytes().decode("utf-8", "replace"))
            yield pa.array(texts, pa.string())

    return decode


def encode_documents(documents: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Documents with a column ``tokens`` (numbered if taken) of token ids; one output row per input row."""
    small_batches(documents)
    return documents.withColumn(fresh_name(documents, "tokens"), encoder(BytePairs(vocabulary))(F.col(text_col)))


def digest_of_ids(ids: Column) -> Column:
    """SHA-256, in hexadecimal, of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256)


def encoding_round_trip(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    pairs = BytePairs(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    small_batches(documents)
    tokens = documents.select("doc_id", encoder(pairs)("text").alias("tokens"))
    return tokens.select("doc_id", "tokens", decoder(pairs)("tokens").alias("decoded")).select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        digest_of_ids(F.col("tokens")).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

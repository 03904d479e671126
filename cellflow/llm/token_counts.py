"""Token counts by a two-tier lookup on the map side.

Most words of a corpus are few and frequent. A first pass finds them: every
task counts its own words and reports only those that make up a fair share of
them, so that a small summary is merged and no word is shuffled. The token
counts of the most frequent words are broadcast as a compact sorted table of
word hashes. All other words are encoded by the worker that meets them, which
remembers their lengths.

No word contains a space or a line break, so texts are first cut there. Only
the distinct pieces are then brought into normal form and split into words.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from tokenizers import normalizers
from tokenizers.models import BPE

from cellflow.llm import textscan
from cellflow.llm.bpe import BARE_WORDS, BytePairs, recent_characters, splitter
from cellflow.llm.frames import fresh_name, small_batches

#: words in the broadcast table, 12 bytes each
TABLE_WORDS = 65_536
#: a task reports the words that make up at least this share of its own
REPORTED_SHARE = 1e-5
#: lengths remembered by a worker before it starts afresh, of words and of pieces
CACHED_WORDS = 300_000
#: longer pieces, as in languages without spaces, hardly repeat and are not remembered
_LONG_PIECE = 64
#: pieces and their characters that a task counts before it splits them into words
_COUNTED_PIECES, _COUNTED_CHARACTERS = 200_000, 64 << 20
_SLICE_BYTES = 1 << 20
#: slower, but it also knows the newest characters
_NORMAL_FORM = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


def lower_case(text: str) -> str:
    """Lower case letter by letter: a final sigma is no exception."""
    return text.replace("Σ", "σ").lower() if "Σ" in text else text.lower()


def bare_words(text: str) -> list[str]:
    """Words of a text without special strings: composed, in lower case, without white space."""
    if not text.isascii():
        if recent_characters().search(text):
            return splitter(BARE_WORDS)(_NORMAL_FORM.normalize_str(text))
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
    return splitter(BARE_WORDS)(lower_case(text))


def pieces(text: str) -> list[str]:
    """A text cut at spaces and line breaks; runs of them give empty pieces."""
    return text.replace("\n", " ").split(" ")


def _texts(batch: pa.Array) -> Iterator[list[str]]:
    for part in textscan.slices(batch, _SLICE_BYTES):
        data, ends = part.data.tobytes(), part.offsets.tolist()
        yield [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


def word_keys(words: list[str]) -> np.ndarray:
    """64-bit hashes of words."""
    column = pa.array(words, pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[: len(words) + 1]
    return textscan.hash_ranges(np.frombuffer(column.buffers()[2], np.uint8), ends[:-1], ends[1:])


@dataclass
class LengthTable:
    """Token counts of frequent words, by ascending word hash."""

    keys: np.ndarray
    lengths: np.ndarray

    def find(self, words: list[str]) -> np.ndarray:
        """Token count of each word, or 0 if the table does not have it."""
        if not len(self.keys) or not words:
            return np.zeros(len(words), np.int32)
        keys = word_keys(words)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.lengths[at], 0)


def frequent_words(documents: DataFrame, pairs: BytePairs, text_col: str = "text", size: int = TABLE_WORDS) -> list[str]:
    """The most frequent words of all documents, by the counts of the tasks in which they are frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        cut: Counter[str] = Counter()
        characters = 0

        def split_pieces() -> None:
            for piece, n in cut.items():
                for word in bare_words(piece):
                    counts[word] += n
            cut.clear()

        total = 0
        for batch in batches:
            for texts in _texts(batch.column(0)):
                for text in texts:
                    for part in pairs.split_special(text)[::2]:
                        cut.update(pieces(part))
                    characters += len(text)
                if len(cut) > _COUNTED_PIECES or characters > _COUNTED_CHARACTERS:
                    split_pieces()
                    characters = 0
                if len(counts) > CACHED_WORDS:  # words this rare so far cannot reach the share by much
                    total = max(total, counts.total())
                    least = REPORTED_SHARE * total
                    counts = Counter({w: n for w, n in counts.items() if n >= least})
        split_pieces()
        total = max(total, counts.total())
        least = max(2, REPORTED_SHARE * total)
        found = {w: n for w, n in counts.items() if n >= least}
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    reported = documents.select(text_col).mapInArrow(count, "word string, n bigint")
    top = reported.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in top.where(F.length("word") <= 64).collect()]


class WordEncoder:
    """Counts the tokens of single words by the vocabulary's merges."""

    def __init__(self, pairs: BytePairs):
        self.spell = pairs.spell
        self.model = BPE(
            vocab=pairs.ids, merges=list(pairs.merges), end_of_word_suffix=pairs.word_end or None, cache_capacity=0
        )

    def length(self, word: str) -> int:
        return len(self.model.tokenize(self.spell(word)))


def length_table(words: list[str], pairs: BytePairs) -> LengthTable:
    """Encode frequent words once, for all workers. Words whose hashes collide are left out."""
    if not words:
        return LengthTable(np.zeros(0, np.uint64), np.zeros(0, np.int32))
    keys, first, copies = np.unique(word_keys(words), return_index=True, return_counts=True)
    encoder = WordEncoder(pairs)
    lengths = np.array([encoder.length(w) for w in words], dtype=np.int32)[first]
    return LengthTable(keys[copies == 1], lengths[copies == 1])


class _Lengths:
    """Token counts of words and of pieces; unknown words are looked up in the table, then encoded."""

    def __init__(self, pairs: BytePairs, table: LengthTable):
        self.pairs, self.table, self.encoder = pairs, table, WordEncoder(pairs)
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def _learn(self, new: list[str]) -> dict[str, int]:
        """Token counts of new pieces."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        split = [bare_words(piece) for piece in new]
        words = self.words
        unknown = list({w for ws in split for w in ws if w not in words})
        for word, length in zip(unknown, self.table.find(unknown).tolist(), strict=True):
            words[word] = length or self.encoder.length(word)
        return {piece: sum(map(words.__getitem__, ws)) for piece, ws in zip(new, split, strict=True)}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string is one token."""
        parts = [self.pairs.split_special(text) for text in texts]
        cut = [[piece for part in ps[::2] for piece in pieces(part)] for ps in parts]
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        known = self.pieces
        new = self._learn(list(set().union(*cut).difference(known)))
        known.update(new)
        totals = [len(ps) // 2 + sum(map(known.__getitem__, c)) for ps, c in zip(parts, cut, strict=True)]
        for piece in new:
            if len(piece) > _LONG_PIECE:
                del known[piece]
        return totals


_WORKERS: dict[tuple[str, int], _Lengths] = {}


def token_counter(pairs: BytePairs, table: LengthTable):
    """A function of a text column that counts its tokens; NULL and empty texts have none."""

    @arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = (pairs.digest, len(table.keys))
        if key not in _WORKERS:
            _WORKERS.clear()
            _WORKERS[key] = _Lengths(pairs, table)
        lengths = _WORKERS[key]
        for batch in batches:
            yield pa.array([n for texts in _texts(batch) for n in lengths.count(texts)], pa.int64())

    return count


def count_tokens(documents: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Documents with a column ``n_tokens`` (numbered if taken); one output row per input row."""
    small_batches(documents)
    pairs = BytePairs(vocabulary)
    table = length_table(frequent_words(documents, pairs, text_col), pairs)
    return documents.withColumn(fresh_name(documents, "n_tokens"), token_counter(pairs, table)(F.col(text_col)))


def document_lengths(spark: SparkSession, sf_dir: str, vocabulary: str | None = None, max_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )

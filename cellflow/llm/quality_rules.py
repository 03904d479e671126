"""Quality rules: text statistics, fixed base checks, and a learned decision list.

The decision list is learned from labelled documents by sequential covering:
each rule is a conjunction of thresholds, grown on one part of the labelled
rows until it covers rejected documents only, then pruned on the other part.
The rules become one ordered Spark ``CASE`` expression over the statistics,
so applying them costs nothing beyond computing the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from cellflow.llm import textscan
from cellflow.llm.frames import fresh_name, small_batches

STATISTICS = {
    "n_words": "words: runs of anything but white space",
    "word_chars": "characters (code points) in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur twice or more",
    "n_lines": "lines with a word",
    "n_upper": "letters A-Z",
    "n_marks": "characters ! and ?",
    "n_stops": "characters . and ,",
}
_TYPE = StructType([StructField(name, LongType()) for name in STATISTICS])
REPEAT_WINDOW = 8

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = textscan.byte_class((0x41, 0x5A))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
_STOP = np.isin(np.arange(256), np.frombuffer(b".,", np.uint8))
_CHARACTER = ~textscan.byte_class((0x80, 0xBF))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    any_copy, later_copy = np.zeros((2, len(keys)), dtype=bool)
    later_copy[order[1:]] = same
    any_copy[order[1:]] = same
    any_copy[order[:-1]] |= same
    return any_copy, later_copy


def text_statistics(texts: textscan.Texts) -> np.ndarray:
    """One row of STATISTICS for each document."""
    data, n = texts.data, len(texts)
    words = textscan.scan_words(texts, textscan.NON_SPACE)
    out = np.zeros((n, len(STATISTICS)), dtype=np.int64)

    def count(flags: np.ndarray) -> np.ndarray:
        return textscan.sums(flags, texts.offsets)

    out[:, 0] = np.diff(words.bounds)
    out[:, 1] = np.diff(texts.offsets) - count(~(_CHARACTER & textscan.NON_SPACE)[data])
    out[:, 2] = count(_SYMBOL[data])

    lines = textscan.scan_words(texts, ~textscan.byte_class((0x0A, 0x0A)))
    wordy = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owners = textscan.mix(lines.owners().astype(np.uint64) + np.uint64(1))
    _, later = _repeats((lines.hashes ^ owners)[wordy])
    flags = np.zeros(len(wordy), dtype=bool)
    flags[np.flatnonzero(wordy)[later]] = True
    out[:, 3] = textscan.sums(flags, lines.bounds)
    out[:, 5] = textscan.sums(wordy, lines.bounds)

    at = textscan.whole_windows(words.bounds, REPEAT_WINDOW)
    keys = textscan.window_hashes(words.hashes, REPEAT_WINDOW)[at]
    keys ^= textscan.mix(words.owners()[at].astype(np.uint64) + np.uint64(1))
    twice, _ = _repeats(keys)
    out[:, 4] = textscan.sums(textscan.covered(at[twice], REPEAT_WINDOW, len(words.starts)), words.bounds)

    out[:, 6] = count(_UPPER[data])
    out[:, 7] = count(_MARK[data])
    out[:, 8] = count(_STOP[data])
    return out


@arrow_udf(_TYPE)
def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        parts = [text_statistics(t) for t in textscan.slices(batch)]
        rows = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), np.int64)
        yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=list(STATISTICS))


def quality_statistics(text: Column | str) -> Column:
    """Struct of STATISTICS of a text; NULL and empty texts have none of anything (all zero)."""
    return _statistics(text)


def fails_base_checks(stats: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them in repeated 8-word windows."""
    n = stats["n_words"]
    return (n < min_words) | (100 * stats["n_repeat_words"] > max_repeat_percent * n)


def _ratio(top: Column, bottom: Column) -> Column:
    return top.cast("double") / F.greatest(bottom, F.lit(1))


#: what the learned thresholds compare, as expressions over the statistics
FEATURES = {
    "words": lambda s: s["n_words"].cast("double"),
    "chars_per_word": lambda s: _ratio(s["word_chars"], s["n_words"]),
    "symbols_per_word": lambda s: _ratio(s["n_symbols"], s["n_words"]),
    "duplicate_line_share": lambda s: _ratio(s["n_dup_lines"], s["n_lines"]),
    "repeated_word_share": lambda s: _ratio(s["n_repeat_words"], s["n_words"]),
    "upper_case_share": lambda s: _ratio(s["n_upper"], s["word_chars"]),
    "marks_per_word": lambda s: _ratio(s["n_marks"], s["n_words"]),
    "stops_per_word": lambda s: _ratio(s["n_stops"], s["n_words"]),
}


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` or, if not ``above``, ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x >= self.threshold if self.above else x < self.threshold

    def column(self, stats: Column) -> Column:
        x = FEATURES[self.feature](stats)
        return x >= self.threshold if self.above else x < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; the first whose conditions all hold rejects a document, and without one it is kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def rejecting_rule(self, stats: Column) -> Column:
        """Number of the rule that rejects (from 1), or 0."""
        out = None
        for number, rule in enumerate(self.rules, 1):
            test = F.lit(True)
            for condition in rule:
                test = test & condition.column(stats)
            out = F.when(test, number) if out is None else out.when(test, number)
        return F.lit(0) if out is None else out.otherwise(0)

    def __str__(self) -> str:
        return "\n".join(f"{i}. reject if " + " and ".join(map(str, r)) for i, r in enumerate(self.rules, 1)) or "keep all"


def _covers(rule: Sequence[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, dtype=bool)
    for condition in rule:
        hit &= condition.holds(values)
    return hit


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> list[Condition]:
    """Add the threshold with the highest information gain until only rejected documents are covered."""
    rule: list[Condition] = []
    hit = np.ones(len(bad), dtype=bool)
    while len(rule) < max_conditions and (hit & ~bad).any():
        p0, n0 = int((hit & bad).sum()), int((hit & ~bad).sum())
        best, gain = None, 1e-9
        for name, x in values.items():
            seen, target = x[hit], bad[hit]
            order = np.argsort(seen, kind="stable")
            ordered, positives = seen[order], np.cumsum(target[order])
            cut = np.flatnonzero(ordered[1:] > ordered[:-1]) + 1
            if not len(cut):
                continue
            below = positives[cut - 1].astype(float)
            for above, p, size in ((False, below, cut), (True, p0 - below, len(ordered) - cut)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    score = np.where(p > 0, p * (np.log2(p / size) - np.log2(p0 / (p0 + n0))), 0)
                k = int(np.argmax(score))
                if score[k] > gain:
                    best, gain = Condition(name, above, float((ordered[cut[k]] + ordered[cut[k] - 1]) / 2)), score[k]
        if best is None:
            break
        rule.append(best)
        hit &= best.holds(values)
    return rule


def learn_decision_list(
    values: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.9,
    min_support: int = 3,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> DecisionList:
    """Sequential covering over labelled rows; every third row prunes and the others grow.

    A rule is accepted only if at least ``min_precision`` of the labelled rows
    it newly covers, in both parts, are to be rejected: clean documents matter
    more than the last bad one. Without such a rule the list is empty and keeps all.
    """
    bad = np.asarray(bad, dtype=bool)
    part = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), dtype=bool)
    rules: list[tuple[Condition, ...]] = []

    def pick(mask: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        return {k: v[mask] for k, v in values.items()}, bad[mask]

    def worth(rule: Sequence[Condition], rows: dict[str, np.ndarray], target: np.ndarray) -> float:
        hit = _covers(rule, rows, len(target))
        return (int((hit & target).sum()) - int((hit & ~target).sum())) / max(1, int(hit.sum()))

    while len(rules) < max_rules and (left & ~part & bad).any():
        rule = _grow(*pick(left & ~part), max_conditions)
        if not rule:
            break
        test_rows, test_bad = pick(left & part)
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        rule = max(shorter, key=lambda r: (worth(r, test_rows, test_bad), -len(r)))
        hit = _covers(rule, values, len(bad)) & left
        good_enough = all(
            (hit & side & bad).sum() >= min_precision * (hit & side).sum() for side in (part, ~part)
        )
        if not good_enough or (hit & bad).sum() < min_support:
            break
        rules.append(tuple(rule))
        left &= ~hit
    return DecisionList(tuple(rules))


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 20_000,
) -> DecisionList:
    """Learn a decision list from the documents that have a label (0: to be rejected).

    At most ``max_labelled`` labelled ids take part, chosen by a hash of the id,
    and as many labelled documents; only their statistics reach the driver.
    Rows with a NULL id, text or label teach nothing.
    """
    small_batches(documents)
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_labelled)
    )
    rows = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "id")
        .select("id", "label", quality_statistics("text").alias("s"))
        .where(~fails_base_checks(F.col("s")))
        .select("id", "label", *(f(F.col("s")).alias(name) for name, f in FEATURES.items()))
        .orderBy(F.xxhash64("id"), "id", *FEATURES, "label")
        .limit(max_labelled)
        .toPandas()
    )
    return learn_decision_list({k: rows[k].to_numpy(float) for k in FEATURES}, (rows["label"] == 0).to_numpy())


def judge_quality(documents: DataFrame, rules: DecisionList, text_col: str = "text") -> DataFrame:
    """Documents with a struct column ``quality`` (numbered if taken): the statistics, base_failed, rule, kept.

    Every input row gives one output row. A NULL or empty text has no words and fails the base checks.
    """
    small_batches(documents)
    name = fresh_name(documents, "quality")
    out = documents.withColumn(name, quality_statistics(F.col(text_col)))
    stats = F.col(name)
    failed, rule = fails_base_checks(stats), rules.rejecting_rule(stats)
    return out.withColumn(
        name,
        stats.withField("base_failed", failed).withField("rule", rule).withField("kept", ~failed & (rule == 0)),
    )


def keep_good_documents(documents: DataFrame, rules: DecisionList, text_col: str = "text") -> DataFrame:
    """The documents that pass the base checks and every learned rule, with their own columns."""
    name = fresh_name(documents, "quality")
    return judge_quality(documents, rules, text_col).where(F.col(name)["kept"]).select(*documents.columns)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labels table."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = fit_quality_rules(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    judged = judge_quality(documents.select("doc_id", "text"), rules)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
    return judged.select("doc_id", *(F.col("quality")[n].alias(n) for n in names))

"""Secret scans with linking of multipart credentials.

Three kinds of secret are reported wherever they stand: assignments to names
such as ``password`` or ``api_key``, access identifiers, and long hexadecimal
strings. Weaker signs (a user or client name, a key or pass phrase under a
vague name, a service address) mean little alone. They are reported only if the
other two parts of a credential stand within reach in the same document, which
an interval join over the positions of all parts decides.

Only DataFrame functions are used. Positions are counted in characters from 0;
ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.frames import fresh_name

#: secrets reported on their own, in the order in which kinds are listed
BASE_PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}",
}
#: parts of a credential that need the two others nearby
PART_PATTERNS = {
    "identifier": r"""\b(?i:user|username|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "key": r"""\b(?i:pass|pwd|key|credential|auth)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}""",
    "endpoint": r"""\b(?i:https?|ftp|s3|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\s"'<>]+""",
}
#: which part of a credential the base kinds can be
BASE_ROLES = {"assign": "key", "access": "identifier"}
KINDS = [*BASE_PATTERNS, *PART_PATTERNS]
#: characters between parts of one credential
REACH = 400
_BLOCK = 256


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)


def _with_matches(df: DataFrame, text: str, patterns: dict[str, str], names: dict[str, str]) -> DataFrame:
    """Add, for each kind, an array of (start, end, match) of all matches, leftmost first and without overlap.

    The text between matches and the matches themselves give the positions as
    running sums. These are taken in blocks, so that a text with very many
    matches costs far less than the square of their number.
    """
    pieces = {k: fresh_name(df, f"{n}_pieces") for k, n in names.items()}
    sizes = {k: fresh_name(df, f"{n}_sizes") for k, n in names.items()}
    blocks = {k: fresh_name(df, f"{n}_blocks") for k, n in names.items()}
    df = df.withColumns(
        {names[k]: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()}
        | {pieces[k]: F.split(F.col(text), p, -1) for k, p in patterns.items()}
    )

    def sized(kind: str) -> Column:
        def one(_: Column, i: Column) -> Column:
            before = F.when(i > 0, F.length(F.get(names[kind], i - 1))).otherwise(0)
            return (F.length(F.get(pieces[kind], i)) + before).cast("bigint")

        return F.transform(names[kind], one)

    def summed(kind: str) -> Column:
        every = F.sequence(F.lit(0), F.floor(F.size(sizes[kind]) / _BLOCK).cast("int"))
        return F.transform(every, lambda b: _total(F.slice(sizes[kind], b * _BLOCK + 1, _BLOCK)))

    df = df.withColumns({sizes[k]: sized(k) for k in patterns})
    df = df.withColumns({blocks[k]: summed(k) for k in patterns})

    def located(kind: str) -> Column:
        def one(match: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            start = _total(F.slice(blocks[kind], F.lit(1), block)) + _total(
                F.slice(sizes[kind], block * _BLOCK + 1, i - block * _BLOCK + 1)
            )
            return F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match"))

        return F.transform(names[kind], one)

    df = df.withColumns({names[k]: located(k) for k in patterns})
    return df.drop(*pieces.values(), *sizes.values(), *blocks.values())


def _qualifies(kind: str, match: Column) -> Column:
    """Length rules that are checked after a match has used up its text."""
    if kind == "assign":
        return F.length(F.regexp_extract(match, BASE_PATTERNS["assign"], 2)) >= 6
    if kind == "access":
        return F.length(match) >= 20
    return F.lit(True)


def _linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Parts (key, kind, role, start, end) that have both other roles within reach of their start.

    Positions fall into buckets as wide as the reach, so each part looks into
    three buckets. The smallest and largest start of each role in a bucket
    are enough to tell whether one is near, whatever the number of parts.
    """
    here = F.floor(F.col("start") / reach)
    # the nearest start before and after any point of a neighbouring bucket is that bucket's largest or smallest
    edges = parts.groupBy("key", "role", here.alias("bucket")).agg(F.min("start").alias("low"), F.max("start").alias("high"))
    edges = edges.select("key", F.col("role").alias("other"), F.explode(F.sequence(F.col("bucket") - 1, F.col("bucket") + 1)).alias("bucket"), "low", "high")
    near = parts.withColumn("bucket", here).join(edges, ["key", "bucket"]).where(
        (F.col("role") != F.col("other"))
        & (
            (F.abs(F.col("low") - F.col("start")) <= reach)
            | (F.abs(F.col("high") - F.col("start")) <= reach)
        )
    )
    return near.groupBy("key", "kind", "start", "end").agg(F.count_distinct("other").alias("n")).where("n = 2").drop("n")


def find_secrets(documents: DataFrame, text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Documents with a column ``secrets`` (numbered if taken): an array of (start, rank, end, kind).

    ``rank`` is the kind's place in KINDS; spans are ordered by start, then
    rank. Every input row gives one output row. NULL and empty texts have no
    spans. Rows with equal texts get equal spans.
    """
    out = fresh_name(documents, "secrets")
    text, key = fresh_name(documents, "scanned_text"), fresh_name(documents, "text_digest")
    names = {k: fresh_name(documents, f"found_{k}") for k in KINDS}
    scanned = documents.withColumn(text, F.coalesce(F.col(text_col), F.lit("")))
    scanned = _with_matches(scanned, text, BASE_PATTERNS | PART_PATTERNS, names)

    def spans(kind: str) -> Column:
        found = F.filter(names[kind], lambda s: _qualifies(kind, s["match"]))
        rank = KINDS.index(kind)
        return F.transform(
            found, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind"))
        )

    parts = fresh_name(documents, "weak_parts")
    scanned = scanned.withColumns(
        {
            out: F.concat(*(spans(k) for k in BASE_PATTERNS)),
            parts: F.concat(*(spans(k) for k in PART_PATTERNS)),
            key: F.sha2(F.col(text).cast("binary"), 256),
        }
    ).drop(text, *names.values())

    roles = F.create_map(*(F.lit(x) for pair in (BASE_ROLES | {k: k for k in PART_PATTERNS}).items() for x in pair))
    exploded = (
        # the outer form: a filter on the arrays themselves would repeat the scan
        scanned.select(F.col(key).alias("key"), F.explode_outer(F.concat(out, parts)).alias("s"))
        .select("key", "s.start", "s.end", "s.kind", roles[F.col("s.kind")].alias("role"))
        .where(F.col("role").isNotNull())
        .distinct()
    )
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    linked = (
        _linked_parts(exploded, reach)
        .where(F.col("kind").isin(*PART_PATTERNS))
        .groupBy(F.col("key").alias(key))
        .agg(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")).alias(parts))
    )
    joined = scanned.drop(parts).join(linked, key, "left")
    every = F.concat(F.col(out), F.coalesce(F.col(parts), F.array().cast(linked.schema[parts].dataType)))
    return joined.withColumn(out, F.array_sort(every)).select(*documents.columns, out)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the secrets of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    s = F.col("secrets")
    base = F.filter(s, lambda x: x["rank"] < len(BASE_PATTERNS))

    def count(kind: str) -> Column:
        return F.size(F.filter(s, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(documents).select(
        "doc_id",
        *map(count, BASE_PATTERNS),
        F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"),
        spans_text(s).alias("spans"),
    )

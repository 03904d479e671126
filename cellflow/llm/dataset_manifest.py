"""A Merkle manifest of a dataset, and proofs that single documents belong to it.

Every document is a leaf: the SHA-256 digest of its fields. The leaves of one
group, in order, are paired and hashed until one digest is left, and so are the
digests of the groups. The last one, the root, stands for the whole dataset.

The manifest is a store of records, digest -> children, with up to 256 children
each: equal parts of the dataset are one record, and a record can be checked
against its own name. A request for a leaf starts at the root and follows the
digits of the leaf's rank from record to record. At each it collects the
digests beside its way; these, from the leaf up, are the proof.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.frames import stored

#: a record spans this many levels of pairs, so it has up to 2**LEVELS children
LEVELS = 8
_SLICE_BITS = 33  # monotonically_increasing_id: the partition stands above the row number


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields: ``-`` for NULL, else the value's length in UTF-8 bytes, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _ranked(df: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """``df`` with ``rank``, the row's place within its tree, and ``height``, the levels of pairs above it.

    Rows are sorted over the whole cluster once, and written, so that every later
    read sees the same places. A tree may be spread over all tasks.
    """
    rows = df.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), name)
    piece = F.shiftright("at", _SLICE_BITS).alias("slice")
    pieces = rows.groupBy(tree, piece).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    ahead = Window.partitionBy(tree).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.partitionBy(tree))
    pieces = pieces.select(
        tree,
        "slice",
        (F.coalesce(F.sum("n").over(ahead), F.lit(0)) - F.col("first")).alias("shift"),
        F.when(total > 1, F.length(F.bin(total - 1))).otherwise(0).alias("height"),
    )
    placed = rows.withColumn("slice", piece).join(pieces, [tree, "slice"])
    return placed.withColumn("rank", F.col("at") + F.col("shift")).drop("at", "slice", "shift")


def _levels(children: Column, height: Column) -> Column:
    """The children, their parents, and so on up to the record's own digest: an array of ``height`` + 1 arrays."""

    def parents(below: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.transform(
            pairs, lambda i: F.sha2(F.concat(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(""))), 256)
        )

    steps = F.slice(F.sequence(F.lit(0), height), F.lit(2), height)
    return F.aggregate(steps, F.array(children), lambda found, _: F.concat(found, F.array(parents(F.element_at(found, -1)))))


def _way(levels: Column, digit: Column, height: Column) -> Column:
    """What lies beside the way from the record's top to child ``digit``, from the top down."""
    down = F.reverse(F.slice(F.sequence(F.lit(0), height), F.lit(1), height))

    def beside(level: Column) -> Column:
        place = F.call_function("shiftright", digit, level)
        other = F.get(F.get(levels, level), place.bitwiseXOR(F.lit(1)))
        return F.struct((place % 2 == 1).alias("left"), other.alias("digest"))

    return F.transform(down, beside)


@dataclass
class Forest:
    """Trees over ranked leaves: for each round of records, (tree, rank, rest, digest, height, children)."""

    rounds: list[DataFrame]

    def tops(self) -> DataFrame:
        """Rows (tree, digest, top): the digest of each tree, and the round that its highest record is of."""
        return _union([r.where("rest = 0").select("tree", "digest", F.lit(i).alias("top")) for i, r in enumerate(self.rounds)])

    def records(self, at: int) -> DataFrame:
        """The records of a round by their digests; equal ones are one."""
        return self.rounds[at].groupBy("digest").agg(F.first("height").alias("height"), F.first("children").alias("children"))

    def lowest(self, roots: DataFrame) -> DataFrame:
        """Follow all ways from ``roots`` (tree, digest, top, way, ...) to the records above the leaves."""
        extra = [c for c in roots.columns if c not in ("digest", "top", "way")]
        asked = roots.withColumn("rank", F.lit(0).cast("bigint"))
        for at in range(len(self.rounds) - 1, 0, -1):
            found = asked.where(F.col("top") == at).join(self.records(at), "digest")
            steps = _with(
                _levels(F.col("children"), F.col("height")),
                lambda levels: F.transform(
                    "children",
                    lambda child, i: F.struct(
                        child.alias("digest"), i.alias("digit"), _way(levels, i, F.col("height")).alias("step")
                    ),
                ),
            )
            found = found.select(*extra, "rank", "way", F.explode(steps).alias("s")).select(
                *extra,
                F.col("s.digest").alias("digest"),
                F.lit(at - 1).alias("top"),
                F.concat("way", "s.step").alias("way"),
                (F.col("rank") * (1 << LEVELS) + F.col("s.digit")).alias("rank"),
            )
            asked = asked.where(F.col("top") < at).select(*found.columns).union(found)
        return asked.drop("top")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def build_forest(leaves: DataFrame) -> Forest:
    """Store the records over leaves (tree, rank, height, digest), one round for every 8 levels of pairs."""
    nodes, rounds = leaves.withColumnRenamed("height", "rest"), []
    while True:
        family = nodes.groupBy("tree", F.shiftright("rank", LEVELS).alias("rank"), "rest").agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("children")
        )
        height = F.least(F.col("rest"), F.lit(LEVELS))
        family = family.withColumns({"height": height, "children": F.col("children.digest")})
        digest = F.element_at(_levels(F.col("children"), F.col("height")), -1)[0]
        rounds.append(
            stored(
                family.select("tree", "rank", (F.col("rest") - F.col("height")).alias("rest"), digest.alias("digest"), "height", "children"),
                "manifest-records",
            )
        )
        nodes = rounds[-1].where("rest > 0").select("tree", "rank", "rest", "digest")
        if nodes.isEmpty():
            return Forest(rounds)


def prove_documents(
    documents: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "lang", presented: Column | None = None
) -> DataFrame:
    """Build the manifest of ``documents`` and check every document against it.

    Groups are ordered by their text, documents within one by id; NULLs come
    first, and rows with the same id are ordered by their digests. ``presented``
    is the leaf digest of the copy to be checked, by default the document's own.

    Rows (id, leaf, subroot, root, proof, folded_root, verified), one for each
    document: ``proof`` lists the digests beside the way from the leaf to the
    root, ``folded_root`` is what they make of the presented leaf, and
    ``verified`` says that this is the root. NULL fields count as missing and
    differ from empty ones; repeated rows are leaves of their own; an empty
    table gives no rows.
    """
    leaf = leaf_digest(*[F.col(f) for f in fields])
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = documents.select(
        group.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), (leaf if presented is None else presented).alias("presented")
    )
    leaves = _ranked(leaves, "tree", ["id", "digest", "presented"], "manifest-leaves")
    forest = build_forest(leaves.select("tree", "rank", "height", "digest"))

    # the groups' digests are the leaves of one more tree
    groups = forest.tops().select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", "top")
    groups = _ranked(groups, "tree", ["group"], "manifest-groups")
    whole = build_forest(groups.select("tree", "rank", "height", "digest"))
    no_way = F.array().cast("array<struct<left:boolean,digest:string>>")
    start = whole.tops().withColumns({"root": F.col("digest"), "way": no_way})
    asks = groups.select("tree", "rank", F.col("group").alias("id"), "digest", F.col("top").alias("presented"))
    roots = _answer(whole, start, asks).select(
        F.col("id").alias("tree"), "digest", F.col("presented").alias("top"), "way", "root", F.col("digest").alias("subroot")
    )

    found = _answer(forest, stored(roots, "manifest-groups"), leaves)
    proof = F.reverse("way")

    def fold(below: Column, beside: Column) -> Column:
        other = F.coalesce(beside["digest"], F.lit(""))
        return F.sha2(F.when(beside["left"], F.concat(other, below)).otherwise(F.concat(below, other)), 256)

    return found.select(
        "id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.filter(F.transform(proof, lambda s: s["digest"]), lambda d: d.isNotNull()).alias("proof"),
        F.aggregate(proof, F.col("presented"), fold).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _answer(forest: Forest, roots: DataFrame, leaves: DataFrame) -> DataFrame:
    """Every leaf (tree, rank, id, digest, presented) with the columns of its root and its whole way from there."""
    extra = [c for c in roots.columns if c not in ("tree", "digest", "top", "way")]
    # the leaves below one record are asked for together: 256 at most
    digit = F.col("rank").bitwiseAND(F.lit((1 << LEVELS) - 1)).cast("int")
    asks = leaves.groupBy("tree", F.shiftright("rank", LEVELS).alias("rank")).agg(
        F.collect_list(F.struct(digit.alias("digit"), "id", "digest", "presented")).alias("asks")
    )
    found = asks.join(forest.lowest(roots), ["tree", "rank"]).join(forest.records(0), "digest")
    answers = _with(
        _levels(F.col("children"), F.col("height")),
        lambda levels: F.transform(
            "asks", lambda a: F.struct(a.alias("ask"), _way(levels, a["digit"], F.col("height")).alias("step"))
        ),
    )
    return found.select("way", *extra, F.explode(answers).alias("a")).select(
        "a.ask.id", "a.ask.digest", "a.ask.presented", F.concat("way", "a.step").alias("way"), *extra
    )

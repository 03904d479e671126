"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

Conversations are sequences of turns. Sorted as such, those with a common
opening stand together, and the common part of two neighbours tells at which
depth their branches meet. A union-find takes the neighbours from the longest
common part to the shortest: every merge of two components is a branching node.

The sorted sequences are spread over the cluster. Each block of them builds its
own forest. Nodes inside a block are final; those that hold its first or last
sequence may go on in the next block, and are contracted to one item each, an
opening with the totals of what hangs below it. The items of all blocks are
merged in the same way, in ever fewer blocks, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.frames import stored

#: bytes of the digest that stands for a turn
TURN_BYTES = 16
#: openings that one block holds at most: this many, and this many bytes of digests
BLOCK_ITEMS = 50_000
BLOCK_BYTES = 32 << 20

_ITEM = "key binary, sizes array<bigint>, n bigint, low bigint, children bigint, leaves bigint, below bigint, ends string"
_NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, name binary, parent binary"
)
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def number_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Rows (conv_id, place, role, text) with places from 0 by ascending turn.

    NULL turns come first, equal turns are ordered by role and text, and NULL roles and texts become empty.
    """
    rows = conversations.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1
    return rows.select("conv_id", place.alias("place"), "role", "text")


def _short_digest(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value, 256)), 1, TURN_BYTES)


def _sequences(turns: DataFrame) -> DataFrame:
    """One item for each distinct sequence of turns, with the conversations that consist of it."""
    digest = F.substring(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 2 * TURN_BYTES)
    turn = F.when(F.col("place").isNotNull(), F.struct("place", digest.alias("digest"), F.octet_length("text").cast("bigint").alias("size")))
    whole = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    key = F.unhex(F.array_join("turns.digest", ""))
    whole = whole.select("conv_id", key.alias("key"), F.col("turns.size").alias("sizes"))
    whole = stored(whole.withColumn("name", _short_digest(F.col("key"))), "conversation-keys")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of equal conversations stand together in ascending order, and are hashed as they pass by."""
        name, digest, n, low = None, None, 0, 0
        for batch in batches:
            out = []
            for at, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if at != name:
                    if n:
                        out.append((name, n, low, digest.hexdigest()))
                    name, digest, n, low = at, hashlib.sha256(), 0, conv
                digest.update(f",{conv}".encode() if n else str(conv).encode())
                n += 1
            yield _batch(out, "name binary, n bigint, low bigint, ends string")
        if n:
            yield _batch([(name, n, low, digest.hexdigest())], "name binary, n bigint, low bigint, ends string")

    ids = whole.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    ends = ids.mapInArrow(members, "name binary, n bigint, low bigint, ends string")
    keys = whole.groupBy("name").agg(F.first("key").alias("key"), F.first("sizes").alias("sizes"))
    none = F.lit(0).cast("bigint")
    return keys.join(ends, "name").select(
        "key", "sizes", "n", "low", none.alias("children"), none.alias("leaves"), none.alias("below"), "ends"
    )


_ARROW = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), _ARROW[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields]
    )


def _common(a: bytes, b: bytes) -> int:
    """How many first turns two sequences share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN_BYTES
    low, high = 0, n // TURN_BYTES  # the first `low` turns are equal, the first `high` are not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * TURN_BYTES : middle * TURN_BYTES] == b[low * TURN_BYTES : middle * TURN_BYTES]:
            low = middle
        else:
            high = middle
    return low


class _Component:
    """Neighbouring openings that share their first ``depth`` turns, with the totals of the final nodes below."""

    __slots__ = ("key", "sizes", "depth", "n", "low", "children", "leaves", "below", "ends", "waiting", "edge")

    def __init__(self, key: bytes, sizes: list[int], depth: int, edge: bool):
        self.key, self.sizes, self.depth, self.edge = key, sizes, depth, edge
        self.n, self.low, self.children, self.leaves, self.below, self.ends = 0, None, 0, 0, 0, None
        self.waiting: list[int] = []  # rows of final nodes whose parent this is

    def add(self, n: int, low: int, children: int, leaves: int, below: int) -> None:
        self.n += n
        self.low = low if self.low is None else min(self.low, low)
        self.children += children
        self.leaves += leaves
        self.below += below

    def absorb(self, other: _Component) -> None:
        """Take in another part of the same node."""
        if other.n:
            self.add(other.n, other.low, other.children, other.leaves, other.below)
        self.ends = self.ends or other.ends
        if len(other.waiting) > len(self.waiting):
            self.waiting, other.waiting = other.waiting, self.waiting
        self.waiting += other.waiting
        self.edge |= other.edge


def _name(key: bytes, depth: int) -> bytes:
    return hashlib.sha256(key[: depth * TURN_BYTES]).digest()[:TURN_BYTES]


def merge_block(items: list[tuple], last: bool, named: bool) -> tuple[list[list], list[tuple]]:
    """Build the forest of sorted items: rows of final nodes, and the items left for the next round.

    ``last`` says that no other block exists, so all nodes are final. ``named`` nodes carry the digest of
    their opening, by which nodes of earlier rounds find their parents.
    """
    nodes: list[list] = []
    left: list[tuple] = []
    parts = []
    for i, (key, sizes, n, low, children, leaves, below, ends) in enumerate(items):
        part = _Component(key, sizes, len(key) // TURN_BYTES, not last and i in (0, len(items) - 1))
        part.add(n, low, children, leaves, below)
        part.ends = ends
        parts.append(part)

    def close(part: _Component, depth: int) -> int:
        """Emit the node of ``part`` and those above it down to ``depth``; returns what they save."""
        saved, children = part.below, part.children
        for row in part.waiting:
            nodes[row][2] = part.low
        for d in range(part.depth, depth - 1, -1):
            saved += (part.n - 1) * part.sizes[d - 1] if d else 0
            ends = part.ends if d == part.depth and part.ends else _NO_ENDS
            name = _name(part.key, d) if named else None
            nodes.append([part.low, d, part.low, part.n, children, part.leaves or 1, saved, ends, name, None])
            children = 1
        return saved

    def leave(part: _Component) -> None:
        """Hand an unfinished node on; one without totals will be found again where its branches meet."""
        if part.n:
            d = part.depth
            left.append((part.key[: d * TURN_BYTES], part.sizes[:d], part.n, part.low, part.children, part.leaves, part.below, part.ends))
            for row in part.waiting:
                nodes[row][2], nodes[row][9] = None, _name(part.key, d)

    group = list(range(len(parts)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    common = np.array([_common(a[0], b[0]) for a, b in zip(items, items[1:], strict=False)], np.int64)
    for i in np.argsort(-common, kind="stable").tolist():
        depth, a, b = int(common[i]), find(i), find(i + 1)
        sides = [parts[a], parts[b]]
        node = next((s for s in sides if s.depth == depth), None) or _Component(sides[0].key, sides[0].sizes, depth, False)
        for side in sides:
            if side is node:
                continue
            if side.depth == depth:
                node.absorb(side)
                continue
            node.edge |= side.edge
            if side.edge:
                leave(side)
            else:
                saved = close(side, depth + 1)
                node.add(side.n, side.low, 1, side.leaves or 1, saved)
                node.waiting.append(len(nodes) - 1)
        group[b] = a
        parts[a], parts[b] = node, None
    if parts:
        top = parts[find(0)]
        if last:
            close(top, 0)
            nodes[-1][2] = None  # the root
        else:
            leave(top)
    return nodes, left


def _merge_round(items: DataFrame, limit: int, last: bool, named: bool) -> DataFrame:
    """Rows (node, item), one of them NULL: what ``merge_block`` makes of the sorted blocks."""
    names = [f.split(" ")[0] for f in _ITEM.split(", ")]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(block: list[tuple]) -> pa.RecordBatch:
            nodes, left = merge_block(block, last, named)
            nothing = [pa.nulls(len(nodes), pa.struct(_batch([], _ITEM).schema)), pa.nulls(len(left), pa.struct(_batch([], _NODE).schema))]
            return pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([_batch(nodes, _NODE).to_struct_array(), nothing[1]]),
                    pa.concat_arrays([nothing[0], _batch(left, _ITEM).to_struct_array()]),
                ],
                names=["node", "item"],
            )

        block, held = [], 0
        for batch in batches:
            for item in zip(*(batch.column(n).to_pylist() for n in names), strict=True):
                if not last and block and (len(block) >= limit or held + len(item[0]) > BLOCK_BYTES):
                    yield result(block)
                    block, held = [], 0
                block.append(item)
                held += len(item[0])
        if block:
            yield result(block)

    return items.mapInArrow(merge, f"node struct<{_colons(_NODE)}>, item struct<{_colons(_ITEM)}>")


def _colons(schema: str) -> str:
    return ", ".join(f.replace(" ", ":", 1) for f in schema.split(", "))


def prefix_trie(turns: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The nodes of the trie over all conversations, one row each.

    ``turns`` has (conv_id, place, role, text) without NULLs but in ``place``:
    a row without a place adds no turn, so a conversation of such rows alone
    consists of nothing and ends at the root. Ids are integers. Every distinct
    sequence of first turns is a node; its members are the conversations that
    start with it. Further columns are ignored, an empty table has no nodes,
    and repeated rows are repeated turns.

    Returns, for each node, ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (bytes of text that need not be stored or computed again
    in its subtree) and ``ends_sha256`` (digest of the ids that end here).
    """
    items = stored(_sequences(turns), "conversation-items")
    found, named, limit = [], False, block_items
    while True:
        n = items.count()
        last = n <= limit and named
        # equal openings and their continuations stand next to each other; a last, small round needs one task
        spread = items.coalesce(1) if last else items.repartitionByRange("key") if not named else items.repartitionByRange(-(-n // limit), "key")
        merged = stored(_merge_round(spread.sortWithinPartitions("key", "n"), limit, last, named), "trie-nodes")
        found.append(merged.where("node is not null").select("node.*"))
        if last:
            break
        items, named = merged.where("item is not null").select("item.*"), True
        limit *= 2  # so that blocks become fewer even if they leave as much as they took
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.union(more)
    # nodes whose parent went on in other blocks learn its smallest member now
    parents = nodes.where("name is not null").select(F.col("name").alias("parent"), F.col("conv_id").alias("found"))
    late = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("found"))
    columns = [f.split(" ")[0] for f in _NODE.split(", ")][:-2]
    return nodes.where("parent is null").select(*columns).union(late.select(*columns))

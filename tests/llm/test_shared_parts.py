"""Near copies by MinHash, the trie of conversations and the dataset manifest, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from cellflow.llm import conversation_trie, dataset_manifest, minhash, ngram_join, substring_dedup
from cellflow.llm.frames import possible_matches


def _made_up_documents() -> list[tuple]:
    """A few texts with copies of one to six changed words, and odd rows."""
    draw = random.Random(7)
    rows = []
    for _ in range(6):
        words = [f"w{draw.randrange(900)}" for _ in range(draw.choice([8, 40, 120]))]
        for changes in range(7):
            copy = list(words)
            for at in draw.sample(range(len(copy)), min(changes, len(copy))):
                copy[at] = draw.choice(["X", "y", copy[at] + "é"])
            rows.append((len(rows), " ".join(copy)))
    odd = [None, "", " \n", "one", "One", "one two", "two one", "one two three", "same word " * 5_000, "same word " * 6_000]
    return rows + [(100 + i, text) for i, text in enumerate(odd)] + [rows[3]]


def _shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1))))


def _groups_by_all_pairs(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    """(id, number of shingles, smallest linked id) of every row, from comparing all pairs."""
    sets = {i: _shingles(text, size) for i, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return sorted((i, len(sets[i]), root[i]) for i, _ in rows)


def test_near_copies_match_all_pairs(spark):
    rows = _made_up_documents()
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, set_id int")
    found = minhash.near_duplicates(documents).collect()
    assert sorted(map(tuple, found)) == _groups_by_all_pairs(rows, 3, 85)
    assert minhash.near_duplicates(documents.limit(0)).count() == 0


def _copies_around_the_threshold() -> list[tuple]:
    """Made-up copies of three texts: cut short, or with a few words changed to the same few others."""
    draw = random.Random(11)
    rows = []
    for length in (60, 150, 150):
        words = [f"v{draw.randrange(5_000)}" for _ in range(length)]
        for _ in range(50):
            copy = words[draw.randrange(length // 6) : length - draw.randrange(length // 6)]
            for at in draw.sample(range(len(copy) // 10), draw.randrange(4)):
                copy[10 * at] = draw.choice(["p", "q"])
            rows.append((len(rows), " ".join(copy)))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("group_rows", [ngram_join.GROUP_ROWS, 20])
def test_joined_near_copies_match_all_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", group_rows)  # the smaller one deals frequent shingles out over parts
    rows = _made_up_documents() + [(1_000 + i, text) for i, text in _copies_around_the_threshold()]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = found.select("id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == _groups_by_all_pairs(rows, 5, 75)


def test_rows_with_a_match_stay(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, null, id - 10000) AS k")
    keys = rows.where("k % 10 = 0")
    found = possible_matches(rows, "k", keys)
    assert found.where("k % 10 = 0").count() == keys.count()
    assert found.count() < keys.count() + 50
    assert possible_matches(rows, "k", keys.limit(0)).count() == 0


def test_only_texts_that_may_have_near_copies_are_joined(spark, monkeypatch):
    joined = {}

    def recorded(df, key, keys):
        joined.setdefault(key, possible_matches(df, key, keys))
        return joined[key]

    monkeypatch.setattr(ngram_join, "possible_matches", recorded)
    # made-up texts: 300 that have nothing in common, and a near copy of the first
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60))) for i in range(300)]
    rows.append((300, rows[0][1] + " more"))
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    assert found.where("id != component_id").count() == 1
    assert {r.id for r in joined["digest"].collect()} == {0, 300}


def _plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    below: dict[tuple, tuple[int, int, int]] = {}
    for node in sorted(members, key=len, reverse=True):
        children = [below[c] for c in members if c and c[:-1] == node]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (len(children), sum(c[1] for c in children) or 1, own + sum(c[2] for c in children))
    ends = {n: ",".join(str(c) for c in sorted(m) if conversations[c] == n) for n, m in members.items()}
    return [
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), *below[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    ]


@pytest.mark.parametrize("block_items", [conversation_trie.BLOCK_ITEMS, 5])
def test_trie_of_conversations(spark, block_items):
    draw = random.Random(3)
    # invented chats that often start alike, one without turns, one very long
    chats = {c: tuple((draw.choice(["user", ""]), draw.choice(["hi", "", "né"])) for _ in range(draw.randrange(6))) for c in range(60)}
    chats |= {70: (), 71: (("user", "hi"),) * 300}
    rows = [(c, i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)]
    rows += [(c, None, "", "") for c in chats]
    turns = spark.createDataFrame(rows, "conv_id bigint, place int, role string, text string")
    found = conversation_trie.prefix_trie(turns, block_items).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _plain_trie(chats)))
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0


def test_turns_are_numbered_with_nulls_first(spark):
    rows = [(1, 2, "b", None), (1, None, None, "x"), (1, 2, "a", "z"), (2, 5, "a", "")]
    turns = conversation_trie.number_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert sorted(map(tuple, turns.collect())) == [(1, 0, "", "x"), (1, 1, "a", "z"), (1, 2, "b", ""), (2, 0, "a", "")]


def _fold(level: list[str]) -> str:
    while len(level) > 1:
        level = [hashlib.sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return level[0]


@pytest.mark.parametrize("n", [1, 2, 257, 700])
def test_manifest_proofs(spark, n):
    from pyspark.sql import functions as F

    rows = [(i, None if i % 5 == 0 else f"é{i}", [None, "", "a"][i % 3] if n > 1 else "a", "extra") for i in range(n)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, tree string")
    altered = F.when(F.col("doc_id") % 10 == 3, F.lit("0" * 64)).otherwise(dataset_manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    found = dataset_manifest.prove_documents(documents, ["doc_id", "text"], presented=altered).collect()

    def leaf(row: tuple) -> str:
        return hashlib.sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2]).encode()).hexdigest()

    groups = {g: _fold([leaf(r) for r in rows if r[2] == g]) for g in (None, "", "a") if any(r[2] == g for r in rows)}
    root = _fold(list(groups.values()))
    assert len(found) == n
    for r in found:
        assert (r.leaf, r.subroot, r.root) == (leaf(rows[r.id]), groups[rows[r.id][2]], root)
        assert r.verified == (r.id % 10 != 3) == (r.folded_root == root)


def test_manifest_of_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, None, None), (2, "long " * 50_000, "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = dataset_manifest.prove_documents(documents, ["doc_id", "text"])
    assert [r.verified for r in found.collect()] == [True] * 4
    assert dataset_manifest.prove_documents(documents.limit(0), ["doc_id", "text"]).count() == 0


def test_columns_with_clashing_names(spark):
    """Columns named like the operators' own come back as they were."""
    from cellflow.llm import line_dedup, quoted_replies

    extra = ["removal_id", "removal_digest", "kept_id", "kept_digest", "component", "linked_thread", "linked_place"]
    # made-up texts: two equal documents, and a reply that quotes the message before it
    rows = [(i, text, *[f"{c}{i}" for c in extra]) for i, text in enumerate(["a b\nc d\ne f", "a b\nc d\ne f", None])]
    documents = spark.createDataFrame(rows, f"doc_id int, text string, {', '.join(f'{c} string' for c in extra)}")
    assert {tuple(r) for r in ngram_join.keep_one_of_each(documents).collect()} == {rows[0], rows[2]}
    assert {r[0]: tuple(r)[2:] for r in line_dedup.remove_repeated_chunks(documents).select(*documents.columns).collect()} == {r[0]: r[2:] for r in rows}
    chat = [(1, 0, "user", "hello there", *extra), (1, 1, "user", "> hello there\nyes", *extra)]
    turns = spark.createDataFrame(chat, f"conv_id int, turn int, role string, text string, {', '.join(f'{c} string' for c in extra)}")
    found = quoted_replies.link_replies(turns).collect()
    assert {r.turn: (r.reply_to, r.linked_thread) for r in found} == {0: (None, "linked_thread"), 1: (0, "linked_thread")}


def test_contexts_without_a_repeated_string_are_not_sorted(monkeypatch):
    draw = random.Random(3)
    passage, other = (bytes(draw.choices(b"abcdefgh ", k=substring_dedup.LENGTH + 9)) for _ in range(2))
    alike = [b"x" + passage, passage[:150] + other, passage + b"y"]
    assert substring_dedup.sharing(alike) == [0, 2]
    monkeypatch.setattr(substring_dedup, "suffix_order", lambda text: pytest.fail("sorted"))
    rows = pa.RecordBatch.from_pydict({"anchor": [1, 1], "row": [1, 2], "start": [0, 0], "context": sorted(alike[:2])})
    assert sum(len(b) for b in substring_dedup._repeats(iter([rows]))) == 0

"""Every operator for training corpora against a plain version of itself, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellflow.llm import (
    archives,
    bpe,
    bpe_codec,
    credentials,
    decontaminate,
    line_dedup,
    ngram_join,
    quality_rules,
    quoted_replies,
    substring_dedup,
    token_counts,
)
from cellflow.llm.components import connected_components
from cellflow.llm.lyndon import suffix_order

PROSE = " ".join(f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "se", "to") for b in ("n", "rd", "st", "v", "x", "é", "Q"))
#: made-up rows with NULLs, an empty and a very long text, repeated rows, and columns whose names operators use
ROWS = [
    (1, PROSE, "a"),
    (2, PROSE + " end", "a"),
    (2, PROSE + " end", "a"),
    (3, None, None),
    (4, "", "b"),
    (5, " \n\t ", "b"),
    (None, "one two three", "c"),
    (6, "One two THREE", "c"),
    (7, "😀 long " * 20_000, "d"),
    (8, "first line of text\nsecond line\nthird line\n" + PROSE[:150], "e"),
    (9, "first line of text\nsecond line\nthird line\n" + PROSE[:150], "e"),
    (10, "password = 'hunter22' token: ab deadbeefdeadbeefdeadbeef01\nuser=bob https://x.example/y pass: hunter2222", "f"),
]
SCHEMA = "doc_id bigint, text string, secrets string"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_statistics(rows, empty):
    rules = quality_rules.DecisionList(())
    for row in quality_rules.judge_quality(rows, rules).collect():
        text, q = row.text or "", row.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert q.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.keep_good_documents(rows, rules).columns == rows.columns
    assert quality_rules.judge_quality(empty, rules).count() == 0


def test_learned_rules_tell_held_out_rows_apart():
    import numpy as np

    random = np.random.default_rng(5)
    values = {"x": random.random(900), "y": random.random(900)}
    bad = (values["x"] > 0.7) & (values["y"] < 0.5)
    rules = quality_rules.learn_decision_list({k: v[:600] for k, v in values.items()}, bad[:600])
    held_out = {k: v[600:] for k, v in values.items()}
    found = np.zeros(300, bool)
    for rule in rules.rules:
        found |= np.logical_and.reduce([c.holds(held_out) for c in rule])
    assert (found == bad[600:]).mean() > 0.97
    assert quality_rules.learn_decision_list({"x": np.zeros(0)}, np.zeros(0, bool)).rules == ()


def test_benchmark_passages(spark, rows, empty):
    benchmark = spark.createDataFrame([(1, PROSE[:120]), (2, "two Three"), (3, None), (4, ""), (2, "two Three")], "item_id int, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item in benchmark.collect():
        words = word.findall(lower(item.text))
        for i in range(max(len(words) - 12, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item.item_id))
    for block_bytes in (decontaminate.BLOCK_BYTES, 50):
        for row in decontaminate.find_passages(rows, benchmark, block_bytes=block_bytes).collect():
            words, hit, items = word.findall(lower(row.text)), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if (w := tuple(words[i : i + size])) in windows:
                        hit |= set(range(i, i + size))
                        items |= windows[w]
            spans = [i for s in row.passages.spans for i in range(s.start, s.end)]
            assert (row.passages.n_words, spans, set(row.passages.items)) == (len(words), sorted(hit), items)
    assert decontaminate.drop_contaminated(rows, benchmark.limit(0)).count() == len(ROWS)
    assert decontaminate.find_passages(empty, benchmark).count() == 0


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_tokenizers_library(rows, empty):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library, pairs = Tokenizer.from_file(path), bpe.BytePairs(path)
    encoded = bpe_codec.encode_documents(rows, path)
    for row in encoded.withColumn("back", bpe_codec.decoder(pairs)("tokens")).collect():
        assert list(row.tokens) == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    assert bpe_codec.encode_documents(empty, path).count() == 0


def test_token_counts_equal_the_tokenizers_library(rows, empty):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(rows, path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_secret_positions(rows, empty):
    found = {row.doc_id: row.secrets_2 for row in credentials.find_secrets(rows).collect()}
    text = ROWS[-1][1]
    assert [(s.kind, text[s.start : s.end]) for s in found[10]] == [
        ("assign", "password = 'hunter22"),
        ("hex", "deadbeefdeadbeefdeadbeef01"),
        ("identifier", "user=bob"),
        ("endpoint", "https://x.example/y"),
        ("key", "pass: hunter2222"),
    ]
    assert all(not spans for doc_id, spans in found.items() if doc_id != 10)
    assert credentials.find_secrets(empty).count() == 0


def test_repeated_chunks_leave_once(spark, rows, empty):
    passage = "\n".join(f"line {i} of a shared passage" for i in range(40))
    texts = [(1, passage), (2, "own start\n" + passage + "\nown end"), (3, None), (4, ""), (5, "own start")]
    left = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert left[1].text == passage and left[3].text is None and left[4].text == "" and left[5].text == "own start"
    assert left[2].removed_lines > 20 and "own start" in left[2].text and "own end" in left[2].text
    assert line_dedup.remove_repeated_chunks(rows).count() == len(ROWS)
    assert line_dedup.drop_repeated_passages(empty).count() == 0


def test_short_repeated_passages_leave_whatever_surrounds_them(spark):
    texts, expected = [], {}
    for n in range(1, 7):
        for k in range(5):
            words = " ".join(f"w{i}" for i in range(51 if n == 1 else 3))
            passage = "\n".join(f"{n} {k} {i} {words}" for i in range(n))
            for copy in range(2):
                own = [f"{side} of {n} {k} {copy}" for side in ("start", "end")]
                doc_id = 100 * n + 10 * k + copy
                texts.append((doc_id, f"{own[0]}\n{passage}\n{own[1]}"))
                expected[doc_id] = ("\n".join(own), n) if copy else (texts[-1][1], 0)
    texts += [(1000, "same\nsame\nsame\nsame"), (1001, "same\nother"), (1002, "short"), (1003, "short")]
    expected |= {1000: ("same\nsame", 2), 1001: ("same\nother", 0), 1002: ("short", 0), 1003: ("short", 0)}
    found = line_dedup.remove_repeated_chunks(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == expected


def test_near_duplicate_groups(rows, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    found = ngram_join.near_duplicates(rows).collect()
    assert sorted((str(r.id), r.n_shingles) for r in found) == sorted((str(i), len(shingles(t))) for i, t, _ in ROWS)
    groups = {r.id: r.component_id for r in found}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, None: 6, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
    kept = ngram_join.keep_one_of_each(rows)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 7, 8, 10]
    assert ngram_join.near_duplicates(empty).count() == 0


def test_near_copies_of_very_frequent_texts_are_linked(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", 2)  # a few copies are dealt out like very many
    texts = [" ".join(f"w{k}x{i}" for i in range(60)) for k in range(12)]
    copies = [(100 * k + i, text + (" end" if i == 5 else "")) for k, text in enumerate(texts) for i in range(6)]
    found = ngram_join.near_duplicates(spark.createDataFrame(copies, "doc_id int, text string")).collect()
    assert {r.id: r.component_id for r in found} == {i: i // 100 * 100 for i, _ in copies}


def test_one_of_each_group_stays_without_unique_ids(spark):
    texts = [" ".join(f"w{k}x{i}" for i in range(30)) for k in range(5)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (8, texts[4])]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {*rows[1:5], rows[6]} and len(kept) == 5


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(100, 101)], "a bigint, b bigint"))).collect()
    assert sorted((r.node, r.root) for r in found) == [(i, 1) for i in range(1, 61)] + [(100, 100), (101, 100)]


def test_suffix_order():
    for text in (b"", b"a", b"aaaa", b"banana", b"abcabcabc", b"mississippi", bytes(range(50, 0, -1))):
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings_leave_everywhere(rows, empty):
    texts = [(i, (t or "").encode()) for i, t, _ in ROWS]
    counts = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected.append((str(doc_id), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    found = substring_dedup.remove_repeated_strings(rows).collect()
    digest = [(str(r.doc_id), r.unrepeated.n_removed, r.unrepeated.n_spans, hashlib.sha256(r.unrepeated.kept).hexdigest()) for r in found]
    assert sorted(digest) == sorted(expected)
    assert substring_dedup.remove_repeated_strings(empty).count() == 0


def test_quotes_link_replies(spark):
    # an invented thread: the third message answers the first, quoting it within a quote of its own
    thread = [
        ("t", 1, "Shall we meet?\nAt noon."),
        ("t", 2, "> Shall we  meet?\nYes."),
        ("t", 3, ">> At noon.\n> yes.\nGood."),
        ("t", 4, "> never said\nHm."),
        ("t", 5, None),
        (None, 6, "> Yes.\nx"),
    ]
    found = quoted_replies.link_replies(spark.createDataFrame(thread, "conv_id string, turn int, text string")).collect()
    assert {(r.turn, r.text, r.reply_to, r.root, r.depth) for r in found} == {
        (1, "Shall we meet?\nAt noon.", None, 1, 0),
        (2, "Yes.", 1, 1, 1),
        (3, "Good.", 2, 1, 2),
        (4, "Hm.", None, 4, 0),
        (5, None, None, 5, 0),
        (6, "x", None, 6, 0),
    }


def test_quotes_of_repeated_messages_link_to_the_latest(spark):
    # an invented thread in which short messages are repeated
    thread = [
        (1, "Shall we meet?\nThanks."),
        (2, "Thanks."),
        (3, "Yes.\nThanks."),
        (4, "Yes."),
        (5, "Thanks."),
        (6, "> Thanks.\nSure."),
        (7, "> Yes.\n> Thanks.\nFine."),
        (8, "> Shall we meet?\n> Thanks.\nWhere?"),
        (9, "> Shall we meet?\n> Sure.\nBoth."),
    ]
    rows = spark.createDataFrame([("t", *m) for m in thread], "conv_id string, turn int, text string")
    found = {r.turn: r.reply_to for r in quoted_replies.link_replies(rows).collect()}
    assert found == {1: None, 2: None, 3: None, 4: None, 5: None, 6: 5, 7: 3, 8: 1, 9: 6}


def test_deeper_quotes_tell_equal_messages_apart(spark):
    # an invented thread in which two questions get the same answer
    thread = [
        (1, "Is it open?"),
        (2, "Is it far?"),
        (3, "> Is it open?\nNo."),
        (4, "> Is it far?\nNo."),
        (5, ">> Is it open?\n> No.\nA pity."),
        (6, "> No.\nGood."),
        (7, ">>> Is it open?\n>> No.\n> A pity.\nIndeed."),
    ]
    rows = spark.createDataFrame([("t", *m) for m in thread], "conv_id string, turn int, text string")
    found = {r.turn: (r.reply_to, r.root, r.depth) for r in quoted_replies.link_replies(rows).collect()}
    assert found == {1: (None, 1, 0), 2: (None, 2, 0), 3: (1, 1, 1), 4: (2, 2, 1), 5: (3, 1, 2), 6: (4, 2, 2), 7: (5, 1, 3)}


def test_archives_of_both_versions(spark, scratch):
    # made-up captures; the same long payload three times, the earliest in the second file
    page = b"HTTP/1.1 200 OK\r\n\r\n" + b"payload " * 20

    def arc(version, records):
        names = " ".join(archives.FIELDS[version])
        text = f"{version} 0 made-up\n{names}\n".encode()
        out = f"filedesc://a.arc 0.0.0.0 20000101000000 text/plain {len(text)}\n".encode() + text + b"\n"
        for url, date, body in records:
            extra = " 200 - - 0 a.arc" if version == 2 else ""
            out += f"{url} 0.0.0.0 {date} text/html{extra} {len(body)}\n".encode() + body + b"\n"
        return out

    os.mkdir(f"{scratch}/arc")
    with open(f"{scratch}/arc/one.arc", "wb") as file:
        file.write(arc(1, [("http://a/ b", "20010101000000", page), ("http://c/", "20010102000000", b"plain")]))
    with open(f"{scratch}/arc/two.arc", "wb") as file:
        file.write(arc(2, [("http://d/", "20000101000000", page), ("http://e/", "-", page)]))
    archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    found = {r.url: r for r in archives.archive_index(spark, f"{scratch}/warc").collect()}
    assert {u: (r.record_type, r.refers_to_url, r.payload_bytes) for u, r in found.items()} == {
        "http://a/ b": ("revisit", "http://d/", 160),
        "http://c/": ("resource", None, 5),
        "http://d/": ("response", None, 160),
        "http://e/": ("revisit", "http://d/", 160),
    }
    assert {r.payload_digest for u, r in found.items() if u != "http://c/"} == {hashlib.sha256(b"payload " * 20).hexdigest()}
    with pytest.raises(ValueError, match="cut off"):
        list(archives.read_arc(b"http://a/ 0.0.0.0 20010101000000 text/html 99\nshort"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_newest_letters_are_split_as_the_library_does(spark, name):
    """Made-up words with letters, capitals, marks and numbers of recent Unicode versions."""
    import random

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    draw = random.Random(11)
    signs = "aB1 .é\u1c89\U00010d50\U00010d70\U00010d40\U00016ea0\ua7cb\U000105d2\u0307\u0558\u0378ΑΣ\n"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(1, 25))) for _ in range(1500)]
    library = Tokenizer.from_file(path)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    if name.startswith("word"):
        found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, path).collect()}
    else:
        found = {r.doc_id: len(r.tokens) for r in bpe_codec.encode_documents(documents, path).collect()}
    assert [found[i] for i in range(len(texts))] == expected

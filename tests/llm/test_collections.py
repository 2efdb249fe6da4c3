"""Operators that compare rows with each other, against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import benchmark_leaks as leaks
from postpulse.llm import near_duplicates, repeated_passages, top_products
from postpulse.llm.benchmark_leaks import benchmark_leaks, drop_leaks
from postpulse.llm.components import connected_components
from postpulse.llm.token_counts import document_lengths, read_token_blocks
from postpulse.llm.url_filter import judge_pages, page_links, rule_table

DOCS = "doc_id long, text string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _texts(seed, n, words="abcdefghij"):
    """Made-up texts, some of them changed copies of others."""
    draw, texts = random.Random(seed), []
    for _ in range(n):
        words_ = list(draw.choice(texts).split()) if texts and draw.random() < 0.6 else draw.choices(words, k=draw.randrange(60))
        for _ in range(draw.randrange(4)):
            if words_:
                words_[draw.randrange(len(words_))] = draw.choice(words)
        texts.append(" ".join(words_))
    return texts


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 180)] + [(7, 7), (2, 1), (1, 2), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 180)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    texts = [*_texts(8, 150), "One  two", "one two", "one", "", None]
    rows = list(enumerate(texts, 10))
    sets = {i: {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if (w := _words(t and t.lower())) else set()
            for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in product(sets, sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], f"{DOCS}, bands string")
    for block in (1_000_000, 200):  # whole cells, then cells cut into blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        found = near_duplicates.near_duplicates(docs, words=2).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
            i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_copies_of_a_leader_are_sent_out_once(spark, monkeypatch):
    words = [str(i) for i in range(60)]
    texts = [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 200)  # about 20 blocks
    sent, links = [], near_duplicates._links

    def counted(percent, by_leader):
        sent.append(by_leader)
        return links(percent, by_leader)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    assert {r.component_id for r in near_duplicates.near_duplicates(docs, words=2).collect()} == {0}
    assert sent == [True]  # no second round, in which blocks meet each other


def test_one_row_of_each_group_stays(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, text), (2, text + " x"), (None, "a b c d e f"), (None, "g h i j k l"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = sorted(map(tuple, near_duplicates.drop_near_duplicates(docs).collect()), key=repr)
    assert kept == sorted([(1, text), (None, "a b c d e f"), (None, "g h i j k l"), (3, None), (4, "")], key=repr)
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_without_ids(spark):
    texts = [" ".join(map(str, range(start, start + 40))) for start in (0, 100)]
    rows = [(None, texts[0]), (None, texts[0] + " x"), (None, texts[0] + " y"), (None, texts[1]), (5, texts[1] + " x"),
            (5, texts[1] + " y"), (None, texts[1] + " x")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text.split()[0]) for r in kept) == [(0, "0"), (5, "100")]


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    rows = [(i, t) for i, t in enumerate(_texts(5, 200, "ab"))] + [(3, "a b " * 20), (None, "a b " * 9), (None, None), (900, "")]
    first = {}
    for i, text in rows:
        words = _words(text)
        for k in range(len(words) - 12):
            passage = tuple(words[k : k + 13])
            first[passage] = min(first.get(passage, 1e9), 1e9 if i is None else i)
    want = []
    for i, text in rows:
        words, gone = _words(text), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < (1e9 if i is None else i):
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    for size in (200, 1 << 20):  # many slices, then one for each partition
        monkeypatch.setattr(repeated_passages, "SLICE_TEXT", size)
        got = map(tuple, repeated_passages.repeated_passages(docs).collect())
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_top_products_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(2)
    vectors = np.vstack((draw.normal(0, 0.3, (300, 8)), np.ones((9, 8))))  # with ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    whole = np.floor(vectors * 256).astype(int)
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), rows[5]]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    want = []
    for q in range(0, len(rows), 7):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:5]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    for shard in (20_000, 60):
        monkeypatch.setattr(top_products, "SHARD_ROWS", shard)
        got = top_products.top_products(data, F.col("vec_id") % 7 == 0).collect()
        assert sorted(map(tuple, got)) == want
    assert top_products.top_products(data.limit(0), F.lit(True)).count() == 0


def test_divided_trees_equal_brute_force(monkeypatch):
    monkeypatch.setattr(top_products, "LEAF_ROWS", 10)
    draw = np.random.default_rng(3)
    vectors, ids = draw.integers(-9, 9, (400, 3)), draw.permutation(400)  # with many ties
    for factor in (1, 2**27):  # the larger products are beyond exact floating point
        whole = vectors * factor
        found = top_products._Search(whole, ids, whole[:50], ids[:50], np.full(50, -2.0**63), 5)
        scores = whole[:50] @ whole.T
        scores[np.arange(50), np.arange(50)] = np.iinfo(np.int64).min
        best = np.array([np.lexsort((ids, ~row))[:5] for row in scores])
        assert (found.found == ids[best]).all() and (found.scores == np.take_along_axis(scores, best, 1)).all()


def test_benchmark_items_are_found_and_dropped(spark):
    item = " ".join(f"word{i}" for i in range(30))
    near = item.replace("word29", "other")
    rows = [(1, f"before it {item} and after"), (2, f"x {near.upper()} y"), (3, item[:100]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.first_word, r.similarity > 0.9) for r in benchmark_leaks(docs, benchmark).collect())
    assert found == [(1, 7, 2, True), (2, 7, 0, True)]  # of equally similar windows the first
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [3, 4, 5]
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_repeated_items_and_parts_of_the_benchmark_leave_similarities_alone(spark, monkeypatch):
    words = [f"word{i}" for i in range(59)]
    item, near = " ".join(words), " ".join([*words[:30], "other", *words[31:]])
    docs = spark.createDataFrame([(1, f"before {near} after")], DOCS)
    sibling = " ".join([*words[:54], *"a b c d e".split()])  # shares most of its words
    for others in ([], [item.upper()] * 9, [sibling]):
        benchmark = spark.createDataFrame(list(enumerate([item, *others])), "item_id long, text string")
        found = []
        for size in (50_000, 1):
            monkeypatch.setattr(leaks, "ITEMS_AT_ONCE", size)
            found.append({r.item_id: r.similarity for r in benchmark_leaks(docs, benchmark).collect()})
        assert found[0] == found[1] and found[0][0] >= 0.8
        if sibling not in others:
            assert set(found[0]) == set(range(len(others) + 1)) and set(found[0].values()) == {50 / 60}


def test_documents_shorter_than_an_item_and_items_of_few_words(spark):
    words = [f"word{i}" for i in range(59)]
    rows = [(1, " ".join(words[:58])), (2, " ".join(words[:40])), (3, "so Two words, two words"), (4, "two words"), (5, "two"),
            (6, "two  Words end")]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    benchmark = spark.createDataFrame([(7, " ".join(words)), (8, "two words"), (9, "Two Words")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.first_word, round(r.similarity, 2)) for r in benchmark_leaks(docs, benchmark).collect())
    assert found == [(1, 7, 0, 0.98), *((i, item, first, 1.0) for i, first in ((3, 3), (4, 0), (6, 0)) for item in (8, 9))]
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [2, 5]


@pytest.mark.parametrize("lookup_from", [1, 10**9])
def test_fingerprints_within_the_radius_equal_brute_force(monkeypatch, lookup_from):
    monkeypatch.setattr(leaks, "LOOKUP_FROM", lookup_from)
    monkeypatch.setattr(leaks, "PAIRS_AT_ONCE", 100_000)
    draw = np.random.default_rng(4)
    items = draw.integers(0, 256, (2_000, 16), np.uint8)
    items[1] = items[0]
    index = leaks.HammingIndex(items)
    assert len(index.candidates(draw.integers(0, 256, (500, 16), np.uint8))[0]) < 0.01 * 500 * len(items)
    near = np.unpackbits(items[:300], axis=1)
    for i, row in enumerate(near):  # up to 39 changed bits
        row[draw.choice(128, i % 40, replace=False)] ^= 1
    near = np.packbits(near, axis=1)
    distances = np.bitwise_count(near[:, None] ^ items).sum(axis=2, dtype=int)
    assert list(index.within_radius(near)) == [tuple(map(int, pair)) for pair in np.argwhere(distances <= leaks.RADIUS)]


def test_token_files_are_read_by_byte_range(spark, tmp_path):
    tokens = {"a": [1, 2, 9, 9, 3, 9, 4], "b": [], "c": [5] * 20 + [9]}
    for name, ids in tokens.items():
        (tmp_path / f"{name} 1.bin").write_bytes(np.array(ids, "<u2").tobytes())
    blocks = read_token_blocks(spark, str(tmp_path), 6)
    assert sorted((r.file[-7], r.block, len(r.tokens)) for r in blocks.collect()) == [
        ("a", 0, 6), ("a", 1, 6), ("a", 2, 2), *[("c", i, 6) for i in range(7)]]
    got = sorted((r.file[-7], r.document, r.n_tokens, r.ended) for r in document_lengths(blocks, 9).collect())
    assert got == [("a", 0, 2, True), ("a", 1, 0, True), ("a", 2, 1, True), ("a", 3, 1, False), ("c", 0, 20, True)]


def test_documents_of_flat_tokens_across_blocks(spark):
    draw = random.Random(6)
    blocks, want = [], []
    for file in ("a", "b", "c"):
        tokens = [draw.choice([9, 1, 2, 3]) for _ in range(200)] if file != "c" else [1, 2]
        blocks += [(file, i, np.array(tokens[i : i + 7], "<u2").tobytes()) for i in range(0, len(tokens), 7)]
        start = 0
        for document, end in enumerate([i for i, t in enumerate(tokens) if t == 9] + [len(tokens)]):
            if end < len(tokens) or start < end:
                want.append((file, document, start, end - start, end < len(tokens)))
            start = end + 1
    data = spark.createDataFrame([*blocks, ("d", 0, None)], "file string, block long, tokens binary")
    assert sorted(map(tuple, document_lengths(data, 9).collect())) == want


def test_canonical_links_are_resolved_against_the_page(spark):
    page = "https://a.test/x/y/z.html?q=/1#f"
    want = {"http://b.test/c": "http://b.test/c", "//b.test/c": "https://b.test/c", "/c": "https://a.test/c",
            "c?u=http://d": "https://a.test/x/y/c?u=http://d", "?p=2": "https://a.test/x/y/z.html?p=2",
            "./c": "https://a.test/x/y/c", "../c/": "https://a.test/x/c/", "../../../../.c": "https://a.test/.c",
            "#top": None, "mailto:a@b.test": None}
    rows = [(page, f"<link rel=canonical href='{target}'>") for target in want] + [
        ("https://a.test", "<link rel=canonical href=c>"), ("no scheme", "<link rel=canonical href=c>"), (page, None)]
    links = page_links(spark.createDataFrame(rows, "url string, html string")).collect()  # made-up pages
    assert sorted(map(tuple, links)) == sorted(
        [(page, target) for target in want.values() if target] + [("https://a.test", "https://a.test/c")])


def test_blocks_follow_redirects_and_allows_win(spark):
    pages = spark.createDataFrame([
        (1, "http://Bad.example/x?q", ""), (2, "http://mirror.test/a", '<link rel="canonical" href="http://bad.example/x">'),
        (3, "http://old.test/b", None), (4, "http://good.example/ok", ""), (5, None, None), (6, "no scheme", ""),
        (7, "http://both.test/", '<META http-equiv=refresh content="0; url=http://good.example/ok">')],
        "page_id long, url string, html string")  # made-up pages
    rules = rule_table(pages, [("example", "/", "block"), ("good.example", "/", "allow")])
    redirects = spark.createDataFrame([("http://old.test/b", "http://mirror.test/a"), ("http://both.test/", "http://bad.example/y")],
                                      "url string, same_as string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, rules, redirects).collect()}
    assert got == {1: ("bad.example", "/x", "example/", "block"), 2: ("mirror.test", "/a", None, "block"),
                   3: ("old.test", "/b", None, "block"), 4: ("good.example", "/ok", "good.example/", "allow"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("both.test", "/", None, "allow")}

"""Aligned tokens against a plain version that uses the public tokenizers."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from postpulse.llm import token_alignment
from postpulse.llm.common import stored


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_bytes, b_bytes = (x.tokens for x in token_alignment.read_vocabularies(folder))
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(a_bytes[x] for x in a) != b"".join(b_bytes[x] for x in b) or not text or (
                b"".join(a_bytes[x] for x in a) != f" {text}".encode()):
            rows.append((0, 0, "", []))
            continue
        ends = [{sum(len(names[x]) for x in ids[: i + 1]): i for i in range(len(ids))} if len(ids) < 300 else None
                for names, ids in ((a_bytes, a), (b_bytes, b))]
        if None in ends:
            ends = []
            for names, ids in ((a_bytes, a), (b_bytes, b)):
                at, places = 0, {}
                for i, x in enumerate(ids):
                    at += len(names[x])
                    places[at] = i
                ends.append(places)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i2, j2 = ends[0][end] + 1, ends[1][end] + 1
            groups.append(f"{','.join(map(str, a[i:i2]))}|{','.join(map(str, b[j:j2]))}")
            links.append((a[i2 - 1], b[j2 - 1]))
            i, j = i2, j2
        counts.update(links)
        rows.append((len(a), len(b), ";".join(groups), links))
    best: dict = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(n_a, n_b, len(links), groups, len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links)) for n_a, n_b, groups, links in rows]


def test_alignment_equals_a_plain_version(spark):
    draw = random.Random(7)
    words = ["the", "thaninble", "Ouréaux", "don't", "漢字", "😀", "  ", "\n\n", "2026", "A.B", "▁x", "<s>", "<|endoftext|>"]
    texts = [None, "", " ", "one", "one", "a" * 4000, "ﬁ ligature", *(
        " ".join(draw.choice(words) for _ in range(draw.choice([1, 8, 900]))) for _ in range(120))]
    docs = spark.createDataFrame([(i, x, "taken") for i, x in enumerate(texts)], "doc_id int, text string, block string")
    found = token_alignment.align_tokens(docs.repartition(5), *token_alignment.read_vocabularies())
    got = token_alignment.count_links(stored(found, "test")).select(
        "doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(plain_alignment(texts)))
    assert len(got) == len(texts)


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = stored(token_alignment.align_tokens(docs, *token_alignment.read_vocabularies()), "test")
    assert token_alignment.count_links(found).collect() == []


def test_runs_cover_both_lists():
    draw = random.Random(8)
    for _ in range(2000):
        top = draw.randrange(1, 60)
        a, b = (sorted({*draw.sample(range(1, top + 1), draw.randrange(top)), top}) for _ in range(2))
        if draw.random() < 0.3:
            b = a[:]
        cut, i, j = [], 0, 0
        for first, i2, other, j2 in token_alignment.diagonal_runs(np.array(a), np.array(b)):
            assert (first, other) == (i, j)
            cut += a[first:i2] if a[first:i2] == b[other:j2] else [a[i2 - 1]]
            i, j = i2, j2
        assert cut == sorted({*a} & {*b}) and (i, j) == (len(a), len(b))

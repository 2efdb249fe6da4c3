"""Order MinHash fingerprints against a plain version and on made-up edits."""

from __future__ import annotations

import random
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from postpulse.llm.document_fingerprints import (
    DIGITS, ENTRIES, LOOKED_AT, SHINGLE, add_fingerprints, fingerprint, likeness)


def _hash(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (1 << 64) if value >> 63 else value


def plain_fingerprint(text: str) -> str:
    data = text.encode("utf-32-be")
    places = range(1, max(1, len(data) - 4 * SHINGLE + 1) + 1, 4)
    hashes = [(_hash(data[i - 1 : i - 1 + 4 * SHINGLE]), i) for i in places]
    share = 4.0 * ENTRIES * LOOKED_AT / max(1, len(data))
    low = [x for x in hashes if share >= 1 or x[0] <= int((share * 2 - 1) * 2.0**63)]
    seen, entries = defaultdict(int), defaultdict(list)
    for h, i in low if len(low) >= ENTRIES else hashes:
        shingle, n = h >> 24, seen[h >> 24]
        seen[shingle] += 1
        if n:
            shingle = max(shingle, _hash(shingle.to_bytes(8, "little", signed=True), n.to_bytes(4, "little")) >> 24)
        entries[shingle % ENTRIES].append((shingle, i))
    out = []
    for entry in range(ENTRIES):
        two = sorted(sorted(entries[entry])[:2], key=lambda x: x[1])
        ranks = [(x + (1 << 39)) >> 6 for x, _ in two]
        whole = [(entry << 34 | rank) for rank in ranks]
        whole = [x - (1 << 40) if x >> 39 else x for x in whole]
        out.append(f"{_hash(*(x.to_bytes(8, 'little', signed=True) for x in whole)) & 0xFFFF:04x}" if two else "-" * DIGITS)
    return "".join(out)


def test_fingerprints_equal_a_plain_version(spark):
    draw = random.Random(3)
    texts = ["", "a", "short", "a" * 3000, "ab" * 2000, "é漢😀 \n" * 40] + [
        "".join(draw.choice("abcde fgh") for _ in range(draw.choice([5, 30, 300, 5000]))) for _ in range(30)]
    docs = spark.createDataFrame([(i, x, "taken") for i, x in enumerate(texts)], "doc_id int, text string, Fingerprint string")
    got = {r.doc_id: r.fingerprint_ for r in add_fingerprints(docs).collect()}
    assert got == {i: plain_fingerprint(x) for i, x in enumerate(texts)}


def test_likeness_follows_edits_and_order(spark):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(900)]
    text, half = " ".join(words), len(words) // 2
    edits = {
        "same": text, "null": None, "other": " ".join(draw.sample([x[::-1] for x in words], 900)),
        "longer": "An added beginning. " + text, "half": " ".join(words[:half] + [x[::-1] for x in words[half:]]),
        "shuffled": " ".join(" ".join(words[i : i + 9]) for i in draw.sample(range(0, 900, 9), 100))}
    rows = spark.createDataFrame([(k, text, v) for k, v in edits.items()], "edit string, text string, edited string")
    near = dict(rows.select("edit", likeness(fingerprint(F.col("text")), fingerprint(F.col("edited")))).collect())
    assert near["same"] == 1 and near["longer"] > 0.9
    assert near["other"] < 0.2 and near["null"] < 0.2
    assert 0.25 < near["half"] < 0.75
    assert near["shuffled"] < 0.9  # nearly the same shingles in another order
    one = rows.select(likeness(F.lit(None).cast("string"), fingerprint(F.col("text"))).alias("x")).distinct().collect()
    assert [r.x for r in one] == [None]


def test_an_empty_table_stays_empty(spark):
    assert add_fingerprints(spark.createDataFrame([], "text string")).columns == ["text", "fingerprint"]
    assert not add_fingerprints(spark.createDataFrame([], "text string")).count()

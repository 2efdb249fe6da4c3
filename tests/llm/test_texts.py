"""Operators that read one text at a time, against plain versions on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import time
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from postpulse.llm import byte_pairs, language_id, personal_data, secrets
from postpulse.llm.common import fresh_name

DOCS = "doc_id long, text string"


def test_tokens_equal_the_public_library_and_decode(spark):
    ranks = byte_pairs.read_ranks()
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["", " ", "a" * 5000, "ab " * 3000, "<|endoftext|>", "it's  2 é漢😀\n\n x\t"] + [
        "".join(draw.choice("aab  \n'sré1漢😀.,!T\x85") for _ in range(draw.randrange(80))) for _ in range(500)]
    rows = [(i, x) for i, x in enumerate(texts)] + [(None, None), (0, "")]
    got = byte_pairs.token_digests(spark.createDataFrame(rows, DOCS), ranks).collect()
    want = []
    for i, text in rows:
        ids = public.encode_ordinary(text or "")
        want.append((i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_token_ids_round_trip_beside_clashing_columns(spark):
    ranks = byte_pairs.read_ranks()
    docs = spark.createDataFrame([(1, "two words", 7), (2, None, 8)], f"{DOCS}, token_ids int")
    back = byte_pairs.decode_token_ids(byte_pairs.add_token_ids(docs, ranks), ranks, "token_ids_").orderBy("doc_id").collect()
    assert [(r.token_ids, bytes(r.decoded)) for r in back] == [(7, b"two words"), (8, b"")]
    assert fresh_name(docs, "TEXT") == "TEXT_"


PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _personal(text):
    for kind, pattern in PERSONAL.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            doubled = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9)
                              for i, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and max(map(int, found[0].split("."))) < 256
                    or kind == "card" and 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0
                    or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, *found.span()


def test_pattern_spans_equal_plain_patterns():
    draw = random.Random(3)  # made-up texts of parts that nearly are addresses and numbers
    parts = ["a", "b@", "@", ".", "-", "1", "25", "4111111111111111", " ", "+1", "(", "é", "x.y", "192.168.0.1", "_"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(16)))
        assert [tuple(x) for x in personal_data.pattern_spans(text)] == list(_personal(text)), text


def test_classifier_adds_numbers_by_what_stands_around_them(spark):
    texts = ["mail a.b@example.com", "dial +1 (555) 555-0100", "nothing", None, "", "part 12345678"] * 5  # made up
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], DOCS)
    model = personal_data.train_classifier(docs)

    def added(text):
        return [x.kind for x in personal_data.find_spans(text, model)[1]]

    assert added("my phone (555) 555-0100") == ["number"] and added("write joe at example dot com") == ["address"]
    assert added("invoice 12345678") == [] and added("") == []
    rows = {r.doc_id: r for r in personal_data.personal_spans(docs, model).collect()}
    assert (rows[0].n_email, rows[0].spans, rows[3].spans) == (1, "email:5:20", "")
    masked = personal_data.mask_personal_data(docs.withColumn("n_chars", F.length("text"))).where("doc_id = 0").first()
    assert (masked.text, masked.n_chars) == ("mail <email>", 12)


@pytest.mark.parametrize("address", ["max.weber [AT] firma [DOT] de", "max.weber AT firma DOT de", "max.weber(At)firma(Dot)de"])
def test_spelled_out_addresses_in_capitals_are_masked(address):
    text = f"Schreiben Sie an {address}."  # a made-up address
    base, added = personal_data.find_spans(text, personal_data.SpanClassifier({}))
    assert personal_data.mask(text, base + added) == "Schreiben Sie an <address>."


# Made-up sentences and numbers; the accounts are public examples of the format.
PRIVATE = """Call me at 030 1234567 tonight|My social security number: 123-45-6789|Reach Ann on (212) 555 0187, please
Meine Telefonnummer ist 030 1234567|Handy: 0171 2345678|Bitte auf DE89 3704 0044 0532 0130 00 überweisen|Rückruf unter 089/998877 oder 089 998877
Son téléphone est le 06 12 34 56 78|Joindre Paul au 01 23 45 67 89|Le compte FR14 2004 1010 0505 0001 3M02 606 est ouvert
Mi teléfono es 612 345 678|Su móvil: 698 765 432|Escriba a ana (at) correo (dot) es|Cuenta ES9121000418450200051332""".replace("\n", "|").split("|")
HARMLESS = """The total was 1234567 units|Invoice 2024 001 337 is paid|See page 1234567|It cost $ 1 234 567 last year
Rechnung 4711 0815 22 ist bezahlt|Artikelnummer 9988776|Im Jahr 2023 2024 2025 gab es Regen|Facture 2024 001 337|Le prix est 1 234 567 euros
Pedido 1234567 enviado|DE88 3704 0044 0532 0130 00x|Capítulo 12 y 13""".replace("\n", "|").split("|")


def test_personal_data_in_four_languages(spark, data_root):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(PRIVATE + HARMLESS)], "doc_id long, text string")
    corpus = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for classifier in (personal_data.SpanClassifier({}), personal_data.train_classifier(corpus)):
        found = {r.doc_id for r in personal_data.personal_spans(docs, classifier).collect() if r.spans}
        assert len(found & set(range(len(PRIVATE)))) >= 0.9 * len(PRIVATE)
        assert len(found - set(range(len(PRIVATE)))) <= 0.1 * len(HARMLESS)
    assert personal_data.personal_spans(docs.limit(0), classifier).count() == 0


SECRET = {"assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
          "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def _secrets(text):
    found = []
    for order, (kind, pattern) in enumerate(SECRET.items()):
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x for *_, x in sorted(found))


def test_secrets_equal_plain_patterns(spark):
    draw = random.Random(4)  # made-up texts of parts that nearly are credentials
    parts = ["token", "Secret", "api_key", "=", ": ", '"', " ", "AKIA", "ABCDEFGH12", "abcdef0123456789", "0a", "é😀", "\n"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randrange(14)))) for i in range(3000)] + [(None, None)]
    ratios = secrets.train_ratios(spark.createDataFrame([], "value string, random boolean"))
    for row, (_, text) in zip(secrets.find_secrets(spark.createDataFrame(rows, DOCS).coalesce(1), ratios).collect(), rows):
        assert row.base_sha256 == hashlib.sha256(_secrets(text or "").encode()).hexdigest(), text


def test_character_models_tell_random_strings_from_names(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    ratios = secrets.train_ratios(secrets.labelled_strings(docs))
    texts = ["use kD83hf7GhsKq0pLmZ92xQw1", "call get_the_erened_other_in_v2", "12345678901234567890123", "-" * 40]  # made up
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS), ratios).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["random:4:27", "", "", ""]


def test_random_letters_and_keys_behind_paths_are_found(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    ratios = secrets.train_ratios(secrets.labelled_strings(docs))
    draw = random.Random(5)  # made-up keys and names
    signs = string.ascii_letters + string.digits
    words = [r.word for r in docs.select(F.explode(F.regexp_extract_all("text", F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
             .distinct().orderBy("word").limit(2000).collect()]
    rows = []
    for _ in range(300):
        key, path = "".join(draw.choices(signs, k=20)), "/".join(draw.choices(words, k=4))
        rows += [("letters", "".join(draw.choices(string.ascii_letters, k=20))), ("key", key), ("path", f"{path}/{key}"),
                 ("name", "_".join(draw.choices(words, k=6))), ("name", f"{path}/archive/2024-01-15/20240115123456789012")]
    found = Counter()
    texts = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)], DOCS)
    for row in secrets.find_secrets(texts, ratios).collect():
        found[rows[row.doc_id][0]] += row.spans.startswith("random:0:")
    assert min(found["letters"], found["key"], found["path"]) >= 294 and found["name"] == 0, found


def test_language_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    rows = language_id.document_languages(spark, folder).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 200
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("text", [None, "", "12 34 !?"])
def test_text_without_letters_has_no_language(spark, text):
    docs = spark.createDataFrame([(1, text, "en")], f"{DOCS}, lang string")
    model = language_id.LanguageModel(["de", "en"])
    assert tuple(docs.select(language_id.detect_language(docs, model)).first()[0]) == ("und", 0.0)
    assert language_id.train_language_model(docs.limit(0), F.lit(True)).languages == ["und"]


@pytest.mark.parametrize("labelled", [[], [5]])  # document 5 is held out
def test_texts_with_letters_stay_where_no_language_can_be_learned(spark, labelled):
    texts = ["some words", None, "ein Satz", "12 34 !?", "", "é"]
    rows = [(i, x, "en" if i in labelled else None) for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string")
    assert [r.doc_id for r in docs.where(language_id.held_out()).collect()] == [5]
    assert sorted(r.doc_id for r in language_id.keep_known_languages(docs).collect()) == [0, 2, 5]


def test_odd_long_texts_take_time_in_proportion(spark, data_root):
    """Made-up texts that are slow or fail where spans are compared pairwise or cut out by place."""
    addresses = "".join(f"a{i}@made.example 5551{i:06} " for i in range(50_000))
    draw = random.Random(11)
    image = "".join(draw.choices(string.ascii_letters + string.digits, k=1_000_000))
    zeros = "0" * 5_000 + "1.2.3.4"
    docs = spark.createDataFrame([(1, addresses), (2, zeros), (3, "0.0.0.0 and 256.1.1.1")], DOCS)
    started = time.monotonic()
    found = {r.doc_id: r for r in personal_data.personal_spans(docs, personal_data.SpanClassifier({})).collect()}
    assert (found[1].n_email, found[2].n_ip, found[3].n_ip) == (50_000, 1, 1)
    assert time.monotonic() - started < 60
    keys = "".join(f"token={i:08} " for i in range(50_000))
    known = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    ratios = secrets.train_ratios(secrets.labelled_strings(known))
    docs = spark.createDataFrame([(1, keys), (2, image), (3, "")], DOCS)
    started = time.monotonic()
    rows = {r.doc_id: r for r in secrets.find_secrets(docs, ratios).collect()}
    assert rows[1].n_assign == 50_000 and rows[1].spans.endswith("assign:749985:749999")
    assert rows[2].spans == "random:0:1000000" and rows[3].spans == ""
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("find", [lambda x: personal_data.personal_spans(x, personal_data.train_classifier(x)),
                                  lambda x: secrets.find_secrets(x, secrets.train_ratios(secrets.labelled_strings(x)))])
def test_empty_tables_have_no_spans(spark, find):
    assert find(spark.createDataFrame([], DOCS)).collect() == []


def test_language_model_learns_a_fixed_number_of_different_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 5)
    taught = []
    monkeypatch.setattr(language_id.LanguageModel, "train", lambda model, segments, labels: taught.extend(labels.tolist()))
    rows = [("ein Text", "de")] * 300 + [(f"text {i}", "en") for i in range(300)] + [("zwei", "de")]
    language_id.train_language_model(spark.createDataFrame(rows, "text string, lang string"), F.lit(True))
    assert (taught.count(0), taught.count(1)) == (2, 5)

"""Personal data in texts: exact patterns, and a classifier taught by labelers that vote."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import read, slices

#: Kinds of spans in the order they are listed. Patterns find the first four, and the
#: classifier the others: bank accounts, numbers in no such format, and addresses spelled out
#: in words.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "iban", "number", "address")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w.+-])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w-])")
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
_ADDRESS = re.compile(r"(?i)(?<!\w)[a-z0-9._%+-]{1,64}(?: at | ?[(\[]at[)\]] ?)[a-z0-9-]{1,63}(?: dot | ?[(\[]dot[)\]] ?)[a-z]{2,12}(?!\w)")

#: Words before a span that speak for personal data, and against it: English, German, French, Spanish.
CUES = frozenset("""
    account call card cell contact email fax id licence license mail mobile number passport phone reach ssn tel telephone
    whatsapp write
    anruf anrufen ausweis ausweisnummer führerschein handy handynummer iban karte kartennummer konto kontonummer mobil
    mobilnummer personalausweis reisepass rufnummer rückruf sozialversicherungsnummer steuernummer telefon telefonnummer
    appeler appelez carte compte contacter courriel joindre passeport permis portable télécopie téléphone téléphoner tél
    carné celular contacto correo cuenta dni llamar llame móvil nie nif pasaporte tarjeta teléfono""".split())
COUNTER_CUES = frozenset("""
    article build chapter figure invoice isbn issn item model order page part patent price release serial sku table total
    version volume
    abbildung artikel artikelnummer auflage bestellnummer bestellung kapitel modell preis rechnung rechnungsnummer seite
    chapitre commande facture modèle prix référence série tome
    artículo capítulo factura modelo página pedido precio referencia serie tomo versión""".split())
#: Groups of digits in which phone and insurance numbers are often written.
GROUPINGS = frozenset([(3, 3, 4), (3, 2, 4), (2, 2, 2, 2, 2)])


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_iban(text: str) -> bool:
    """Whether the check digits of an account number are right."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    """From each @ leftwards, which spares trying the pattern at every letter."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            done = found.end()
            yield Span("email", start, done)
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans in a fixed format, by kind and place: e-mail addresses, IPv4 addresses with
    parts up to 255, card numbers (13 to 19 digits that pass the Luhn check) and phone
    numbers with a plus (9 to 15 digits)."""
    spans = list(_emails(text))
    spans += [Span("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    spans += [Span("card", *m.span()) for m in _CARD.finditer(text)
              if 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits)]
    spans += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _votes(text: str, span: Span, base: bool) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """What each labeler says about a span (1 yes, -1 no, 0 nothing), and its features."""
    found, before = text[span.start : span.end], text[max(0, span.start - 40) : span.start]
    base = base or span.kind == "iban"
    words = set(re.findall(r"[^\W\d_]+", before.lower())[-4:])
    digits, groups = len(_digits(found)), tuple(map(len, re.findall(r"[0-9]+", found)))
    shape = groups[-3:] in GROUPINGS or groups in GROUPINGS or span.kind in ("address", "email")
    listed, unlisted = bool(words & CUES), bool(words & COUNTER_CUES)
    labelled = before.rstrip().endswith((":", "#"))
    money = before.rstrip().endswith(("$", "€", "£", "=")) or text[span.end : span.end + 2].lstrip()[:1] == "%"
    votes = (1 if base else 0,  # a fixed format with its check
             1 if shape else -1 if len(groups) == 1 and not base else 0,  # grouped as people write it
             1 if listed else -1 if unlisted else 0,  # word lists
             1 if labelled and not unlisted else -1 if money else 0)  # what stands around it
    features = (1, base, digits >= 9, digits >= 13, len(groups) > 1, shape, listed, unlisted, labelled, money)
    return votes, tuple(map(int, features))


def _apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``taken``."""
    starts = sorted(x.start for x in taken)
    reached = [0, *accumulate((x.end for x in sorted(taken, key=lambda x: x.start)), max)]
    return [x for x in spans if reached[bisect_left(starts, x.end)] <= x.start]


def _candidates(text: str, base: list[Span]) -> list[Span]:
    """Possible further spans that overlap none of ``base``, by kind."""
    accounts = _apart([Span("iban", *m.span()) for m in _IBAN.finditer(text) if _is_iban(m[0])], base)
    found = [Span("number", *m.span()) for m in _NUMBER.finditer(text)]
    small = text.lower()
    if " at " in small or "at)" in small or "at]" in small:
        found += [Span("address", *m.span()) for m in _ADDRESS.finditer(text)]
    return accounts + _apart(found, base + accounts)


#: What the regression's weights are drawn to where the corpus has few examples, by feature:
#: any span, fixed format, 9 and 13 digits, several groups, usual grouping, word for, word
#: against, label before it, money or percent.
_USUAL = np.array([-1, 3, 0, 0, 0, 1.5, 2.5, -2.5, 0.5, -1.5])


class SpanClassifier:
    """Logistic regression on a span's features, taught without labelled spans.

    ``counts`` tells how often each pair of votes and features occurs. Expectation
    maximisation estimates how many spans are personal data and how often each labeler
    gives each vote in either case; the resulting probabilities are what the regression
    is fitted to. Spans in a fixed format are known to be personal data.
    """

    def __init__(self, counts: dict[tuple[tuple[int, ...], tuple[int, ...]], int]):
        self.weights = _USUAL
        if not counts:
            return
        rows = sorted(counts)
        n = np.array([counts[x] for x in rows], float)
        votes, features = (np.array([x[i] for x in rows]) for i in (0, 1))
        cast = np.stack([votes == v for v in (-1, 0, 1)], axis=-1).astype(float)
        known = features[:, 1] == 1
        personal = np.where(known, 1, 1 / (1 + np.exp(-1.5 * votes.sum(axis=1))))  # to begin with, the majority
        for _ in range(50):
            share = ((n * ~known) @ personal + 1) / (n[~known].sum() + 2)
            log = np.log([share, 1 - share])[:, None] + np.zeros((2, len(n)))
            for side, p in enumerate((personal, 1 - personal)):
                # One span's worth of belief that labelers are right more often than wrong.
                prior = np.array([0.5, 2, 1.5] if side == 0 else [1.5, 2, 0.5])
                seen = np.einsum("r,rlv->lv", n * p, cast) + prior
                log[side] += np.einsum("rlv,lv->r", cast, np.log(seen / seen.sum(axis=1, keepdims=True)))
            personal = np.where(known, 1, 1 / (1 + np.exp(np.clip(log[1] - log[0], -30, 30))))
        weights = _USUAL.copy()
        for _ in range(100):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            slope = features.T @ (n * (p - personal)) + weights - _USUAL
            curve = (features * (n * p * (1 - p))[:, None]).T @ features + np.eye(len(weights))
            weights -= np.linalg.solve(curve, slope)
        self.weights = weights

    def accepts(self, features: tuple[int, ...]) -> bool:
        return float(np.dot(features, self.weights)) > 0


def train_classifier(docs: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Count the labelers' votes over all texts of ``docs`` and fit the classifier to them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches, 0):
            for text in part.column(0).to_pylist():
                if text:
                    base = pattern_spans(text)
                    counts.update((*_votes(text, x, True),) for x in base)
                    counts.update((*_votes(text, x, False),) for x in _candidates(text, base))
        if counts:
            yield pa.record_batch([pa.array([x[0] for x in counts], pa.list_(pa.int32())),
                                   pa.array([x[1] for x in counts], pa.list_(pa.int32())),
                                   pa.array(counts.values(), pa.int64())], ["votes", "features", "n"])

    rows = (docs.select(F.col(text_column).alias("text")).mapInArrow(run, "votes array<int>, features array<int>, n long")
            .groupBy("votes", "features").agg(F.sum("n").alias("n")).collect())
    return SpanClassifier({(tuple(r.votes), tuple(r.features)): r.n for r in rows})


def find_spans(text: str, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """Spans found by pattern, and those that the classifier adds."""
    base = pattern_spans(text)
    return base, [x for x in _candidates(text, base) if classifier.accepts(_votes(text, x, False)[1])]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{x.kind}:{x.start}:{x.end}" for x in spans)


def personal_spans(docs: DataFrame, classifier: SpanClassifier, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Personal data of each row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the hash cover what the patterns find, ``spans`` also what the classifier
    adds: ``kind:start:end``, by kind and then place, joined by commas. Places are code
    points, the end excluded. Null and empty texts have no spans; repeated rows give equal
    results; an empty table gives no rows; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(classifier)
    names = ["doc_id", *(f"n_{k}" for k in PATTERN_KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in part.column(1).to_pylist():
                base, added = find_spans(text or "", held.value)
                kinds = Counter(x.kind for x in base)
                rows.append((*(kinds[k] for k in PATTERN_KINDS), hashlib.sha256(_listed(base).encode()).hexdigest(),
                             _listed(base + added)))
            yield pa.record_batch([part.column(0), *map(pa.array, zip(*rows))], names)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, ", ".join(["doc_id long", *(f"n_{k} long" for k in PATTERN_KINDS), "base_sha256 string", "spans string"]))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with its kind in angle brackets for each span; spans that overlap become one."""
    out, done = [], 0
    for span in sorted(spans, key=lambda x: (x.start, -x.end)):
        if span.start >= done:
            out += text[done : span.start], f"<{span.kind}>"
        done = max(done, span.end)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """``docs`` with personal data masked in the texts; their lengths, if there, follow."""
    held = docs.sparkSession.sparkContext.broadcast(train_classifier(docs, text_column))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([x and mask(x, [*(found := find_spans(x, held.value))[0], *found[1]])
                         for part in slices([pa.record_batch([texts], ["text"])], 0) for x in part.column(0).to_pylist()],
                        pa.string())

    masked = docs.withColumn(text_column, F.arrow_udf(run, "string")(text_column))
    if length_column in docs.columns:
        masked = masked.withColumn(length_column, F.length(text_column).cast(docs.schema[length_column].dataType))
    return masked


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read(spark, data_dir, "documents")
    return personal_spans(docs, train_classifier(docs))

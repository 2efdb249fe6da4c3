"""Secrets in texts: exact patterns, and character models that tell random strings from names."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import read

#: Patterns by kind, in the order in which spans with the same start are listed. A value
#: behind an assignment needs eight signs; the other patterns have their least length.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
LEAST_VALUE = 8
#: Strings that the character models judge, and the signs they are made of.
STRING = r"[A-Za-z0-9+/_=-]{20,}"
SIGNS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Documents and distinct words that the models are trained on, and the log-likelihood
#: ratio for each pair of neighbours from which a string is called random.
TRAINING_DOCUMENTS, TRAINING_WORDS, LEAST_RATIO = 2_000, 5_000, 0.5
#: Neighbours in the stretches that are judged on their own: those of 20 signs.
STRETCH = 19

#: Matches whose places are added up in one list.
CHUNK = 256

_SPANS = "array<struct<start:int,kind:string,stop:int,value:string>>"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Array of spans (start, kind, stop, value) for all matches of ``pattern``. A match
    starts behind all gaps and matches before it, whose lengths are added up."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if kind == "assign" else found
    parts = F.zip_with(F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                                  lambda gap, x: F.struct(F.length(gap).alias("gap"), F.length(x).alias("size"))),
                       value, lambda x, v: F.struct(x.alias("x"), v.alias("value")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["x"]["gap"]
        stop = start + part["x"]["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), part["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def chunk(state: Column, own: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.transform(F.array(F.aggregate(own, start, step)), lambda made: F.struct(
            made["at"].alias("at"), F.concat(state["chunks"], F.array(made["spans"])).alias("chunks")))[0]

    # Every step copies the list it adds to, so the lists are kept short.
    chunks = F.transform(F.array(parts), lambda x: F.transform(
        F.sequence(F.lit(1), F.size(x), F.lit(CHUNK)), lambda i: F.slice(x, i, F.lit(CHUNK))))[0]
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("chunks"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(
        chunks, zero, chunk, lambda state: F.flatten(state["chunks"]))).otherwise(F.array().cast(_SPANS))


def pattern_spans(text: Column) -> Column:
    """Array of the spans that ``PATTERNS`` find, by start and then by kind as listed."""
    found = [_matches(text, kind, pattern) for kind, pattern in PATTERNS.items()]
    found[0] = F.filter(found[0], lambda x: F.length(x["value"]) >= LEAST_VALUE)
    order = F.lit(list(PATTERNS))
    keyed = F.transform(F.concat(*found), lambda x: F.struct(
        x["start"].alias("at"), F.array_position(order, x["kind"]).alias("order"), x.alias("span")))
    return F.transform(F.sort_array(keyed), lambda x: x["span"])


def labelled_strings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Strings to train on: (value, random). Ordinary ones are words of the documents, alone
    and joined as in names and paths, and lines of one sign; random ones are digests of the
    same words, in hexadecimal digits and in base 64.

    The words are those with the smallest hashes in TRAINING_DOCUMENTS documents, which are
    chosen by their own hashes.
    """
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    text = F.col(text_column)
    words = (docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000)
             .select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z]{4,}"), F.lit(0))).alias("word")).distinct()
             .orderBy(F.xxhash64("word"), "word").limit(TRAINING_WORDS))
    word, again = F.col("word"), F.initcap("word")
    digest = F.sha2(word.cast("binary"), 256)
    lines = F.transform(F.split(F.lit("+/_=-"), ""), lambda sign: F.repeat(sign, F.lit(3)))
    ordinary = F.concat(F.array(word, F.upper(word), F.concat(word, again, again), F.concat_ws("_", word, word),
                                F.concat_ws("/", word, word), F.concat_ws("-", word, word)), lines)
    return words.select(F.explode(F.array(
        F.struct(F.lit(False).alias("random"), ordinary.alias("all")),
        F.struct(F.lit(True).alias("random"), F.array(digest, F.base64(F.unhex(digest))).alias("all")))).alias("x")).select(
        F.explode("x.all").alias("value"), "x.random")


def train_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each sign of SIGNS after each other.

    Two Markov models of first order are counted from (value, random). One is added to every
    count, so without any strings all ratios are 0.
    """
    pairs = (strings.select("random", "value", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("value") - 1)))
                            .alias("i")).select("random", F.substr("value", F.col("i"), F.lit(2)).alias("pair"))
             .groupBy("random", "pair").agg(F.count("*").alias("n")).collect())
    n = len(SIGNS)
    counts = {kind: [[1] * n for _ in SIGNS] for kind in (True, False)}
    for row in pairs:
        if len(row.pair) == 2 and row.pair[0] in SIGNS and row.pair[1] in SIGNS:
            counts[row.random][SIGNS.index(row.pair[0])][SIGNS.index(row.pair[1])] += row.n
    return [math.log(a / sum(random) * sum(ordinary) / b) for random, ordinary in zip(counts[True], counts[False])
            for a, b in zip(random, ordinary)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the neighbouring signs of ``value``, or of its most
    random stretch of 20 signs if that is higher, as for a key at the end of a path.

    In stretches two neighbouring digits count nothing: dates and numbers stand in ordinary
    paths too.
    """
    n, size = F.length(value), len(SIGNS)
    digits = [SIGNS.index(x) for x in "0123456789"]
    apart = [0.0 if i // size in digits and i % size in digits else x for i, x in enumerate(ratios)]
    places = F.transform(F.split(value, ""), lambda sign: F.position(sign, F.lit(SIGNS)))
    pairs = F.transform(F.array(places), lambda x: F.zip_with(
        F.slice(x, F.lit(1), n - 1), F.slice(x, F.lit(2), n - 1), lambda a, b: (a - 1) * size + b))[0]

    def total(steps: Column) -> Column:
        return F.aggregate(steps, F.lit(0.0), lambda held, x: held + x)

    def best(steps: Column) -> Column:
        """The highest sum of a stretch: each next one gains a step and loses one."""
        first = total(F.slice(steps, F.lit(1), F.lit(STRETCH)))
        moves = F.zip_with(F.slice(steps, F.lit(STRETCH + 1), n), F.slice(steps, F.lit(1), F.greatest(F.lit(0), n - 1 - STRETCH)),
                           lambda new, old: new - old)
        return F.aggregate(moves, F.struct(first.alias("now"), first.alias("best")), lambda held, x: F.struct(
            (held["now"] + x).alias("now"), F.greatest(held["best"], held["now"] + x).alias("best")), lambda held: held["best"])

    return F.transform(F.array(pairs), lambda held: F.greatest(
        total(F.transform(held, lambda i: F.element_at(F.lit(ratios), i))) / (n - 1),
        F.transform(F.array(F.transform(held, lambda i: F.element_at(F.lit(apart), i))), best)[0] / STRETCH))[0]


def random_spans(text: Column, ratios: list[float], taken: Column) -> Column:
    """Array of spans of random strings that overlap none of ``taken``. Strings without a
    letter are not judged: they are numbers or lines."""
    def accept(x: Column) -> Column:
        value = x["value"]
        free = ~F.exists(taken, lambda y: (y["start"] < x["stop"]) & (x["start"] < y["stop"]))
        likely = F.when(F.rlike(value, F.lit("[A-Za-z]")), randomness(value, ratios) >= LEAST_RATIO).otherwise(False)
        return F.when(likely, free).otherwise(False)

    return F.filter(_matches(text, "random", STRING), accept)


def find_secrets(docs: DataFrame, ratios: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of each row: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    The counts and the hash cover what the patterns find, ``spans`` also the random strings
    (kind ``random``) that the character models add: ``kind:start:end`` by start, then kind
    as listed, joined by commas. Places are code points, the end excluded. Null and empty
    texts have no spans; repeated rows give equal results; an empty table gives no rows;
    other columns are ignored.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    text = F.coalesce(F.col("text"), F.lit(""))
    found = (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
             .select("doc_id", text.alias("text")).select("doc_id", "text", pattern_spans(F.col("text")).alias("base"))
             .select("doc_id", "base", random_spans(F.col("text"), ratios, F.col("base")).alias("added")))
    order = F.lit([*PATTERNS, "random"])
    keyed = F.sort_array(F.transform(F.concat("base", "added"), lambda x: F.struct(
        x["start"].alias("at"), F.array_position(order, x["kind"]).alias("order"), x.alias("span"))))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.transform(keyed, lambda x: x["span"])).alias("spans"))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    docs = read(spark, data_dir, "documents")
    return find_secrets(docs, train_ratios(labelled_strings(docs)))

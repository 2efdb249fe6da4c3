"""Keyword lists, substring matching and phrase tracking, including the paths for long lists."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from postpulse.operators.decode import accepted_posts
from postpulse.operators.keywords import (
    companion_words,
    keyword_list,
    match_keywords,
    mentioned_words,
    normalize_keyword_lists,
    posts_mentioning,
    term_counts,
    track_filter,
)
from postpulse.operators.volume import count_per_second
from tests.golden import keyword_lists_df, records_df

KEY = ["topic", "partition", "offset"]


def _totals(spark, count, normalize=True, max_broadcast=10_000):
    posts = accepted_posts(records_df(spark), KEY)
    if normalize:
        kws = keyword_list(keyword_lists_df(spark, count), "count")
    else:
        kws = spark.createDataFrame([(k,) for k in count], "word string")
    m = match_keywords(posts, kws, key_cols=KEY, max_broadcast=max_broadcast)
    return {r["word"]: r["n"] for r in m.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_golden_mentions(spark):
    assert _totals(spark, ["trump", "bitcoin", "football", "snow", "iphone"]) == {
        "snow": 3, "bitcoin": 2, "trump": 2, "football": 1, "iphone": 1}


@pytest.mark.parametrize("max_broadcast", [10_000, 0])
def test_list_cleaning(spark, max_broadcast):
    assert _totals(spark, ["Trump"], max_broadcast=max_broadcast) == {"trump": 2}
    assert _totals(spark, ["snow", " SNOW "], max_broadcast=max_broadcast) == {"snow": 3}
    assert _totals(spark, [""], max_broadcast=max_broadcast) == {}


def test_list_as_given(spark):
    assert _totals(spark, ["Trump"], normalize=False) == {}
    assert _totals(spark, [""], normalize=False) == {"": 9}


def test_long_list_path_equals_broadcast(spark):
    posts = accepted_posts(records_df(spark), KEY)
    kws = spark.createDataFrame([(k,) for k in ["snow", "now", "bit", "trumpet", "o", "zz"]], "word string")
    fast = match_keywords(posts, kws, key_cols=KEY).select(*KEY, "word")
    exact = match_keywords(posts, kws, key_cols=KEY, max_broadcast=0).select(*KEY, "word")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, exact.collect()))
    left_fast = match_keywords(posts, kws, key_cols=KEY, how="left").select(*KEY, "word")
    left_exact = match_keywords(posts, kws, key_cols=KEY, how="left", max_broadcast=0).select(*KEY, "word")
    assert sorted(map(tuple, left_fast.collect()), key=str) == sorted(map(tuple, left_exact.collect()), key=str)
    semi = posts_mentioning(posts, kws, key_cols=KEY, max_broadcast=0).count()
    assert semi == posts_mentioning(posts, kws, key_cols=KEY).count()


def test_normalize_lists(spark):
    df = keyword_lists_df(spark, ["comet", " Comet ", "", "rain delay"], display=["Comet"])
    rows = {(r["list_name"], r["keyword"]): (r["first_position"], r["occurrences"])
            for r in normalize_keyword_lists(df).collect()}
    assert rows == {("count", "comet"): (1, 2), ("count", "rain delay"): (4, 1), ("display", "comet"): (1, 1)}


@pytest.mark.parametrize("max_broadcast", [10_000, 0])
def test_track_filter_tokens(spark, max_broadcast):
    texts = ["#Comet! tonight", "comets tonight", "the rain came, a delay", "delay rain", "rain", None, "   ",
             "#Comet! tonight"]
    statuses = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "status_id bigint, text string")
    phrases = spark.createDataFrame([("comet",), ("rain delay",)], "word string")
    kept = track_filter(statuses, phrases, "text", max_broadcast=max_broadcast)
    assert sorted(r["status_id"] for r in kept.collect()) == [0, 2, 3, 7]


def test_per_second_counts_sum_to_posts(spark):
    counts = count_per_second(accepted_posts(records_df(spark), []))
    assert counts.agg(F.sum("n")).first()[0] == 9


def test_volume_and_mentions_long_list_path(spark):
    from postpulse.operators.keywords import volume_and_mentions

    posts = accepted_posts(records_df(spark), KEY)
    kws = spark.createDataFrame([(k,) for k in ["snow", "trump", "bitcoin", "zz"]], "word string")
    one_pass = volume_and_mentions(posts, kws, "createdAt", key_cols=KEY)
    joined = volume_and_mentions(posts, kws, "createdAt", key_cols=KEY, max_broadcast=0)
    assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
    volume = {r["sec"]: r["n"] for r in one_pass.where(F.col("word").isNull()).collect()}
    assert sum(volume.values()) == 9


def test_compare_two_with_a_missing_keyword(spark):
    from postpulse.operators.keywords import compare_two

    posts = accepted_posts(records_df(spark), KEY)
    rows = {r["minute"]: (r["n_a"], r["n_b"], r["ratio"])
            for r in compare_two(posts, "snow", None, F.col("createdAt") - F.pmod("createdAt", F.lit(60))).collect()}
    assert rows == {1704067200: (3, 0, None)}
    both = compare_two(posts, "snow", "trump", F.col("createdAt") - F.pmod("createdAt", F.lit(60))).first()
    assert (both["n_a"], both["n_b"], both["ratio"]) == (3, 2, 1.5)


@pytest.mark.parametrize("extra", [0, 201, 5_000, 10_001])
def test_track_filter_takes_lists_of_any_length(spark, extra):
    statuses = spark.createDataFrame([(1, "red #Comet!"), (2, "comets"), (3, "space race"), (4, None)], "id int, text string")
    phrases = ["comet", "race space", *[f"zz{i} qq" for i in range(extra)]]  # made-up phrases that match nothing
    listed = spark.createDataFrame([(p,) for p in phrases], "word string")
    assert sorted(r["id"] for r in track_filter(statuses, listed).collect()) == [1, 3]


@pytest.mark.parametrize("max_broadcast", [10, 2])
def test_companion_words_count_posts_and_lift(spark, max_broadcast):
    posts = accepted_posts(records_df(spark), KEY)
    keywords = keyword_list(keyword_lists_df(spark, ["snow", "trump", "Snow ", "comet"]), "count")
    counts = term_counts(posts, keywords, KEY, max_broadcast).cache()
    found = {(r.keyword, r.term): (r.posts, round(r.lift, 9)) for r in companion_words(counts).collect()}
    assert found == {
        ("snow", "snow"): (2, 3.0), ("snow", "snowfall"): (1, 3.0), ("snow", "tonight"): (1, 3.0),
        ("snow", "late"): (1, 3.0), ("trump", "trump"): (1, 4.5), ("trump", "buys"): (1, 4.5),
        ("trump", "bitcoin"): (1, 2.25), ("trump", "trumpet"): (1, 4.5), ("trump", "solo"): (1, 4.5)}


def test_long_lists_are_matched_like_plain_substrings(spark):
    random = Random(3)
    texts = ["".join(random.choices("ab\u00e9\U0001f600 ", k=random.randrange(40))) for _ in range(200)] + ["", None]
    words = sorted({"".join(random.choices("ab\u00e9\U0001f600 ", k=random.randrange(7))) for _ in range(900)} | {"", "a"})
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, statusText string")
    found = posts.select("id", mentioned_words("statusText", words).alias("words")).collect()
    assert {r.id: sorted(r.words) for r in found} == {
        i: [w for w in words if t is not None and w in t] for i, t in enumerate(texts)}
    keywords = spark.createDataFrame([(w,) for w in words if len(w) > 4], "word string")
    assert sorted(r.id for r in posts_mentioning(posts, keywords).collect()) == [
        i for i, t in enumerate(texts) if t and any(w in t for w in words if len(w) > 4)]


def test_long_phrase_lists_are_matched_like_sets_of_terms(spark):
    random = Random(4)
    texts = [" ".join(random.choices("abcdefghijklmnop", k=random.randrange(6))) for _ in range(200)]
    phrases = sorted({" ".join(random.choices("abcdefghijklmnop", k=random.randrange(2, 5))) for _ in range(700)})
    statuses = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    listed = spark.createDataFrame([(p,) for p in phrases], "word string")
    assert sorted(r.id for r in track_filter(statuses, listed).collect()) == [
        i for i, t in enumerate(texts) if any(set(p.split()) <= set(t.split()) for p in phrases)]

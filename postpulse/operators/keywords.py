"""Keyword lists and keyword matching.

A post *mentions* a keyword when its lower-cased text contains the keyword as a
substring (``trumpet`` mentions ``trump``); a post counts once per keyword however
often it repeats it, and null text mentions nothing. Keyword lists are cleaned
first: trimmed, lower-cased, empty entries and repeats dropped.

A keyword list is configuration: it is fetched once, and only after checking it
has at most :data:`MAX_BROADCAST_KEYWORDS` entries (one ``limit(max + 1)`` job),
then compiled into plain column expressions that every task evaluates per post -
code-generated, no join and no shuffle. A longer list is matched exactly through
equi-joins on text substrings or tokens instead, so neither side is ever
cross-joined or collected whole.
"""

from __future__ import annotations

import json
from collections import Counter
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.columns import trim_space
from postpulse.operators.projection import compute_once

#: Largest keyword list compiled into every task's expressions; longer lists are
#: matched through joins.
MAX_BROADCAST_KEYWORDS = 10_000

#: Longest list matched with one plain expression per keyword (code-generated);
#: longer lists are looked up in an index by the letters of the text.
MAX_UNROLLED_KEYWORDS = 200

#: Letters that the keyword index goes by; shorter keywords are indexed whole.
INDEXED_LETTERS = 3

#: What separates tokens for phrase tracking: anything but letters, digits, underscore.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}_]+"


def clean_keyword(c: str | Column) -> Column:
    """Trim outer white space and lower-case; empty text becomes null."""
    cleaned = F.lower(trim_space(c))
    return F.when(F.length(cleaned) > 0, cleaned)


def keywords_from_text(spark: SparkSession, listed: str, normalize: bool = True) -> DataFrame:
    """A keyword list given as comma-separated text (``"comet,espresso"``): ``word, first_position``.

    With ``normalize`` the entries are cleaned like a configured list; otherwise they
    are used exactly as given, repeats and empty entries included.
    """
    entries = [(i + 1, k) for i, k in enumerate(listed.split(","))]
    df = spark.createDataFrame(entries, "position int, keyword string")
    if not normalize:
        return df.select(F.col("keyword").alias("word"), F.col("position").alias("first_position"))
    return keyword_list(df.withColumn("list_name", F.lit("count")), "count")


def normalize_keyword_lists(keyword_lists: DataFrame) -> DataFrame:
    """One row per (list_name, cleaned keyword): ``first_position`` and ``occurrences``.

    Inner spaces of phrases are kept; case and outer white space do not matter.
    """
    return (
        keyword_lists.select("list_name", "position", clean_keyword("keyword").alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .groupBy("list_name", "keyword")
        .agg(F.min("position").alias("first_position"), F.count(F.lit(1)).alias("occurrences"))
    )


def keyword_list(keyword_lists: DataFrame, list_name: str = "count") -> DataFrame:
    """The cleaned keywords of one list: ``word, first_position``."""
    return (
        normalize_keyword_lists(keyword_lists.where(F.col("list_name") == list_name))
        .select(F.col("keyword").alias("word"), "first_position")
    )


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYWORDS) -> DataFrame:
    """``df`` marked for broadcasting when it has at most ``max_rows`` rows (one small job);
    a longer ``df`` is returned as it is and joined with a shuffle.
    """
    fits = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if fits else df


def keyword_words(keyword_lists: DataFrame, list_name: str = "count") -> DataFrame:
    """The cleaned entries of one list (column ``word``), repeats included: enough for
    matching, and readable without a shuffle.
    """
    return (
        keyword_lists.where(F.col("list_name") == list_name)
        .select(clean_keyword("keyword").alias("word"))
        .where(F.col("word").isNotNull())
    )


def raw_keyword_list(keyword_lists: DataFrame, list_name: str) -> DataFrame:
    """One list exactly as configured (``label, position``), without cleaning."""
    return (
        keyword_lists.where((F.col("list_name") == list_name) & F.col("keyword").isNotNull())
        .select(F.col("keyword").alias("label"), "position")
    )


def bounded_values(df: DataFrame, col: str, max_rows: int = MAX_BROADCAST_KEYWORDS) -> list | None:
    """The distinct values of ``col`` when ``df`` has at most ``max_rows`` rows, else None.

    One job that reads at most ``max_rows + 1`` rows; repeats are removed afterwards.
    """
    rows = df.select(col).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return sorted({r[0] for r in rows}, key=lambda v: (v is None, v))


def _indexed(parts: dict[str, list[str]], pieces: Column, kind: str = "string") -> Column:
    """Array of the entries that may lie in a text made of ``pieces``.

    ``parts`` gives each entry's own pieces, all of which such a text holds. An entry is
    filed under the one that fewest entries have, so a text meets few entries however many
    there are. The index is a constant array, reached by a checksum of the piece; entries
    of ``kind`` other than string are JSON text.
    """
    common = Counter(piece for own in parts.values() for piece in set(own))
    size = 4 * len(parts) + 1
    index: list[list] = [[] for _ in range(size)]
    for entry, own in parts.items():
        rarest = min(own, key=lambda piece: (common[piece], piece))
        index[crc32(rarest.encode()) % size].append(entry if kind == "string" else json.loads(entry))
    held = F.from_json(F.lit(json.dumps(index)), f"array<array<{kind}>>")
    places = F.array_distinct(F.transform(pieces, lambda p: (F.crc32(p.cast("binary")) % size).cast("int")))
    return F.flatten(F.transform(places, lambda i: held[i]))


def _indexed_words(text: Column, words: list[str]) -> Column:
    """The few of ``words`` that ``text`` may contain; all that it contains are among them."""
    parts = {}
    for word in words:
        n = min(INDEXED_LETTERS, len(word))
        parts[word] = [word[i : i + n] for i in range(len(word) - n + 1)]
    lengths = sorted({len(own[0]) for own in parts.values()})
    return _indexed(parts, F.flatten(F.array(*[_substrings(text, n) for n in lengths])))


def mentioned_words(text: str | Column, words: list[str], lowered: bool = False) -> Column:
    """Array of the keywords in ``words`` that the lower-cased text contains (empty for null text).

    Pass ``lowered=True`` when ``text`` is lower-cased already (see :func:`lower_once`).
    """
    t = F.col(text) if isinstance(text, str) else text
    t = t if lowered else F.lower(t)
    if len(words) <= MAX_UNROLLED_KEYWORDS:
        hits = F.array(*[F.when(F.instr(t, F.lit(w)) > 0, F.lit(w)) for w in words]) if words else \
            F.array().cast("array<string>")
        found = F.array_compact(hits)
    else:
        found = F.filter(_indexed_words(t, words), lambda w: F.instr(t, w) > 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def volume_and_mentions(posts: DataFrame, keywords: DataFrame, bucket: str | Column, name: str = "sec",
                        key_cols: list[str] | None = None,
                        max_broadcast: int = MAX_BROADCAST_KEYWORDS, words: list[str] | None = None) -> DataFrame:
    """Post counts and keyword mention counts per bucket: ``name, word, n``, where rows
    with a null ``word`` are the volume.

    With a keyword list that can be fetched this is one pass over the posts: each
    post yields one volume row and one row per keyword it mentions, counted by a
    single partially-aggregated ``groupBy``. A longer list is counted exactly in two
    passes, the mentions through :func:`match_keywords` (which needs ``key_cols``).
    ``words`` may pass the list when already fetched with :func:`bounded_values`.
    """
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    if words is None:
        words = bounded_values(keywords, "word", max_broadcast)
    if words is None:
        volume = posts.groupBy(b.alias(name)).agg(F.count(F.lit(1)).alias("n"))
        matched = match_keywords(posts, keywords, key_cols=key_cols, max_broadcast=max_broadcast, words=None)
        mentions = matched.groupBy(b.alias(name), "word").agg(F.count(F.lit(1)).alias("n"))
        volume = volume.select(name, F.lit(None).cast("string").alias("word"), "n")
        return volume.unionByName(mentions)
    lowered = lower_once(posts.select(b.alias(name), "statusText"), "statusText")
    rows = lowered.select(name, F.explode(F.concat(
        F.array(F.lit(None).cast("string")), mentioned_words("_text", words, lowered=True))).alias("word"))
    return rows.groupBy(name, "word").agg(F.count(F.lit(1)).alias("n"))


def match_keywords(posts: DataFrame, keywords: DataFrame, text_col: str = "statusText",
                   key_cols: list[str] | None = None, how: str = "inner",
                   max_broadcast: int = MAX_BROADCAST_KEYWORDS, words: list[str] | None = None) -> DataFrame:
    """One row per (post, keyword its text mentions): the post's columns plus ``word``.

    ``keywords`` needs a ``word`` column of cleaned keywords; ``words`` may pass its
    values when already fetched with :func:`bounded_values`. With ``how="left"``
    posts mentioning no keyword are kept once with a null ``word``. ``key_cols``
    identify a post; they are needed only when the list is too long to fetch.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if words is None:
        words = bounded_values(keywords, "word", max_broadcast)
    if words is not None:
        lowered = lower_once(posts, text_col)
        explode = F.explode_outer if how == "left" else F.explode
        found = mentioned_words("_text", words, lowered=True)
        return lowered.select("*", explode(found).alias("word")).drop("_text")
    if not key_cols:
        raise ValueError("key_cols are needed to match a keyword list this long")
    lowered = posts.withColumn("_text", F.lower(F.col(text_col)))
    words_df = keywords.select("word").distinct()
    matched = _match_by_substrings(lowered, words_df)
    if how == "left":
        unmatched = lowered.join(matched.select(*key_cols), key_cols, "left_anti")
        matched = matched.unionByName(unmatched.withColumn("word", F.lit(None).cast("string")))
    return matched.drop("_text")


def _match_by_substrings(lowered: DataFrame, words: DataFrame) -> DataFrame:
    """Exact matching for long keyword lists: equi-join keywords with text substrings.

    For every keyword length, each text yields its substrings of that length; the
    substrings join the keywords on equality. A text's substrings are distinct, so each
    post meets a keyword once, and the join works on streams too.
    """
    lengths = words.select(F.length("word").alias("_len")).distinct()
    lens = [r["_len"] for r in lengths.collect()]  # distinct keyword lengths: a few small integers
    pieces = F.flatten(F.array(*[_substrings("_text", n) for n in lens])) if lens else F.array().cast("array<string>")
    exploded = lowered.withColumn("word", F.explode(F.array_distinct(pieces)))
    return exploded.join(words, "word", "left_semi").select(*lowered.columns, "word")


def _substrings(text: str | Column, n: int) -> Column:
    """All substrings of length ``n`` of a text (empty when the text is shorter)."""
    text = F.col(text) if isinstance(text, str) else text
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(text, i, n))


def lower_once(posts: DataFrame, text_col: str) -> DataFrame:
    """Add ``_text``, the lower-cased text, computed once per post for all keywords."""
    return compute_once(posts, _text=F.lower(F.col(text_col)))


def mentions_any(text: str | Column, words: list[str], lowered: bool = False) -> Column:
    """True when the lower-cased text contains any of ``words`` (false for null text)."""
    t = F.col(text) if isinstance(text, str) else text
    t = t if lowered else F.lower(t)
    if not words:
        return F.lit(False)
    if len(words) <= MAX_UNROLLED_KEYWORDS:
        cond = F.lit(False)
        for w in words:
            cond = cond | (F.instr(t, F.lit(w)) > 0)
        return F.coalesce(cond, F.lit(False))
    return F.coalesce(F.exists(_indexed_words(t, words), lambda w: F.instr(t, w) > 0), F.lit(False))


def posts_mentioning(posts: DataFrame, keywords: DataFrame, text_col: str = "statusText",
                     key_cols: list[str] | None = None,
                     max_broadcast: int = MAX_BROADCAST_KEYWORDS) -> DataFrame:
    """Posts whose text mentions at least one keyword, each kept once, repeats of a row kept."""
    words = bounded_values(keywords, "word", max_broadcast)
    if words is not None:
        return lower_once(posts, text_col).where(mentions_any("_text", words, lowered=True)).drop("_text")
    if not key_cols:
        raise ValueError("key_cols are needed to match a keyword list this long")
    lowered = posts.withColumn("_text", F.lower(F.col(text_col)))
    hits = _match_by_substrings(lowered, keywords.select("word").distinct()).select(*key_cols).distinct()
    return lowered.join(hits, key_cols, "left_semi").drop("_text")


def text_tokens(c: str | Column) -> Column:
    """Tokens of a text: maximal runs of Unicode letters, digits and underscore, lower-cased.

    The dotted capital I becomes a plain i: its usual lower case ends in a combining dot,
    which would cut the word in two.
    """
    text = F.translate(F.col(c) if isinstance(c, str) else c, "\u0130", "i")
    return F.array_remove(F.split(F.lower(text), TOKEN_SEPARATOR), "")


def term_counts(posts: DataFrame, keywords: DataFrame, key_cols: list[str] | None = None,
                max_broadcast: int = MAX_BROADCAST_KEYWORDS) -> DataFrame:
    """``keyword, term, posts``: posts that mention the keyword and hold the term.

    A null keyword stands for all posts and a null term for any text, so the rows also
    give the posts of each term, of each keyword and in all. A post counts once in each.
    """
    everything = F.lit(None).cast("string")
    words = bounded_values(keywords, "word", max_broadcast)
    if words is not None:
        lowered = lower_once(posts.select("statusText"), "statusText")
        rows = lowered.select("statusText", F.explode(F.concat(
            F.array(everything), mentioned_words("_text", words, lowered=True))).alias("keyword"))
    else:
        matched = match_keywords(posts, keywords, key_cols=key_cols, max_broadcast=max_broadcast)
        rows = posts.select("statusText", everything.alias("keyword")).unionByName(
            matched.select("statusText", F.col("word").alias("keyword")))
    terms = F.coalesce(F.array_distinct(text_tokens("statusText")), F.array().cast("array<string>"))
    return rows.select("keyword", F.explode(F.concat(F.array(everything), terms)).alias("term")).groupBy(
        "keyword", "term").agg(F.count(F.lit(1)).alias("posts"))


def companion_words(counts: DataFrame) -> DataFrame:
    """``keyword, term, posts, lift`` from :func:`term_counts`, which is read several times.

    ``lift`` is the term's share of the posts mentioning the keyword, divided by its share
    of all posts: above 1 the term is typical of the keyword.
    """
    whole = counts.where(F.col("keyword").isNull() & F.col("term").isNull()).first()
    of_term = counts.where(F.col("keyword").isNull()).select("term", F.col("posts").alias("_having"))
    of_keyword = counts.where(F.col("term").isNull()).select("keyword", F.col("posts").alias("_mentioning"))
    pairs = counts.where(F.col("keyword").isNotNull() & F.col("term").isNotNull())
    lift = (F.col("posts") / F.col("_mentioning")) / (F.col("_having") / F.lit(whole["posts"] if whole else 1))
    return pairs.join(of_term, "term").join(of_keyword, "keyword").select("keyword", "term", "posts", lift.alias("lift"))


def phrase_terms(phrases: DataFrame) -> DataFrame:
    """Split cleaned phrases (column ``word``) into their space-separated ``terms``."""
    return phrases.select("word", F.array_remove(F.split("word", " "), "").alias("terms"))


def track_filter(statuses: DataFrame, phrases: DataFrame, text_col: str = "text",
                 max_broadcast: int = MAX_BROADCAST_KEYWORDS) -> DataFrame:
    """Statuses matching any tracked phrase; repeated rows are kept as often as they occur.

    A status matches a phrase when every term of the phrase equals some token of its
    text, in any order; so ``#Comet!`` matches ``comet`` but ``comets`` does not.
    """
    listed = bounded_values(phrases, "word", max_broadcast)
    if listed is not None:
        tokenized = compute_once(statuses, _tokens=text_tokens(text_col))
        return tokenized.where(_holds_phrase(F.col("_tokens"), listed)).drop("_tokens")
    terms = phrase_terms(phrases.select("word").distinct())
    tokenized = statuses.withColumn("_tokens", text_tokens(text_col))
    return _track_by_tokens(tokenized, terms).drop("_tokens")


def _holds_phrase(tokens: Column, phrases: list[str]) -> Column:
    """True when ``tokens`` hold all terms of some phrase. Phrases of several terms are
    looked up by their rarest one where there are many."""
    split = [terms for phrase in phrases if (terms := [t for t in phrase.split(" ") if t])]
    single = [terms[0] for terms in split if len(terms) == 1]
    several = [terms for terms in split if len(terms) > 1]
    found = F.lit(False)
    if single:
        found = F.arrays_overlap(tokens, F.from_json(F.lit(json.dumps(single)), "array<string>"))
    if several:
        if len(several) > MAX_UNROLLED_KEYWORDS:
            listed = _indexed({json.dumps(terms): terms for terms in several}, tokens, "array<string>")
        else:
            listed = F.from_json(F.lit(json.dumps(several)), "array<array<string>>")
        found = found | F.exists(listed, lambda terms: F.forall(terms, lambda t: F.array_contains(tokens, t)))
    return F.coalesce(found, F.lit(False))


def _track_by_tokens(tokenized: DataFrame, terms: DataFrame) -> DataFrame:
    """Exact phrase tracking for long phrase lists, as equi-joins on tokens.

    Distinct texts are exploded into distinct tokens and joined to the phrase terms;
    a text matches a phrase when it holds all the phrase's distinct terms. Matching
    texts are then semi-joined back to the statuses.
    """
    texts = tokenized.select("_tokens").distinct().withColumn("_token", F.explode(F.array_distinct("_tokens")))
    phrase_rows = terms.select("word", F.explode(F.array_distinct("terms")).alias("_token"),
                               F.size(F.array_distinct("terms")).alias("_needed"))
    hits = (
        texts.join(phrase_rows, "_token")
        .groupBy("_tokens", "word", "_needed").agg(F.count(F.lit(1)).alias("_have"))
        .where(F.col("_have") == F.col("_needed"))
        .select("_tokens").distinct()
    )
    return tokenized.join(hits, "_tokens", "left_semi")


def compare_two(posts: DataFrame, a: str | None, b: str | None, bucket: str | Column, name: str = "minute",
                text_col: str = "statusText") -> DataFrame:
    """Posts mentioning keyword ``a`` and keyword ``b`` per bucket, side by side, in one pass:
    ``name, n_a, n_b, ratio`` (``ratio`` = n_a / n_b as a double, null when n_b is 0).

    Every bucket holding posts gets a row; a missing keyword (None) counts 0.
    """
    b_col = F.col(bucket) if isinstance(bucket, str) else bucket
    lowered = lower_once(posts.select(b_col.alias(name), text_col), text_col)
    hits = [F.count_if(F.instr(F.col("_text"), F.lit(w)) > 0) if w is not None else F.lit(0).cast("long")
            for w in (a, b)]
    out = lowered.groupBy(name).agg(hits[0].alias("n_a"), hits[1].alias("n_b"))
    return out.withColumn("ratio", F.when(F.col("n_b") > 0, F.col("n_a") / F.col("n_b")).cast("double"))

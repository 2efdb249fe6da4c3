"""Dashboard snapshots: assembling them from counts, and reading received ones back.

A snapshot for second ``as_of`` carries ``count`` (posts of the second ``lag``
seconds earlier) every second, and on every ``every``-th second also ``avg`` (the
padded trailing total divided by ``span``) and one entry per mentioned keyword.
On the wire it is one flat JSON object: ``count``, ``avg`` when present, then the
keywords in alphabetical order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.columns import json_field_type, parse_json_value
from postpulse.operators.keywords import bounded_broadcast
from postpulse.operators.ordering import carry_last, carry_last_many
from postpulse.operators.trailing import EVERY, LAG, SPAN, rate, spread_to_ticks, tick_sums

#: Keys of a snapshot that are not keywords; a keyword with one of these names is refused.
METRIC_KEYS = ("count", "avg")

#: Mentions above this count are shown as prominent on the dashboard's keyword list.
PROMINENT_ABOVE = 250

#: 100-ns timetokens per hour, the block length for ordered work on messages.
TIMETOKENS_PER_HOUR = 3600 * 10_000_000


def snapshot_json(count: str | Column, avg: str | Column, mentions: str | Column) -> Column:
    """Flat JSON object of ``count``, ``avg`` (omitted when null) and the mention entries."""
    c, a, m = (F.col(x) if isinstance(x, str) else x for x in (count, avg, mentions))
    empty = F.create_map().cast("map<string,bigint>")
    head = F.map_concat(F.create_map(F.lit("count"), c.cast("long")),
                        F.when(a.isNotNull(), F.create_map(F.lit("avg"), a.cast("long"))).otherwise(empty))
    return F.to_json(F.map_concat(head, F.coalesce(m, empty)))


def refuse_metric_keywords(keyword_counts: DataFrame) -> DataFrame:
    """Drop keyword rows named like a metric key, which a flat snapshot cannot carry."""
    return keyword_counts.where(~F.col("word").isin(*METRIC_KEYS))


def _assemble(base: DataFrame | None, second_counts: DataFrame, keyword_counts: DataFrame, span: int, lag: int,
              every: int) -> DataFrame:
    """Snapshot columns (with ``_total``) for the seconds in ``base`` (column ``as_of``), or,
    with ``base=None``, for every second the counts give something to show.

    The lagged counts, the counts spread to their ticks and the keyword counts spread
    to theirs are one union, summed per (second, kind, word) and then gathered per
    second: two aggregations instead of a join per part.
    """
    reach = span + lag
    null_word = F.lit(None).cast("string").alias("word")
    parts = [
        second_counts.select((F.col("sec") + lag).alias("as_of"), F.lit("count").alias("_kind"), null_word,
                             F.col("n").cast("long").alias("_v")),
        spread_to_ticks(second_counts, reach, every).select(
            "as_of", F.lit("total").alias("_kind"), null_word, F.col("n").cast("long").alias("_v")),
        spread_to_ticks(refuse_metric_keywords(keyword_counts), reach, every).select(
            "as_of", F.lit("word").alias("_kind"), "word", F.col("n").cast("long").alias("_v")),
    ]
    if base is not None:
        parts.append(base.select("as_of", F.lit("base").alias("_kind"), null_word, F.lit(0).cast("long").alias("_v")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    per_key = rows.groupBy("as_of", "_kind", "word").agg(F.sum("_v").alias("_v"))
    kind = F.col("_kind")
    per_second = per_key.groupBy("as_of").agg(
        F.max(F.when(kind == "count", F.col("_v"))).alias("_count"),
        F.max(F.when(kind == "total", F.col("_v"))).alias("_total"),
        F.array_sort(F.collect_list(F.when(kind == "word", F.struct("word", "_v")))).alias("_entries"),
        F.max(kind == "base").alias("_in_base"),
    )
    if base is not None:
        per_second = per_second.where("_in_base")
    tick = F.pmod(F.col("as_of"), F.lit(every)) == 0
    return per_second.select(
        "as_of",
        F.coalesce("_count", F.lit(0)).cast("long").alias("count"),
        F.when(tick, (F.coalesce("_total", F.lit(0)) / span).cast("long")).alias("avg"),
        F.when(tick, F.map_from_entries("_entries")).alias("mentions"),
        F.col("_total"),
    )


def build_snapshots(spark: SparkSession, second_counts: DataFrame, keyword_counts: DataFrame,
                    lo: int | None, hi: int | None, span: int = SPAN, lag: int = LAG, every: int = EVERY,
                    dense: bool = True) -> DataFrame:
    """``as_of, count, avg, mentions, message`` for the seconds ``lo..hi``.

    With ``dense=False`` only seconds with a non-zero count or a tick whose range holds
    rows are returned (what a server publishes when it skips silent seconds), and
    ``lo``/``hi`` may be None to leave that end open.
    """
    if dense:
        base = spark.range(lo, hi + 1).select(F.col("id").alias("as_of"))
        out = _assemble(base, second_counts, keyword_counts, span, lag, every)
    else:
        out = _assemble(None, second_counts, keyword_counts, span, lag, every)
        if lo is not None:
            out = out.where(F.col("as_of") >= lo)
        if hi is not None:
            out = out.where(F.col("as_of") <= hi)
        tick = F.pmod(F.col("as_of"), F.lit(every)) == 0
        out = out.where((F.col("count") > 0) | (tick & (F.col("_total").isNotNull() | (F.size("mentions") > 0))))
    return out.drop("_total").withColumn("message", snapshot_json("count", "avg", "mentions"))


def snapshots_at(ticks: DataFrame, second_counts: DataFrame, keyword_counts: DataFrame, span: int = SPAN,
                 lag: int = LAG, every: int = EVERY) -> DataFrame:
    """Snapshots for the seconds in ``ticks`` (column ``as_of``), silent ones included.

    Counts are first cut to the seconds these ticks look back on, so a serving
    micro-batch reads only the recent stretch of the count tables.
    """
    lo, hi = ticks.agg(F.min("as_of"), F.max("as_of")).first()
    reach = span + lag
    window = (F.col("sec") >= lo - reach) & (F.col("sec") <= hi)
    out = _assemble(ticks.select("as_of"), second_counts.where(window), keyword_counts.where(window), span, lag, every)
    return out.drop("_total").withColumn("message", snapshot_json("count", "avg", "mentions"))


def points_from_counts(volume: DataFrame, keywords: DataFrame, as_of: list[int], span: int = SPAN,
                       lag: int = LAG) -> DataFrame:
    """``as_of, count, total, avg, mentions`` at a few chosen seconds, with a row for each.

    Only counts of the trailing ranges are read. A count goes to every chosen second whose
    range it lies in, so ranges may overlap.
    """
    asked = volume.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(x).cast("long") for x in as_of]).cast("array<bigint>")).alias("as_of"))

    def asking(counts: DataFrame) -> DataFrame:
        near = F.filter(F.array(*[F.lit(x).cast("long") for x in as_of]).cast("array<bigint>"),
                        lambda t: F.col("sec").between(t - span - lag, t))
        low, high = (min(as_of) - span - lag, max(as_of)) if as_of else (0, -1)
        return counts.where(F.col("sec").between(low, high)).withColumn("as_of", F.explode(near))

    totals = asking(volume).groupBy("as_of").agg(
        F.sum(F.when(F.col("sec") == F.col("as_of") - lag, F.col("n"))).alias("count"), F.sum("n").alias("total"))
    words = asking(keywords).groupBy("as_of", "word").agg(F.sum("n").cast("long").alias("n")).groupBy("as_of").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("word", "n")))).alias("mentions"))
    total = F.coalesce("total", F.lit(0)).cast("long")
    return asked.join(totals, "as_of", "left").join(words, "as_of", "left").select(
        "as_of", F.coalesce("count", F.lit(0)).cast("long").alias("count"), total.alias("total"),
        rate(total, span).alias("avg"),
        F.coalesce("mentions", F.create_map().cast("map<string,bigint>")).alias("mentions"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (channel, timetoken); repeated deliveries are identical copies."""
    return messages.dropDuplicates(["channel", "timetoken"])


def with_parsed(messages: DataFrame, message: str = "message") -> DataFrame:
    """Add ``_v``, the parsed message.

    It comes out of a one-row ``inline``, so filters and columns that use it later do not
    parse the message again.
    """
    return messages.select("*", F.inline(F.array(F.struct(parse_json_value(message).alias("_v")))))


def message_status(message: str, parsed: str) -> Column:
    """``null``, ``malformed``, ``no_count``, ``full`` (integer count and avg) or ``short``."""
    m, v = F.col(message), F.col(parsed)
    is_object = F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))
    return (
        F.when(m.isNull(), "null")
        .when(~is_object, "malformed")
        .when(F.coalesce(json_field_type(v, "count") != "BIGINT", F.lit(True)), "no_count")
        .when(F.coalesce(json_field_type(v, "avg") == "BIGINT", F.lit(False)), "full")
        .otherwise("short")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """``channel, timetoken, copies, status`` for every distinct delivered message."""
    per_message = messages.groupBy("channel", "timetoken").agg(
        F.count(F.lit(1)).alias("copies"), F.max("message").alias("_message"))
    return with_parsed(per_message, "_message").select(
        "channel", "timetoken", "copies", message_status("_message", "_v").alias("status"))


def parsed_messages(messages: DataFrame, require_count: bool = True) -> DataFrame:
    """Distinct messages that are JSON objects (with an integer ``count`` when required),
    with ``_v`` the parsed message.
    """
    parsed = with_parsed(distinct_messages(messages))
    ok = F.coalesce(F.startswith(F.schema_of_variant("_v"), F.lit("OBJECT")), F.lit(False))
    if require_count:
        ok = ok & F.coalesce(json_field_type("_v", "count") == "BIGINT", F.lit(False))
    return parsed.where(ok)


def message_entries(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per integer-valued key of each parsed message: ``keep, key, n``."""
    entries = parsed.select(*keep, F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("key", "_x"))
    return entries.where(F.schema_of_variant("_x") == "BIGINT").select(
        *keep, "key", F.try_variant_get("_x", "$", "bigint").alias("n"))


def unpack_messages(messages: DataFrame) -> DataFrame:
    """Keyword rows of valid messages: ``channel, timetoken, published_at, word, n``."""
    entries = message_entries(parsed_messages(messages), ["channel", "timetoken", "published_at"])
    return entries.where(~F.col("key").isin(*METRIC_KEYS)).select(
        "channel", "timetoken", "published_at", F.col("key").alias("word"), "n")


def dashboard_state(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """What a dashboard shows after each valid message of a channel.

    ``count`` from the message, ``avg_shown`` the latest integer avg so far (else 0)
    and ``board_timetoken`` the latest message holding an integer for a label key.
    ``labels`` has one column ``key`` of lower-cased display labels.
    """
    parsed = parsed_messages(messages).select(
        "channel", "timetoken", "_v",
        F.try_variant_get("_v", "$.count", "bigint").alias("count"),
        F.when(json_field_type("_v", "avg") == "BIGINT", F.try_variant_get("_v", "$.avg", "bigint")).alias("_avg"),
    )
    boards = (
        message_entries(parsed, ["channel", "timetoken"])
        .join(bounded_broadcast(labels), "key", "left_semi")
        .select("channel", "timetoken").distinct()
        .withColumn("_board", F.col("timetoken"))
    )
    state = parsed.drop("_v").join(boards, ["channel", "timetoken"], "left")
    block = F.floor(F.col("timetoken") / TIMETOKENS_PER_HOUR).cast("long")
    state = carry_last_many(state, ["channel"], "timetoken",
                            {"avg_shown": "_avg", "board_timetoken": "_board"}, block)
    return state.select("channel", "timetoken", "count",
                        F.coalesce("avg_shown", F.lit(0)).cast("long").alias("avg_shown"), "board_timetoken")


def leaderboards(messages: DataFrame, labels: DataFrame, threshold: int = PROMINENT_ABOVE) -> DataFrame:
    """Ranked display labels per message: ``channel, timetoken, label, n, rank, prominent``.

    ``labels`` has ``label`` as configured; a label shows when its lower-cased form is
    an integer-valued key of the message. Ranks go by n descending, ties by label.
    """
    keyed = labels.select("label", F.lower("label").alias("key")).distinct()
    entries = message_entries(parsed_messages(messages, require_count=False), ["channel", "timetoken"])
    rows = entries.join(bounded_broadcast(keyed), "key").select("channel", "timetoken", "label", "n")
    w = Window.partitionBy("channel", "timetoken").orderBy(F.desc("n"), F.asc("label"))
    return rows.select("channel", "timetoken", "label", "n", F.row_number().over(w).alias("rank"),
                       (F.col("n") > threshold).alias("prominent"))


def shown_mentions(messages: DataFrame, labels: DataFrame, words: DataFrame) -> DataFrame:
    """What each channel's keyword list shows at every second: ``channel, sec, word, shown, age``.

    A board is a valid message with an integer for one of ``labels`` (column ``key``). From a
    channel's first board to its last message there is a row for each second and entry of
    ``words`` (column ``word``): its number in the latest board, 0 if that has none, and how
    many seconds old the board is. Seconds and boards meet in blocks of an hour.
    """
    second = TIMETOKENS_PER_HOUR // 3600
    parsed = parsed_messages(messages).select("channel", "timetoken", (
        (F.col("timetoken") - F.pmod("timetoken", F.lit(second))) / second).cast("long").alias("sec"), "_v")
    boards = (
        message_entries(parsed, ["channel", "timetoken", "sec"])
        .join(bounded_broadcast(labels), "key", "left_semi")
        .groupBy("channel", "timetoken", "sec")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "n"))).alias("_numbers"))
        .select("channel", (F.col("timetoken") * 2).alias("_order"), F.struct("sec", "_numbers").alias("_board"))
    )
    first = boards.groupBy("channel").agg(F.min("_board.sec").alias("_first"))
    spans = parsed.groupBy("channel").agg(F.max("sec").alias("_last")).join(first, "channel")
    hours = spans.select("*", F.explode(F.sequence(F.floor(F.col("_first") / 3600), F.floor(F.col("_last") / 3600))).alias("_hour"))
    seconds = hours.where("_first <= _last").select("channel", F.explode(F.sequence(
        F.greatest("_first", F.col("_hour") * 3600), F.least("_last", F.col("_hour") * 3600 + 3599))).alias("sec"))
    # A second comes behind all messages of its own and before those of the next one.
    ends = seconds.select("channel", ((F.col("sec") + 1) * second * 2 - 1).alias("_order"), "sec")
    both = ends.unionByName(boards, allowMissingColumns=True)
    block = F.floor(F.col("_order") / (2 * TIMETOKENS_PER_HOUR)).cast("long")
    held = carry_last(both, ["channel"], "_order", "_board", "_held", block).where("sec IS NOT NULL")
    listed = words.select("word").distinct().agg(F.sort_array(F.collect_set("word"))).scalar()
    return held.select("channel", "sec", "_held", F.explode(listed).alias("word")).select(
        "channel", "sec", "word", F.coalesce(F.try_element_at("_held._numbers", F.col("word")), F.lit(0)).cast("long").alias("shown"),
        (F.col("sec") - F.col("_held.sec")).alias("age"))


def gap_report(messages: DataFrame) -> DataFrame:
    """``channel, from_sec, to_sec, missing`` for runs of seconds a channel got no message."""
    secs = messages.select("channel", F.unix_seconds("published_at").alias("sec")).distinct()
    block = F.floor(F.col("sec") / 3600).cast("long")
    prev = carry_last(secs, ["channel"], "sec", "sec", "from_sec", block, include_current=False)
    return prev.where(F.col("sec") - F.col("from_sec") > 1).select(
        "channel", "from_sec", F.col("sec").alias("to_sec"), (F.col("sec") - F.col("from_sec") - 1).alias("missing"))


def keyword_boards(volume: DataFrame, mentions: DataFrame, labels: DataFrame, span: int = SPAN, lag: int = LAG,
                   every: int = EVERY) -> DataFrame:
    """``as_of, word, n, rank, count, avg``: what the dashboard shows at each refresh.

    ``volume`` (``sec, n``) and ``mentions`` (``sec, word, n``) are the count tables. Words
    among ``labels`` (column ``word``) are ranked by their mentions in the trailing range,
    ties by word; ``count`` is the volume ``lag`` seconds back and ``avg`` the trailing rate.
    """
    shown = tick_sums(mentions.join(labels, "word", "left_semi"), ["word"], span + lag, every)
    lagged = F.when(F.col("sec") == F.col("as_of") - lag, F.col("n"))
    totals = spread_to_ticks(volume, span + lag, every).groupBy("as_of").agg(
        F.coalesce(F.sum(lagged), F.lit(0)).cast("long").alias("count"), rate(F.sum("n"), span).alias("avg"))
    place = Window.partitionBy("as_of").orderBy(F.desc("n"), "word")
    return (
        shown.withColumn("rank", F.row_number().over(place))
        .join(totals, "as_of")
        .select("as_of", "word", "n", "rank", "count", "avg")
    )

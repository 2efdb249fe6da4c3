"""Column expressions used across operators.

All are compositions of built-in functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text layout of a displayed time (to the second, in UTC).
DISPLAY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

#: Dashboard line for one keyword: its label and mention count.
MENTION_LINE_FORMAT = "%s: %d tweets"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: str | Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``c`` (exact integer floor, also below 0)."""
    c = _col(c)
    return c - F.pmod(c, F.lit(step))


def epoch_second_from_ms(ms: str | Column) -> Column:
    """Epoch milliseconds to epoch seconds, rounded down."""
    return (floor_to(ms, 1000) / 1000).cast("long")


def or_zero(c: str | Column) -> Column:
    """Null or missing becomes 0."""
    return F.coalesce(_col(c), F.lit(0).cast("long"))


def row_id(sec: str | Column, word: str | Column | None = None) -> Column:
    """Stored row key: the second as text, followed by the word with no separator."""
    key = _col(sec).cast("string")
    return key if word is None else F.concat(key, _col(word))


def trim_space(c: str | Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_count_text(c: str | Column) -> Column:
    """True when the text, trimmed of outer white space, is one or more ASCII digits."""
    return F.coalesce(trim_space(c).rlike("^[0-9]+$"), F.lit(False))


#: Put behind a value to tell whether parsing stopped where the value ends.
_END_OF_VALUE = "end-of-value-6f1c0d9b7a534e28"


def parse_json_value(c: str | Column) -> Column:
    """The text as a variant if it is exactly one valid JSON value, else null.

    Spark's parser stops behind the first value and ignores what follows. The text is
    therefore parsed as the first of two array elements: with anything behind the value,
    the second one is not where it should be.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit(f', "{_END_OF_VALUE}"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == _END_OF_VALUE) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def json_field_type(variant: str | Column, field: str) -> Column:
    """JSON type of an object field of a parsed variant.

    ``'STRING'``, ``'BIGINT'`` (an integer), ``'DECIMAL(p,s)'``, ``'DOUBLE'``,
    ``'BOOLEAN'``, ``'VOID'`` (JSON null), ``'OBJECT<...>'`` or ``'ARRAY<...>'``;
    null when the field is absent or the value is not an object.
    """
    return F.schema_of_variant(F.try_variant_get(_col(variant), f"$.{field}", "variant"))


def mention_line(label: str | Column, n: str | Column) -> Column:
    """Dashboard line for a keyword, ``<label>: <n> tweets``."""
    return F.format_string(MENTION_LINE_FORMAT, _col(label), _col(n))


def display_time(sec: str | Column) -> Column:
    """Epoch second as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    utc_wall = F.to_utc_timestamp(F.timestamp_seconds(_col(sec)), F.current_timezone())
    return F.date_format(utc_wall, DISPLAY_TIME_FORMAT)


def display_number(n: str | Column) -> Column:
    """Integer with a comma every three digits and no decimals (``1,234,567``)."""
    return F.format_number(_col(n), 0)

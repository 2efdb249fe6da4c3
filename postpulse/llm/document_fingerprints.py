"""Order MinHash fingerprints: likeness of texts by edits, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import fresh_name

#: Characters of a shingle, entries of a fingerprint and hexadecimal digits of an entry.
SHINGLE, ENTRIES, DIGITS = 8, 32, 4
#: Shingles looked at for each entry, on average. An entry takes the smallest two.
LOOKED_AT = 5
#: A candidate is one number. From its hash it has the rank in the upper bits and the entry
#: below them; the lowest bits are its place in the text.
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1
_ENTRY_BITS = ENTRIES - 1 << _PLACE_BITS
_NONE = "-" * DIGITS


def _held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, not at every place that names it."""
    return F.transform(F.array(value), use)[0]


def _candidates(text: Column) -> Column:
    """Shingles whose hashes are low enough to count for an entry, as sorted numbers.

    The bound falls with the text's length, so about ENTRIES * LOOKED_AT are left of most
    texts. All occurrences of a shingle pass or none; where a long text repeats so few
    shingles that hardly any pass, all do. Four bytes a character make it quick to cut a
    shingle out anywhere.
    """
    def hashed(data: Column, place: Column) -> Column:
        return F.xxhash64(F.substring(data, place, F.lit(SHINGLE * 4)))

    def chosen(data: Column) -> Column:
        size = F.octet_length(data)
        places = F.sequence(F.lit(1), F.greatest(F.lit(1), size - 4 * SHINGLE + 1), F.lit(4))
        share = F.lit(4.0 * ENTRIES * LOOKED_AT) / F.greatest(size, F.lit(1))
        bound = F.when(share >= 1, F.lit((1 << 63) - 1)).otherwise(((share * 2 - 1) * float(1 << 63)).cast("long"))
        low = _held(bound, lambda top: F.filter(places, lambda i: hashed(data, i) <= top))
        return F.transform(_held(low, lambda x: F.when(F.size(x) < ENTRIES, places).otherwise(x)),
                           lambda i: hashed(data, i).bitwiseAND(F.lit(~_PLACES)).bitwiseOR(F.least(i, F.lit(_PLACES))))

    return F.sort_array(_held(F.encode(text, "UTF-32"), chosen))


def _numbered(found: Column) -> Column:
    """Number the occurrences of each shingle: the first keeps the shingle's hash, and each
    later one takes a new hash that ranks behind it. The order of the result is open."""
    def key(x: Column) -> Column:
        return F.shiftright(x, _PLACE_BITS)

    def number(x: Column) -> Column:
        size = F.size(x)
        firsts = F.filter(F.transform(x, lambda c, i: F.when(
            (i == 0) | (key(c) != key(F.get(x, i - 1))), i).otherwise(F.lit(-1))), lambda i: i >= 0)

        def spread(first: Column) -> Column:
            ends = F.concat(F.slice(first, F.lit(2), size), F.array(size))
            numbers = F.flatten(F.zip_with(first, ends, lambda a, b: F.sequence(F.lit(0), b - a - 1)))
            return F.when(F.size(first) == size, x).otherwise(F.zip_with(x, numbers, lambda c, n: F.when(n == 0, c).otherwise(
                F.greatest(c, F.xxhash64(key(c), n).bitwiseAND(F.lit(~_PLACES)).bitwiseOR(c.bitwiseAND(F.lit(_PLACES)))))))

        return _held(firsts, spread)

    return _held(found, number)


def fingerprint(text: Column) -> Column:
    """Order MinHash of a text: ENTRIES entries of DIGITS hexadecimal digits, one after another.

    A text's shingles of SHINGLE characters are numbered by occurrence and dealt to the
    entries by their hashes. The two of lowest rank in each entry, in the order in which the
    text has them, are hashed together. An entry that gets no shingle is dashes. A text
    shorter than a shingle is one shingle; a null text counts as empty. Equal texts have
    equal fingerprints. No text leaves its row, so nothing is shuffled.
    """
    def regrouped(x: Column) -> Column:
        """The entry in the upper six bits, then the rank, then the place."""
        return F.shiftleft(x.bitwiseAND(F.lit(_ENTRY_BITS)), 34).bitwiseOR(
            F.shiftleft(F.shiftrightunsigned(x.bitwiseXOR(F.lit(-1 << 63)), 30), _PLACE_BITS)).bitwiseOR(
            x.bitwiseAND(F.lit(_PLACES)))

    def entry(x: Column) -> Column:
        return F.shiftrightunsigned(x, 58)

    def pair(x: Column, i: Column) -> Column:
        """The entry that begins at ``i``: its two shingles in text order, hashed."""
        two = F.filter(F.slice(x, i + 1, F.lit(2)), lambda c: entry(c) == entry(F.get(x, i)))
        ordered = F.sort_array(F.transform(two, lambda c: F.struct(
            c.bitwiseAND(F.lit(_PLACES)).alias("place"), F.shiftright(c, _PLACE_BITS).alias("shingle"))))
        return F.struct(entry(F.get(x, i)), F.right(F.lpad(
            F.hex(F.xxhash64(F.transform(ordered, lambda c: c["shingle"]))), 16, "0"), F.lit(DIGITS)))

    def signed(x: Column) -> Column:
        leads = F.filter(F.transform(x, lambda c, i: F.when(
            (i == 0) | (entry(c) != entry(F.get(x, i - 1))), i).otherwise(F.lit(-1))), lambda i: i >= 0)
        return _held(F.map_from_entries(F.transform(leads, lambda i: pair(x, i))), lambda made: F.array_join(F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit(ENTRIES - 1).cast("long")),
            lambda e: F.coalesce(F.try_element_at(made, e), F.lit(_NONE))), ""))

    return F.lower(_held(F.sort_array(F.transform(_numbered(_candidates(F.coalesce(text, F.lit("")))), regrouped)), signed))


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1.

    Equal entries are counted among those that either text has. Two shingles stand behind
    each, so the share of common shingles is the square root of that share; it is turned
    into the part of each text that the other has too. Null fingerprints give null.
    """
    starts = F.sequence(F.lit(1), F.lit(ENTRIES * DIGITS), F.lit(DIGITS))

    def entries(value: Column) -> Column:
        return F.transform(starts, lambda i: F.substring(value, i, F.lit(DIGITS)))

    pairs = F.zip_with(entries(one), entries(other), lambda a, b: F.when((a != _NONE) | (b != _NONE), a == b))
    used = F.size(F.filter(pairs, lambda x: x.isNotNull()))
    common = F.sqrt(F.size(F.filter(pairs, lambda x: x)) / used)
    return F.when(one.isNull() | other.isNull(), None).otherwise(2 * common / (1 + common))


def add_fingerprints(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text. Repeated rows get equal ones, an empty table
    stays empty, and if ``name`` is taken, underscores are added to it."""
    return docs.withColumn(fresh_name(docs, name), fingerprint(F.col(text_column)))

"""Find stretches of text that repeat a passage over and over, and keep the passage once.

A run is a stretch of words with smallest period q, that is, words q apart are equal, which
no neighbouring word extends. Runs are found by internal pattern matching: a long enough run
holds a block that starts at a multiple of its length, a power of two, and holds it again one
period later. So each block is looked up in the windows behind it, in a wavelet tree over the
suffix array. Where a window holds many occurrences, they are evenly spaced, and a few of them
tell which periods are possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.llm.common import fresh_name, slices
from postpulse.llm.words import hash_words, mix

#: Words of the shortest run, and how often a run at least holds its period.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: The shortest blocks are of this power of two: a run of LEAST_WORDS holds one of them and
#: its repetition.
_LEAST_POWER = 3

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class Suffixes:
    """Suffix array of a sequence. ``ranks[k][i]`` is the first place in it of the suffixes
    that share 2**k letters with suffix ``i``, so equal ranks mean equal stretches."""

    def __init__(self, letters: np.ndarray):
        n = self.size = len(letters)
        self.ranks: list[np.ndarray] = []
        key = letters.astype(np.int64)
        while True:
            self.order = np.argsort(key, kind="stable")
            fresh = np.concatenate(([True], np.diff(key[self.order]) != 0))
            rank = np.full(n + 1, -1, np.int64)
            rank[self.order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
            self.ranks.append(rank)
            step = 1 << len(self.ranks) - 1
            if fresh.all():
                return
            behind = np.zeros(n, np.int64)
            behind[: max(0, n - step)] = rank[step:n] + 1
            key = rank[:n] * (n + 1) + behind

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal letters from places ``i`` and ``j`` (not the same) on."""
        start = i
        for k in range(len(self.ranks) - 1, -1, -1):
            step = np.where(self.ranks[k][i] == self.ranks[k][j], 1 << k, 0)
            i, j = i + step, j + step
        return i - start

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal letters right before places ``i`` and ``j`` (not the same)."""
        start = i
        for k in range(len(self.ranks) - 1, -1, -1):
            a, b = i - (1 << k), j - (1 << k)
            inside = (a >= 0) & (b >= 0)
            step = np.where(inside & (self.ranks[k][np.where(inside, a, -1)] == self.ranks[k][np.where(inside, b, -1)]), 1 << k, 0)
            i, j = i - step, j - step
        return start - i


class WaveletTree:
    """Numbers below ``2**bits`` by their bits: for any range of the sequence it tells how many
    are below a value, and which is the k-th smallest, both for many ranges at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            one = values >> bit & 1 == 1
            zeros = np.concatenate(([0], np.cumsum(~one)))
            self.levels.append((bit, zeros))
            values = np.concatenate((values[~one], values[one]))

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        total = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = value >> bit & 1 == 1
            total += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            k = np.where(one, k - (b - a), k)
            found |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found


def _possible_periods(text: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places and the periods that a run through them may have."""
    starts, lows, highs, sizes = [], [], [], []
    for power in range(_LEAST_POWER, len(text.ranks)):
        at = np.arange(0, text.size - (1 << power) + 1, 1 << power)
        low = text.ranks[power][at]
        high = low + np.bincount(text.ranks[power][:-1], minlength=text.size)[low]
        again = high > low + 1
        for held, new in ((starts, at), (lows, low), (highs, high), (sizes, np.full(len(at), 1 << power))):
            held.append(new[again])
    start, low, high, size = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (starts, lows, highs, sizes))
    tree = WaveletTree(text.order, (text.size + 1).bit_length())
    places, periods = [], []
    for first, last in ((start + 1, start + size), (start + size + 1, start + 2 * size - 1)):
        before = tree.below(low, high, np.minimum(first, text.size))
        count = tree.below(low, high, np.minimum(last + 1, text.size)) - before
        one = count > 0
        at, a, b, before, count = start[one], low[one], high[one], before[one], count[one]
        found = tree.smallest(a, b, before)
        two = count > 1
        second = tree.smallest(a[two], b[two], before[two] + 1)
        places += at, at[two]
        periods += found - at, second - at[two]
        # Three or more lie one period of the block apart, all in one stretch with this period.
        # A longer period moves the block's own stretch onto that one, end onto end.
        many = count[two] > 2
        at, found, gap = at[two][many], found[two][many], (second - found[two])[many]
        places += at, at, at
        periods += (gap, found - at + text.common_before(at, at + gap) - text.common_before(found, found + gap),
                    found - at + text.common(found, found + gap) - text.common(at, at + gap))
    return np.concatenate(places), np.concatenate(periods)


def runs_of(letters: np.ndarray) -> np.ndarray:
    """All runs of a sequence as rows (start, length, period), by start and then period."""
    if len(letters) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    text = Suffixes(letters)
    place, period = _possible_periods(text)
    fits = (period > 0) & (place + period < text.size)
    place, period = place[fits], period[fits]
    start = place - text.common_before(place, place + period)
    length = place + period + text.common(place, place + period) - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    runs = np.unique(np.stack([start, length, period], axis=1)[long], axis=0)
    # Multiples of a run's period give the same stretch; the smallest comes first.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _with_repeats(texts: pa.Array) -> dict[int, np.ndarray]:
    """Runs of each text that has any. Most texts repeat no eight words and are passed over."""
    words = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    shingle, whole = words.shingles(1 << _LEAST_POWER)
    key = mix(shingle + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[whole]
    order = np.argsort(key)
    again = key[order][1:] == key[order][:-1]
    kept = np.unique(owner[whole][order[1:][again]])
    if not len(kept):
        return {}
    chosen = np.isin(owner, kept)
    # Letters of one text are unlike those of another, so no run crosses a border.
    _, letters = np.unique(mix(words.hashes[chosen] + owner[chosen].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)),
                           return_inverse=True)
    begins = np.concatenate(([0], np.cumsum(np.diff(words.first)[kept])))
    runs = runs_of(letters)
    where = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs[:, 0] -= begins[where]
    return {int(kept[i]): runs[where == i] for i in np.unique(where)}


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without what a run holds behind its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]


def add_runs(docs: DataFrame, text_column: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each text (start and length in words, period) and the text
    that is left when each run keeps only its first period, words joined by single spaces.

    Words are whatever stands between ASCII white space. Null and empty texts have no runs and
    leave an empty text; repeated rows get equal results; an empty table stays empty. Taken
    column names get underscores. Words are compared by 64-bit hashes. A worker holds up to
    about 500 bytes for each word of its longest text.
    """
    runs = fresh_name(docs, runs)
    collapsed = fresh_name(docs.withColumn(runs, F.lit(0)), collapsed)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, at):
            found = _with_repeats(part.column(at))
            rows, left = [], []
            for i, text in enumerate(part.column(at).to_pylist()):
                words = (text or "").encode().split()
                own = found.get(i)
                left.append(b" ".join(words if own is None else collapse(words, own)).decode())
                rows.append([] if own is None else [dict(zip(("start", "length", "period"), x)) for x in own.tolist()])
            yield pa.record_batch([*part.columns, pa.array(rows, _RUN_TYPE), pa.array(left, pa.string())],
                                  [*part.schema.names, runs, collapsed])

    return docs.mapInArrow(run, StructType([*docs.schema, *docs.select(
        F.lit(None).cast(RUNS).alias(runs), F.lit(None).cast("string").alias(collapsed)).schema]))

"""Find documents that hold benchmark items, by SimHash of item-sized windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import fresh_name, read, slices, stored
from postpulse.llm.words import hash_words, mix

#: Words in a shingle, and the least similarity of a window and an item.
WORDS, SIMILARITY = 5, 0.8
#: Bits of a fingerprint, and the largest distance of two fingerprints that are compared.
#: Windows at the least similarity differ in 19 bits on average; one in 500 in over 31.
BITS, RADIUS = 128, 31
#: Benchmark items that are held at once; more are searched in further passes.
ITEMS_AT_ONCE = 50_000


#: From this many fingerprints on, near blocks are looked up instead of compared one by one.
LOOKUP_FROM = 5_000
#: Pairs of fingerprints that are looked at in one go.
PAIRS_AT_ONCE = 1 << 21


def _fingerprints(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes: every bit goes with the weighted majority."""
    words = np.stack([mix(shingles + np.uint64(i)) for i in range(BITS // 64)], axis=-1)
    bits = np.unpackbits(words.view(np.uint8), axis=-1)
    sums = np.einsum("ws,wsb->wb", weights, bits, dtype=np.float32)
    return np.packbits(sums * 2 > weights.sum(axis=1)[:, None], axis=1)


class HammingIndex:
    """Finds all fingerprints within RADIUS bits of others, by blocks of their bits.

    Two such fingerprints differ in at most RADIUS // 4 bits in one of their quarters, and in
    at most RADIUS // 8 in one half of that. Of random pairs 0.4% do. Among many fingerprints
    the halves are looked up, with each difference they may have, in lists sorted by them;
    few are faster compared quarter by quarter.
    """

    def __init__(self, prints: np.ndarray):
        self.quarters = prints.view(np.uint32)
        self.order = self.starts = None
        if len(prints) >= LOOKUP_FROM:
            halves = prints.view(np.uint16)
            self.order = np.argsort(halves, axis=0).astype(np.uint32)
            counts = [np.bincount(half, minlength=1 << 16) for half in halves.T]
            self.starts = np.array([np.concatenate(([0], np.cumsum(n))) for n in counts], np.uint32)

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``prints``, row of the index) with a near quarter, each once."""
        quarters = prints.view(np.uint32)
        if self.order is None:
            near = np.zeros((len(prints), len(self.quarters)), bool)
            for own, others in zip(quarters.T, self.quarters.T):
                near |= np.bitwise_count(own[:, None] ^ others) <= RADIUS // 4
            return np.nonzero(near)
        every = np.arange(1 << 16, dtype=np.uint16)
        changes = every[np.bitwise_count(every) <= RADIUS // 8]
        pairs = []
        for i, half in enumerate(prints.view(np.uint16).T):
            keys = (half[:, None] ^ changes).astype(np.int64)
            first = self.starts[i][keys].astype(np.int64).ravel()
            n = self.starts[i][keys + 1].ravel() - first
            row = np.repeat(np.arange(keys.size) // len(changes), n)
            item = self.order[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n), i]
            near = np.bitwise_count(quarters[row, i // 2] ^ self.quarters[item, i // 2]) <= RADIUS // 4
            pairs.append(row[near] * len(self.quarters) + item[near])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.quarters))

    def within_radius(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """All pairs (row of ``prints``, row of the index) that differ in at most RADIUS bits."""
        step = max(1, PAIRS_AT_ONCE // len(self.quarters))
        for start in range(0, len(prints), step):
            part = prints[start : start + step]
            row, item = self.candidates(part)
            near = np.bitwise_count(part.view(np.uint32)[row] ^ self.quarters[item]).sum(axis=1) <= RADIUS
            yield from zip((row[near] + start).tolist(), item[near].tolist())


class BenchmarkIndex:
    """Shingles, weights and fingerprints of benchmark items, grouped by length in words.

    A shingle weighs one divided by the number of different items that hold it, so that
    phrases common to many items prove little. ``shared`` and ``holders`` tell that number
    for the shingles that more than one item of the whole benchmark holds.
    """

    def __init__(self, ids: list[int], texts: list[str], shared: np.ndarray, holders: np.ndarray):
        found = hash_words(pa.array(texts, pa.string()), fold_case=True)
        hashes, _ = found.shingles(WORDS)
        spans = list(zip(ids, found.first[:-1].tolist(), np.diff(found.first).tolist()))
        items = [(i, hashes[start : start + n - WORDS + 1], n) for i, start, n in spans if n >= WORDS]
        #: Ids of items with too few words for a shingle, by length and hash of all words.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, start, n in spans:
            if 0 < n < WORDS:
                self.short.setdefault(n, {}).setdefault(int(found.sequence(start, start + n)), []).append(i)
        self.known = np.unique(np.concatenate([x for _, x, _ in items] or [np.zeros(0, np.uint64)]))
        self.weight = np.ones(len(self.known) + 1, np.float32)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        at = self.places(shared)
        self.weight[at[at < len(self.known)]] = 1 / holders[at < len(self.known)]
        self.lengths: dict[int, tuple[list[int], np.ndarray, HammingIndex]] = {}
        for n in sorted({n for *_, n in items}):
            own = [(i, x) for i, x, m in items if m == n]
            rows = np.stack([x for _, x in own])
            # Some rows at a time: the bits of all shingles of many items would not fit in memory.
            prints = [self._prints(rows[i : i + 1000]) for i in range(0, len(rows), 1000)]
            self.lengths[n] = [i for i, _ in own], rows, HammingIndex(np.concatenate(prints))

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Place of each shingle in ``known``, or the length of that if no item holds it."""
        out = np.full(shingles.shape, len(self.known))
        maybe = self.maybe[shingles >> np.uint64(44)]
        at = np.searchsorted(self.known, shingles[maybe])
        at[at == len(self.known)] = 0
        out[maybe] = np.where(self.known[at] == shingles[maybe], at, len(self.known))
        return out

    def _prints(self, rows: np.ndarray) -> np.ndarray:
        """Fingerprints of rows of shingles, unknown ones with the mean weight of the others.

        Roots of the weights go in, so that similar rows have near fingerprints however
        uneven the weights are.
        """
        at = self.places(rows)
        known, weights = at < len(self.known), self.weight[at]
        mean = (weights * known).sum(axis=1) / np.maximum(1, known.sum(axis=1), dtype=np.float32)
        return _fingerprints(rows, np.sqrt(np.where(known, weights, mean[:, None]), dtype=np.float32))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text, item, first word, similarity) for each item that a window matches;
        of several windows the most similar one, then the first."""
        found = hash_words(texts, fold_case=True)
        hashes, whole = found.shingles(WORDS)
        hits = (self.places(hashes) < len(self.known)) & whole if len(self.known) else np.zeros(len(hashes), bool)
        for text in np.unique(np.searchsorted(found.first, np.flatnonzero(hits), "right") - 1).tolist():
            start, stop = found.first[text], found.first[text + 1]
            for item, (first, alike) in self._matches(hashes[start:stop], hits[start:stop]).items():
                yield text, item, first, alike
        for n, items in self.short.items():
            hashes, whole = found.shingles(n)
            at = np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64)) & whole)
            texts_at = np.searchsorted(found.first, at, "right") - 1
            _, firsts = np.unique(np.stack((texts_at.astype(np.uint64), hashes[at])), axis=1, return_index=True)
            for i in firsts.tolist():
                for item in items[int(hashes[at[i]])]:
                    yield int(texts_at[i]), item, int(at[i] - found.first[texts_at[i]]), 1.0

    def _matches(self, hashes: np.ndarray, hits: np.ndarray) -> dict[int, tuple[int, float]]:
        best: dict[int, tuple[int, float]] = {}
        sums = np.concatenate(([0], np.cumsum(hits)))
        for n, (ids, rows, index) in self.lengths.items():
            size = min(n, len(hashes)) - WORDS + 1  # a shorter text is one window
            # A window needs this many shingles of any items; with fewer none is similar.
            least = size - (1 / SIMILARITY - 1) * (n - WORDS + 1) - 1e-6
            ends = sums[size : len(hashes) - WORDS + 2]
            starts = np.flatnonzero(ends - sums[: len(ends)] >= least)
            for part in np.array_split(starts, -(-len(starts) // 1000)) if len(starts) else ():
                windows = hashes[part[:, None] + np.arange(size)]
                for w, i in index.within_radius(self._prints(windows)):
                    alike = self._similarity(windows[w], rows[i])
                    if alike >= SIMILARITY and alike > best.get(ids[i], (0, 0))[1]:
                        best[ids[i]] = int(part[w]), alike
        return best

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Weight of the common shingles, repeated ones as often as both have them, by the
        weight of all. Those that the item lacks weigh as much as its own do on average, so
        that it does not matter how often the rest of the benchmark repeats the item."""
        names, at = np.unique(np.concatenate((window, item)), return_inverse=True)
        x, y = (np.bincount(part, minlength=len(names)) for part in (at[: len(window)], at[len(window) :]))
        weights = self.weight[self.places(names)].astype(float)
        whole, common = (weights * y).sum(), np.minimum(x, y)
        return float((weights * common).sum() / (whole + whole / len(item) * (len(window) - common.sum())))


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct shingles beside a hash of all its words."""
    for part in slices(batches, 0):
        found = hash_words(part.column(0), fold_case=True)
        hashes, whole = found.shingles(WORDS)
        spans = list(zip(found.first[:-1].tolist(), found.first[1:].tolist()))
        own = [np.unique(hashes[start:stop][whole[start:stop]]) for start, stop in spans]
        items = np.repeat(np.array([found.sequence(*span) for span in spans], np.uint64), [len(x) for x in own])
        yield pa.record_batch([pa.array(items.view(np.int64)), pa.array(np.concatenate(own).view(np.int64))],
                              ["item", "shingle"])


def _shared_shingles(benchmark: DataFrame, text_column: str) -> DataFrame:
    """Shingles that several different items hold, and how many do: shingle, n. Items are
    the same if their words are."""
    return stored(benchmark.select(text_column).mapInArrow(_item_shingles, "item long, shingle long").distinct()
                  .groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "benchmark-leaks")


def _index(ids: list[int], texts: list[str], shared: DataFrame) -> BenchmarkIndex:
    """Index of some items, with the shared shingles that are among theirs."""
    hashes, whole = hash_words(pa.array(texts, pa.string()), fold_case=True).shingles(WORDS)
    held = shared.sparkSession.sparkContext.broadcast(np.unique(hashes[whole]).view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.isin(batch.column(0).to_numpy(), held.value)))

    own = shared.mapInArrow(run, "shingle long, n long").toArrow()
    return BenchmarkIndex(ids, texts, own.column("shingle").to_numpy().view(np.uint64), own.column("n").to_numpy())


def _indexes(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[BenchmarkIndex]:
    """Indexes of ITEMS_AT_ONCE items each, fetched one after another."""
    rows = (benchmark.select(F.col(id_column).cast("long"), text_column)
            .where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).toLocalIterator())
    shared = _shared_shingles(benchmark, text_column)
    ids, texts = [], []
    for item, text in rows:
        ids.append(item)
        texts.append(text)
        if len(ids) == ITEMS_AT_ONCE:
            yield _index(ids, texts, shared)
            ids, texts = [], []
    if ids:
        yield _index(ids, texts, shared)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Benchmark items inside documents: doc_id, item_id, first_word, similarity.

    For each item, windows of as many words are compared with it, wherever they lie in a
    document, or the whole document if it is shorter; A-Z count as a-z. A row means that some window shares at least 80% of its
    weighted five-word shingles with the item, and tells the first word (from 0) of the
    most similar one. Documents without such a window have no row.

    A shingle weighs less the more different items of the benchmark hold it. Items of under
    five words are one shingle as a whole, and match wherever all their words stand in a
    row. Null or empty texts match nothing. Rows that repeat give repeated results; items
    that repeat give a result for each id. Other columns are ignored; empty tables give no
    rows.

    Windows with too few shingles of any item to be similar to one are passed over. The
    others get a SimHash fingerprint; items with a near block of bits are candidates, which
    includes all within the radius (see ``HammingIndex``), and exact similarity decides.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, item_id long, first_word long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, item_column, item_text_column):
        found = found.unionAll(chosen.mapInArrow(_rows(docs.sparkSession.sparkContext.broadcast(index)), schema))
    return found


def _rows(index: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            if rows := list(index.value.search(part.column(1))):
                texts, *others = zip(*rows)
                yield pa.record_batch([part.column(0).take(pa.array(texts)), *map(pa.array, others)],
                                      ["doc_id", "item_id", "first_word", "similarity"])
    return run


def _flags(index: Broadcast):
    def run(texts: pa.Array) -> pa.Array:
        flags, start = np.zeros(len(texts), bool), 0
        for part in slices([pa.record_batch([texts], ["text"])], 0):
            flags[[start + text for text, *_ in index.value.search(part.column(0))]] = True
            start += part.num_rows
        return pa.array(flags)
    return run


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    name = fresh_name(docs, "leaks")
    marked = docs.withColumn(name, F.lit(False))
    for index in _indexes(benchmark, "item_id", "text"):
        leaks = F.arrow_udf(_flags(docs.sparkSession.sparkContext.broadcast(index)), "boolean")
        marked = marked.withColumn(name, F.col(name) | leaks("text"))
    return marked.where(~F.col(name)).drop(name)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and its place."""
    return benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))

"""Remove passages that an earlier document has as well, found by difference-cover anchors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import read, slices, stored
from postpulse.llm.words import Words, hash_words

#: Words of the shortest passage that counts as repeated.
WINDOW = 13
#: Anchors begin at places whose remainder by PERIOD is in COVER. Every difference of two
#: places is one of two of these remainders, so in equal passages of WINDOW words some
#: anchor begins at the same word of both, and it ends within them.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
#: Text in a slice, in bytes, and slices whose hashes one bucket could hold.
SLICE_TEXT, BUCKET_SLICES = 4 << 20, 8
#: Stands for a missing id: later than all others.
_NO_ID = np.iinfo(np.int64).max


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as compressed slices, numbered by partition and place."""
    number = TaskContext.get().partitionId() << 32
    for part in slices(batches, size=SLICE_TEXT):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(part)
        yield pa.record_batch([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["slice", "docs"])
        number += 1


class _Slice:
    """The documents of a slice with the hashes of their words."""

    def __init__(self, packed: pa.Scalar):
        table = pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks()
        self.ids, self.texts = table.column(0), table.column(1).chunk(0)
        self.words: Words = hash_words(self.texts)
        counts = np.diff(self.words.first)
        self.doc = np.repeat(self.ids.fill_null(_NO_ID).to_numpy(), counts)
        self.row = np.repeat(np.arange(len(counts)), counts)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the anchors, and the words where they begin."""
        hashes, whole = self.words.shingles(ANCHOR)
        place = np.arange(len(hashes)) - self.words.first[self.row]
        at = np.flatnonzero(whole & np.isin(place % PERIOD, COVER))
        return hashes[at], at

    def windows(self, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and first words of the windows around anchors that other documents have:
        in other slices, as ``elsewhere`` tells for each distinct anchor, or in this one."""
        hashes, at = self.anchors()
        names, group = np.unique(hashes, return_inverse=True)
        low, high = np.full(len(names), len(self.ids)), np.full(len(names), -1)
        np.minimum.at(low, group, self.row[at])
        np.maximum.at(high, group, self.row[at])
        near = np.zeros(len(self.row), bool)
        shared = at[(elsewhere | (low < high))[group]]
        for back in range(PERIOD):  # a window with the anchor begins up to so many words before it
            near[np.maximum(shared - back, 0)] = True
        hashes, whole = self.words.shingles(WINDOW)
        at = np.flatnonzero(whole & near)
        return hashes[at], at


def _buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2 ** bits equal ranges of hashes begins in sorted ``values``."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    return np.concatenate(([0], np.searchsorted(values, edges), [len(values)]))


def _ask(number: int, bits: int, names: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket that holds hashes of a slice: bucket, slice and packed columns."""
    edges = _buckets(names, bits)
    rows = [i for i in range(1 << bits) if edges[i] < edges[i + 1]]
    packed = [pa.array([x[edges[i] : edges[i + 1]].tobytes() for i in rows], pa.binary()) for x in columns]
    return pa.record_batch([pa.array(rows, pa.int32()), pa.array([number] * len(rows), pa.int64()), *packed],
                           ["bucket", "slice", "hashes", "docs"][: 2 + len(columns)])


def _answer(step: int, bucket: pa.Table, flags: np.ndarray, sizes: list[int]) -> pa.Table:
    stops = np.cumsum(sizes)
    return pa.table({"slice": bucket.column("slice"), "bucket": bucket.column("bucket"),
                     "step": pa.array([step] * len(sizes), pa.int32()),
                     "flags": pa.array([np.packbits(flags[b - n : b]).tobytes() for n, b in zip(sizes, stops)], pa.binary())})


def _told(answers: pa.Table, step: int, names: np.ndarray, bits: int) -> np.ndarray:
    """The flags that came back for the sorted hashes of a slice."""
    edges, out = _buckets(names, bits), np.zeros(len(names), bool)
    for row in answers.select(["step", "bucket", "flags"]).to_pylist():
        if row["step"] == step:
            a, b = edges[row["bucket"]], edges[row["bucket"] + 1]
            out[a:b] = np.unpackbits(np.frombuffer(row["flags"], np.uint8), count=b - a)
    return out


def _first_docs(own: _Slice, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows, the smallest id with each, and for every window its first word and
    the place of its hash among the distinct ones."""
    hashes, at = own.windows(elsewhere)
    names, group = np.unique(hashes, return_inverse=True)
    lowest = np.full(len(names), _NO_ID)
    np.minimum.at(lowest, group, own.doc[at])
    return names, lowest, at, group


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove words that stand in a passage which a document with a smaller id has too.

    A passage is WINDOW words in a row; words are runs of anything but ASCII white space.
    Returns one row per row of ``docs``: doc_id, n_words, n_removed and kept_sha256, the
    hash of the other words joined by single spaces. All passages are judged on the input.

    Null texts have no words. Rows with equal ids never take words from each other; rows
    without id count as later than all others, and not than each other. Texts of fewer than
    WINDOW words stay whole; an empty table gives no rows; other columns are ignored.

    Documents are packed into slices of a few megabytes. A slice sends the distinct hashes
    of its anchors to buckets, and learns which of them other slices have. Only windows
    around shared anchors are then hashed whole and sent with their smallest id; the answer
    tells which of them began in an earlier document. A passage that a third of all
    documents hold is one hash in each slice, and answers are one bit for each hash.
    """
    job = "repeated-passages"
    packed = stored(docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        _pack, "slice long, docs binary"), job)
    bits = max(0, (packed.count() // BUCKET_SLICES).bit_length())

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, held in zip(batch.column(0).to_pylist(), batch.column(1)):
                names = np.unique(_Slice(held).anchors()[0])
                # Within a bucket 32 bits are enough: a chance match only adds a candidate.
                yield _ask(number, bits, names, (names << np.uint64(bits) >> np.uint64(32)).astype(np.uint32))

    def shared_anchors(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint32) for x in bucket.column("hashes")]
        _, group, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        return _answer(1, bucket, counts[group] > 1, list(map(len, parts)))

    answer = "slice long, bucket int, step int, flags binary"
    known = stored(packed.mapInArrow(ask_anchors, "bucket int, slice long, hashes binary")
                   .groupBy("bucket").applyInArrow(shared_anchors, answer), job)

    def ask_windows(held: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Slice(held.column("docs")[0])
        names, lowest, *_ = _first_docs(own, _told(answers, 1, np.unique(own.anchors()[0]), bits))
        return pa.Table.from_batches([_ask(held.column("slice")[0].as_py(), bits, names, names, lowest)])

    def earlier_windows(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in bucket.column("hashes")]
        ids = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in bucket.column("docs")])
        names, group = np.unique(np.concatenate(parts), return_inverse=True)
        lowest = np.full(len(names), _NO_ID)
        np.minimum.at(lowest, group, ids)
        return _answer(2, bucket, lowest[group] < ids, list(map(len, parts)))

    earlier = stored(packed.groupBy("slice").cogroup(known.groupBy("slice"))
                     .applyInArrow(ask_windows, "bucket int, slice long, hashes binary, docs binary")
                     .groupBy("bucket").applyInArrow(earlier_windows, answer), job)

    def remove(held: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Slice(held.column("docs")[0])
        names, lowest, at, group = _first_docs(own, _told(answers, 1, np.unique(own.anchors()[0]), bits))
        gone = at[_told(answers, 2, names, bits)[group] | (lowest[group] < own.doc[at])]
        edge = np.zeros(len(own.row) + 1, int)
        edge[gone] += 1
        edge[gone + WINDOW] -= 1
        keep = np.cumsum(edge)[:-1] == 0
        rows = []
        for text, a, b in zip(own.texts.to_pylist(), own.words.first[:-1].tolist(), own.words.first[1:].tolist()):
            kept = keep[a:b]
            words = compress((text or "").encode().split(), kept.tolist())
            rows.append((b - a, b - a - int(kept.sum()), hashlib.sha256(b" ".join(words)).hexdigest()))
        return pa.table([own.ids, *map(pa.array, zip(*rows))], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return packed.groupBy("slice").cogroup(known.unionAll(earlier).groupBy("slice")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeated_passages(read(spark, data_dir, "documents"))

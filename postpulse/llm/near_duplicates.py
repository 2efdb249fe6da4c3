"""Near-duplicate documents: MinHash bands find candidates, whole shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import fresh_name, read, slices, stored
from postpulse.llm.components import connected_components
from postpulse.llm.words import hash_words, mix

#: Bands of a signature and hash minima in each. Two sets with 80% in common share a
#: band with probability 1 - (1 - 0.8 ** 6) ** 50, all but 3 in ten million.
BANDS, ROWS = 50, 6
#: Shingles that one comparison task holds from each of its two blocks, about.
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (BANDS * ROWS, 1), np.uint32)
_BAND_SALTS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words; A-Z count as
    a-z. Fewer words make one shingle, no words an empty set."""
    found = hash_words(texts, fold_case=True)
    hashes, whole = found.shingles(words)
    for start, stop in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if 0 < stop - start < words:
            yield np.array([found.sequence(start, stop)])
        else:
            yield np.unique(hashes[start:stop][whole[start:stop]])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the set's minima under BANDS * ROWS universal hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(low, (values[i : i + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=low)
    keys = _BAND_SALTS.copy()
    for column in low.reshape(BANDS, ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _features(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, digests, keys = [], [], []
            for found in shingle_sets(part.column(1), words):
                sizes.append(len(found))
                digests.append(set_digest(found))
                keys.append(band_keys(found) if len(found) else None)
            yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(keys, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "set_digest", "bands"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            found = list(shingle_sets(part.column(0), words))
            yield pa.record_batch([pa.array([set_digest(x) for x in found], pa.binary()),
                                   pa.array([x.tobytes() for x in found], pa.binary())], ["set_digest", "shingles"])
    return run


def _links(percent: int, by_leader: bool):
    """Links inside one part of a cell: enough to connect whatever similar sets connect.

    Sets marked ``pivot`` are compared with all others of the part. ``by_leader`` is for
    parts whose one pivot is the leader: if such a part is the ``whole`` cell, the sets that
    stay apart from the leader are compared with all others too; if not, they are returned
    beside the leader as not ``linked``.
    """
    def run(part: pa.Table) -> pa.Table:
        pivot = part.column("pivot").to_numpy()
        order = np.argsort(~pivot, kind="stable")
        nodes, held = part.column("node").to_numpy()[order], part.column("shingles").to_pylist()
        sets = [np.frombuffer(held[i], np.uint64) for i in order]
        sizes = np.array([len(x) for x in sets])
        starts = np.cumsum(sizes) - sizes
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        group = np.arange(len(nodes))
        whole = by_leader and part.column("whole")[0].as_py()
        a, b = [], []
        for i in range(len(nodes) if whole else int(pivot.sum())):
            if whole and i and group[i] == group[0]:
                continue  # every node that stays apart from the leader is compared with this one
            mark = np.zeros(len(names), bool)
            mark[codes[starts[i] : starts[i] + sizes[i]]] = True
            shared = np.add.reduceat(mark[codes], starts, dtype=np.int64)
            alike = 100 * shared >= percent * (sizes + sizes[i] - shared)
            for other in np.unique(group[alike & (group != group[i])]):
                j = int(np.flatnonzero(alike & (group == other))[0])
                a.append(nodes[i])
                b.append(nodes[j])
                group[group == other] = group[i]
        apart = nodes[group != group[0]] if by_leader and not whole else nodes[:0]
        linked = np.arange(len(a) + len(apart)) < len(a)
        return pa.table({"a": pa.array([*a, *[nodes[0]] * len(apart)], pa.int64()),
                         "b": pa.array([*b, *apart], pa.int64()), "linked": pa.array(linked)})
    return run


def _cell_links(cells: DataFrame, sets: DataFrame, percent: int, job: str) -> DataFrame:
    """Links (a, b) between similar sets of each cell (leader, node, n_shingles).

    A cell is dealt out in blocks of about BLOCK_SHINGLES, and each block is compared with
    the leader. That is all for near copies of the leader. Only where sets of a divided cell
    stay apart from it, blocks of those meet all blocks of the cell.
    """
    kind = "a long, b long, linked boolean"

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(name))

    def own(count: str) -> Column:
        return F.array(F.pmod(F.xxhash64("node"), F.col(count)).cast("int"))

    def every(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    leads = F.col("leader") == F.col("node")
    sizes = blocks(cells, "blocks")
    found = stored(
        cells.join(sizes, "leader")
        .select("leader", "node", leads.alias("pivot"), (F.col("blocks") == 1).alias("whole"),
                F.explode(F.when(leads, every("blocks")).otherwise(own("blocks"))).alias("block"))
        .join(sets, "node").groupBy("leader", "block").applyInArrow(_links(percent, True), kind), job)

    apart = found.where("not linked").select(F.col("a").alias("leader"), F.col("b").alias("node")).join(
        cells, ["leader", "node"])
    divided = stored(blocks(apart, "others").join(sizes, "leader"), job)
    links = found.where("linked").select("a", "b")
    if divided.isEmpty():
        return links
    met = [rows.join(divided, "leader")
           .select("leader", "node", F.lit(pivot).alias("pivot"), F.explode(other).alias("other"), "blocks")
           .select("leader", "node", "pivot", "other", F.explode(block).alias("block"))
           for rows, pivot, other, block in ((apart, True, own("others"), every("blocks")),
                                             (cells, False, every("others"), own("blocks")))]
    return links.unionAll(
        met[0].unionAll(met[1]).join(sets, "node").groupBy("leader", "other", "block")
        .applyInArrow(_links(percent, False), kind).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles are alike, directly or through others.

    Two documents are linked if their common shingles are at least ``percent`` of all
    shingles of the two; this is checked on the full sets. Returns one row per row of
    ``docs``: doc_id, n_shingles, component_id (the smallest id of the group), kept
    (doc_id = component_id), set_digest (equal for equal sets) and leads (true for one set
    of each group, which has the smallest id if there is any, and for texts without words).

    Texts that are null or hold no words are linked with nothing and are kept. Repeated
    rows fall in one group and carry the same id, so all of them are kept. A group of
    rows that all lack an id has a null component_id; its rows and other rows without an
    id are kept. An empty table gives no rows; other columns are ignored.

    Documents with equal sets become one node first, however many there are. Every
    bucket of a band names its smallest node as leader, and a leader with all nodes that
    it met makes a cell. Inside cells, sets are compared with the leader and then, where
    they stay apart from it, with all others, so no link is lost although a bucket's
    pairs are never listed. Large cells are compared block by block, and near copies of a
    leader are sent out once however many there are.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    job = "near-duplicates"
    features = stored(chosen.mapInArrow(
        _features(words), "doc_id long, n_shingles long, set_digest binary, bands array<long>"), job)
    nodes = stored(
        features.where("n_shingles > 0").groupBy("set_digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), job)

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), job)
    met = banded.join(shared, "band").select("leader", "node").distinct()
    cells = stored(met.join(nodes.select("node", "n_shingles"), "node"), job)

    needed = stored(cells.select("node").distinct().join(nodes.select("node", "doc_id", "set_digest"), "node"), job)
    wanted = needed.select(F.col("doc_id").alias("wanted_id")).distinct()
    sets = (chosen.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
            .mapInArrow(_sets(words), "set_digest binary, shingles binary")
            .join(needed.select("node", "set_digest"), "set_digest").drop("set_digest").dropDuplicates(["node"]))
    edges = _cell_links(cells, stored(sets, job), percent, job)

    grouped = connected_components(edges, job).withColumnRenamed("component", "root")
    labelled = nodes.select("node", "set_digest", "doc_id").join(grouped, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    lowest = labelled.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "set_digest")).alias("first"))
    labels = stored(labelled.join(lowest, "root").select(
        "set_digest", F.col("first.doc_id").alias("component_id"),
        (F.col("set_digest") == F.col("first.set_digest")).alias("leads")), job)
    empty = F.col("n_shingles") == 0
    component = F.when(empty, F.col("doc_id")).otherwise(F.col("component_id"))
    return (features.drop("bands").join(labels, "set_digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.col("doc_id").isNull()).alias("kept"), "set_digest",
                    F.coalesce("leads", F.lit(True)).alias("leads")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles; one of each is kept."""
    return near_duplicates(read(spark, data_dir, "documents"), words=2).drop("set_digest", "leads")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near duplicates, with all columns of ``docs``.

    Documents without words are kept as they are; of repeated rows one stays. Groups whose
    rows all lack an id keep one row too.
    """
    digest = F.arrow_udf(lambda texts: pa.array(
        [set_digest(x) for i in range(len(texts)) for x in shingle_sets(texts[i : i + 1], words)], pa.binary()), "binary")
    kept = near_duplicates(docs, words, percent).where("kept and leads and (doc_id is not null or component_id is null)")
    own, doc_id, set_id = fresh_name(docs, "own_digest"), fresh_name(docs, "kept_id"), fresh_name(docs, "kept_digest")
    kept = kept.select(F.col("doc_id").alias(doc_id), F.col("set_digest").alias(set_id)).distinct()
    marked = docs.withColumn(own, digest("text"))
    return (marked.join(kept, F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.col(own) == F.col(set_id)), "left_semi")
            .dropDuplicates(["doc_id", own]).drop(own))

"""Align the tokens of two tokenizers over the same texts, and count which ids go together."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.byte_pairs import ENCODED_BYTES, SPLIT_PATTERN
from postpulse.llm.common import read, slices, stored


class ByteLevelTokens:
    """Byte-level BPE by a JSON vocabulary. Token strings there show bytes as letters: printable
    Latin-1 signs stand for themselves, and the others for the letters from U+0100 on."""

    def __init__(self, content: bytes):
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": self.content}

    @cached_property
    def _codec(self) -> tuple[tiktoken.Encoding, list[bytes]]:
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        model = json.loads(self.content)
        special = {x["content"] for x in model["added_tokens"]}
        ranks = {bytes(map(value.__getitem__, k)): v for k, v in model["model"]["vocab"].items() if k not in special}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens

    @property
    def tokens(self) -> list[bytes]:
        return self._codec[1]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a space and each text."""
        return [self._codec[0].encode_ordinary(" " + x) for x in texts]


class PieceTokens:
    """A sentence-piece model that puts a space before each text and falls back to bytes."""

    def __init__(self, content: bytes):
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": self.content}

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def tokens(self) -> list[bytes]:
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        return [bytes([int(x[3:5], 16)]) if self._model.is_byte(i) else x.replace("▁", " ").encode()
                for i, x in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def diagonal_runs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Cut two rising arrays of 64-bit numbers with the same last one at the numbers they share.

    Yields (i, i2, j, j2): either ``a[i:i2]`` and ``b[j:j2]`` are equal, or they share
    their last number only. Equal stretches are jumped over in steps that double while they fit
    and halve where they don't; then the arrays go on number by number up to the next shared
    one, from where the distance between the places is a new one.
    """
    raw_a, raw_b, a, b = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    i, j, n = 0, 0, len(a)
    while i < n:
        first, other, step = i, j, 1
        while i + step <= n and raw_a[8 * i : 8 * (i + step)] == raw_b[8 * j : 8 * (j + step)]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if i + step <= n and raw_a[8 * i : 8 * (i + step)] == raw_b[8 * j : 8 * (j + step)]:
                i, j = i + step, j + step
        if i > first:
            yield first, i, other, j
        if i < n:
            first, other, x, y = i, j, a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            i, j = i + 1, j + 1
            yield first, i, other, j


def _aligned(a: list[int], b: list[int], a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[list[int], list[int], dict[int, str]]:
    """The last id of each group on both sides, and by number the groups of more than two ids."""
    a_last, b_last, larger = [], [], {}
    for i, i2, j, j2 in diagonal_runs(a_ends, b_ends):
        if i2 - i == j2 - j and a_ends[i] == b_ends[j]:
            a_last += a[i:i2]
            b_last += b[j:j2]
        else:
            larger[len(a_last)] = f"{','.join(map(str, a[i:i2]))}|{','.join(map(str, b[j:j2]))}"
            a_last.append(a[i2 - 1])
            b_last.append(b[j2 - 1])
    return a_last, b_last, larger


_ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
    ("block", pa.int64()), ("codes", pa.list_(pa.int32())), ("uses", pa.list_(pa.int32())),
    ("block_links", pa.list_(pa.int64())), ("block_uses", pa.list_(pa.int64()))])


def align_tokens(docs: DataFrame, a: ByteLevelTokens, b: PieceTokens, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Tokens of each text by both vocabularies, cut where tokens of both end at one byte.

    Returns doc_id, n_a, n_b, n_groups and groups: ``a1,a2|b1;a3|b2,b3`` by ids. The last
    tokens of a group are linked. The other columns serve :func:`count_links`: texts are worked
    on in blocks, and each has its distinct links (as codes) and their uses; the first text
    of a block also has what all its codes stand for. Texts that are null or empty, or that a
    vocabulary can't give back byte by byte, have no tokens. Repeated rows are counted each.
    """
    pair = docs.sparkSession.sparkContext.broadcast((a, b))

    def align(part: pa.RecordBatch, block: int) -> pa.RecordBatch:
        a, b = pair.value
        sizes = [np.fromiter(map(len, x.tokens), np.int64) for x in (a, b)]
        texts = [x or "" for x in part.column(1).to_pylist()]
        rows, a_last, b_last, larger, bounds = [], [], [], [], [0]
        for text, own_a, own_b in zip(texts, a.encode(texts), b.encode(texts)):
            whole = (" " + text).encode()
            if text and all(b"".join(map(x.tokens.__getitem__, ids)) == whole for x, ids in ((a, own_a), (b, own_b))):
                left, right, groups = _aligned(own_a, own_b, *(np.cumsum(n[ids]) for n, ids in zip(sizes, (own_a, own_b))))
                a_last += left
                b_last += right
                rows.append((len(own_a), len(own_b), len(left)))
            else:
                groups = {}
                rows.append((0, 0, 0))
            larger.append(groups)
            bounds.append(len(a_last))
        links, codes, total = np.unique(np.array(a_last, np.int64) << 32 | np.array(b_last, np.int64),
                                        return_inverse=True, return_counts=True)
        names = [f"{x >> 32}|{x & 0xFFFFFFFF}" for x in links.tolist()]
        texts_of_groups = []
        for i, j, own in zip(bounds, bounds[1:], larger):
            named = list(map(names.__getitem__, codes[i:j].tolist()))
            for place, group in own.items():
                named[place] = group
            texts_of_groups.append(";".join(named))
        own = [np.unique(codes[i:j], return_counts=True) for i, j in zip(bounds, bounds[1:])]
        later = [None] * (len(texts) - 1)
        return pa.record_batch([
            part.column(0), *(pa.array(x, pa.int64()) for x in zip(*rows)), pa.array(texts_of_groups, pa.string()),
            pa.array([block] * len(texts)), *(pa.array([x[k] for x in own], pa.list_(pa.int32())) for k in (0, 1)),
            pa.array([links, *later], pa.list_(pa.int64())), pa.array([total, *later], pa.list_(pa.int64()))], schema=_ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(slices(batches, size=ENCODED_BYTES)):
            yield align(part, first + number)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, block long, codes array<int>, "
             "uses array<int>, block_links array<long>, block_uses array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How usual the links of each text are: its columns but those of :func:`align_tokens` for
    blocks, with n_links, n_best and count_sum.

    A link's count is how often all texts together link its two ids. n_best are the links with
    the highest count of their second id, ties included, and count_sum adds up the counts.
    ``aligned`` must be a stored table, as it is read more than once. Only one row per block
    and distinct link is shuffled, and then each block meets the counts of its own links, so
    no table of all links has to fit anywhere.
    """
    in_block = aligned.where("block_links is not null").select(
        "block", F.inline(F.arrays_zip("block_links", "block_uses"))).withColumnRenamed("block_links", "link")
    same_second = Window.partitionBy(F.col("link").bitwiseAND(F.lit((1 << 32) - 1)))
    totals = in_block.groupBy("link").agg(F.sum("block_uses").alias("count")).select(
        "link", "count", (F.col("count") == F.max("count").over(same_second)).cast("long").alias("best"))
    known = in_block.join(totals, "link").select(F.col("block").alias("in_block"), "link", "count", "best")
    texts = aligned.drop("block_links", "block_uses")
    kept = [x for x in texts.columns if x not in ("block", "codes", "uses")]

    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("link")
        codes, uses = (left[x].combine_chunks() for x in ("codes", "uses"))
        bounds = np.concatenate(([0], np.cumsum(codes.value_lengths().to_numpy(zero_copy_only=False))))
        place, n = codes.flatten().to_numpy(), uses.flatten().to_numpy().astype(np.int64)
        for name, value in (("n_links", None), ("n_best", "best"), ("count_sum", "count")):
            each = n if value is None else n * right[value].to_numpy()[place]
            sums = np.concatenate(([0], np.cumsum(each)))
            left = left.append_column(name, pa.array(sums[bounds[1:]] - sums[bounds[:-1]]))
        return left.select([*kept, "n_links", "n_best", "count_sum"])

    types = {x.name: x.dataType.simpleString() for x in texts.schema}
    return texts.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(
        add, ", ".join([*(f"`{x}` {types[x]}" for x in kept), "n_links long", "n_best long", "count_sum long"]))


def read_vocabularies(folder: str | None = None, a: str = "byte_bpe_50k.json",
                      b: str = "piece_bpe_32k.model") -> tuple[ByteLevelTokens, PieceTokens]:
    """Both vocabularies from files in ``folder``, by default the one that TOKENIZER_DIR names."""
    contents = []
    for name in (a, b):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return ByteLevelTokens(contents[0]), PieceTokens(contents[1])


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment figures of all documents, with a digest of each one's groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = align_tokens(read(spark, data_dir, "documents"), *read_vocabularies())
    return count_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-alignment"))

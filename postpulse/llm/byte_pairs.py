"""Byte-level BPE: encode whole texts by merge ranks and decode the ids again."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import fresh_name, read, slices

#: Encoded pieces that a worker keeps for later ones, and their longest length.
KEPT_PIECES, KEPT_LENGTH = 200_000, 32
#: Text encoded at once, in bytes: the more, the fewer steps the merges take.
ENCODED_BYTES = 4 << 20
#: Splits a text into the pieces that are encoded separately: contractions, letters,
#: digits and other signs, each with a space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ranks are split into an upper part and this many lower bits for the two bitmaps.
_LOW_BITS = 10


_SPLIT = regex.compile(SPLIT_PATTERN)


class _RankQueue:
    """Places waiting to be merged, in a bucket for each rank. A bitmap with one bit per
    bucket, and one above it with a bit per word of the first, give the lowest rank."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        firsts = ranks[np.concatenate(([0], cuts))].tolist() if len(ranks) else []
        start = 0
        for rank, stop in zip(firsts, [*cuts.tolist(), len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(places[start:stop])
            else:
                self.buckets[rank] = [places[start:stop]]
                word = rank >> _LOW_BITS
                self.words[word] = self.words.get(word, 0) | 1 << (rank & (1 << _LOW_BITS) - 1)
                self.top |= 1 << word
            start = stop

    def pop(self) -> tuple[int, np.ndarray]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.top &= self.top - 1
        rank = (word << _LOW_BITS) + (bits & -bits).bit_length() - 1
        places = self.buckets.pop(rank)
        return rank, places[0] if len(places) == 1 else np.unique(np.concatenate(places))


class BytePairCodec:
    """Encodes and decodes by the ranks of a trained vocabulary that holds every byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.joined = np.array([*pairs, (2**63 - 1, -1)], np.int64).T.copy()
        self.kept: tuple[dict[str, str], dict[str, bytes]] = {}, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"kept": ({}, {})}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens makes, or -1."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.joined[at], -1)

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece: the pair of lowest rank is joined first, then the next.

        All pieces lie in one linked list of parts, which no merge crosses. A queue holds
        the places where a pair begins, by the pair's rank; places whose pair has changed
        since are skipped. One long piece takes as long as many short ones of its length.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        ends = np.cumsum([len(x) for x in pieces], dtype=int)
        opens = np.zeros(n + 1, bool)
        opens[ends] = opens[0] = True
        token = np.append(self.bytes[data], 0)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        alive, rank_at = np.ones(n, bool), np.full(n + 1, -1)
        queue = _RankQueue()

        def offer(places: np.ndarray) -> None:
            ranks = self._ranks(token[places], token[after[places]])
            rank_at[places] = ranks
            queue.add(ranks[ranks >= 0], places[ranks >= 0])

        offer(np.flatnonzero(~opens[1:]))
        while queue.top:
            rank, places = queue.pop()
            places = places[rank_at[places] == rank]
            if not len(places):
                continue
            right = after[places]
            touching = right[:-1] == places[1:]
            if touching.any():  # as in a run of one letter: join every other place of the run
                index = np.arange(len(places))
                fresh = np.concatenate(([True], ~touching))
                places = places[(index - np.maximum.accumulate(np.where(fresh, index, 0))) % 2 == 0]
                right = after[places]
            end = after[right]
            after[places], before[end] = end, places
            token[places] = rank
            alive[right] = False
            rank_at[right] = rank_at[places] = -1
            earlier = before[places[~opens[places]]]
            rank_at[earlier] = -1
            offer(np.unique(np.concatenate((earlier, places[~opens[end]]))))
        ids = token[:-1][alive].tolist()
        stops = np.cumsum(alive)[ends - 1].tolist() if n else []
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; what several texts have in common is merged once."""
        pieces = [_SPLIT.findall(x) for x in texts]
        known = list(set().union(*pieces))
        ids = dict(zip(known, self.merge([x.encode() for x in known])))
        return [np.fromiter(chain.from_iterable(map(ids.__getitem__, own)), np.int32) for own in pieces]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])

    def digests(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text the number of ids, SHA-256 of the ids as decimals joined by spaces,
        and SHA-256 of the bytes decoded from them."""
        pieces = [_SPLIT.findall(x) for x in texts]
        names, decoded = self.kept
        new = [x for x in set().union(*pieces) if x not in names]
        if len(names) + len(new) > KEPT_PIECES:
            names, decoded = dict(names), dict(decoded)  # what is found now serves these texts alone
        for piece, ids in zip(new, self.merge([x.encode() for x in new])):
            names[piece], decoded[piece] = " ".join(map(str, ids)), self.decode(ids)
        for own in pieces:
            ids = " ".join(map(names.__getitem__, own))
            yield (ids.count(" ") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(),
                   hashlib.sha256(b"".join(map(decoded.__getitem__, own))).hexdigest())
        for piece in new:
            if len(piece) > KEPT_LENGTH:
                del names[piece], decoded[piece]


def token_digests(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Encode every text, decode it, and return doc_id, n_tokens, ids_sha256, decoded_sha256.

    One row per row of ``docs``, repeated rows and rows without id included. A null text
    counts as empty: no tokens, and the hashes of nothing. Other columns are ignored.
    """
    codec = BytePairCodec(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=ENCODED_BYTES):
            counts, ids, decoded = zip(*codec.digests([x or "" for x in part.column(1).to_pylist()]))
            yield pa.record_batch([part.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def add_token_ids(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text",
                  name: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text as an array; null and empty texts have none.
    If ``name`` is taken, underscores are added to it."""
    codec = BytePairCodec(ranks)

    def encode(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.int32())
        parts = slices([pa.record_batch([texts], ["text"])], 0)
        return pa.concat_arrays([pa.array([], kind), *(
            pa.array(codec.encode([x or "" for x in part.column(0).to_pylist()]), kind) for part in parts)])

    return docs.withColumn(fresh_name(docs, name), F.arrow_udf(encode, "array<int>")(text_column))


def decode_token_ids(docs: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids",
                     name: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids of each row stand for; null ids give null."""
    codec = BytePairCodec(ranks)
    decode = F.arrow_udf(lambda ids: pa.array([None if x is None else codec.decode(x) for x in ids.to_pylist()],
                                              pa.binary()), "binary")
    return docs.withColumn(fresh_name(docs, name), decode(ids_column))


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """Token bytes and ranks from vocabulary file ``name`` in ``folder``, by default the
    folder that TOKENIZER_DIR names. The driver reads the file and sends it along."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    return token_digests(read(spark, data_dir, "documents"), read_ranks())

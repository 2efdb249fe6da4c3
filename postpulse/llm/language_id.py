"""Language of documents by a bidirectional recurrent network that reads their bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.common import fresh_name, read, slices

#: Bytes that the network reads from one zero state; texts are cut into such segments.
SEGMENT = 64
#: Units for each reading direction.
UNITS = 10
#: Segments read together.
TOGETHER = 2048
#: Training: documents of each language, characters from each, steps, segments in a step.
TRAINING_DOCUMENTS, TRAINING_CHARS, STEPS, BATCH = 500, 1000, 400, 192
#: Text without a letter, or null, has no language.
UNKNOWN = "und"
#: Documents whose best language stays below this are rejected by ``keep_known_languages``.
LEAST_SCORE = 0.4

_LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


class _Direction:
    """Gated recurrent units: what each byte adds to the gates, and what the state adds."""

    def __init__(self, random: np.random.Generator, units: int):
        self.units = units
        self.weights = [random.normal(0, 0.3, (256, 3 * units)).astype(np.float32),
                        random.normal(0, units**-0.5, (units, 3 * units)).astype(np.float32)]

    def read(self, text: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States after each byte of ``text`` (positions x segments); ``steps`` gets what
        ``learn`` needs."""
        by_byte, by_state = self.weights
        n, state = self.units, np.zeros((text.shape[1], self.units), np.float32)
        out = np.empty((*text.shape, n), np.float32)
        for t, now in enumerate(text):
            given, held = by_byte[now], state @ by_state
            gates = _sigmoid(given[:, : 2 * n] + held[:, : 2 * n])
            reset, keep = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, 2 * n :] + reset * held[:, 2 * n :])
            if steps is not None:
                steps.append((state, held[:, 2 * n :], reset, keep, new))
            state = new + keep * (state - new)
            out[t] = state
        return out

    def learn(self, text: np.ndarray, steps: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Slopes of both weight tables from those of the states, back through time."""
        by_state, n = self.weights[1], self.units
        to_state, back = np.zeros_like(by_state), np.zeros_like(slopes[0])
        gates = np.empty((*text.shape, 3 * n), np.float32)
        for t in range(len(text) - 1, -1, -1):
            state, held, reset, keep, new = steps[t]
            back = back + slopes[t]
            to_new = back * (1 - keep) * (1 - new * new)
            gates[t, :, :n] = to_new * held * reset * (1 - reset)
            gates[t, :, n : 2 * n] = back * (state - new) * keep * (1 - keep)
            gates[t, :, 2 * n :] = to_new
            through = gates[t].copy()
            through[:, 2 * n :] *= reset
            to_state += state.T @ through
            back = back * keep + through @ by_state.T
        places = text.ravel()
        to_byte = np.stack([np.bincount(places, column, 256) for column in gates.reshape(-1, 3 * n).T], axis=1)
        return [to_byte.astype(np.float32), to_state]


class LanguageModel:
    """Labels every byte with language probabilities and averages them over a document."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 6):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.ways = _Direction(random, units), _Direction(random, units)
        self.out = [random.normal(0, 0.3, (2 * units, len(languages))).astype(np.float32),
                    np.zeros(len(languages), np.float32)]

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.out[0] + self.out[1]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def read(self, text: np.ndarray) -> np.ndarray:
        """Probabilities (positions x segments x languages)."""
        ahead, behind = self.ways[0].read(text), self.ways[1].read(text[::-1])[::-1]
        return self._probabilities(np.concatenate((ahead, behind), axis=-1))

    def train(self, segments: np.ndarray, labels: np.ndarray, steps: int = STEPS, rate: float = 0.02,
              seed: int = 7) -> None:
        """Fit to segments (rows of bytes, zeros behind short ones) and their languages."""
        random = np.random.default_rng(seed)
        weights = [*self.ways[0].weights, *self.ways[1].weights, *self.out]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        groups = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        groups = [g for g in groups if len(g)]
        for step in range(1, steps + 1):
            rows = np.array([random.choice(groups[i]) for i in random.integers(len(groups), size=BATCH)])
            text = segments[rows].T
            caches: tuple[list, list] = [], []
            states = np.concatenate((self.ways[0].read(text, caches[0]),
                                     self.ways[1].read(text[::-1], caches[1])[::-1]), axis=-1)
            error = self._probabilities(states)
            error[:, np.arange(BATCH), labels[rows]] -= 1
            error *= (text != 0)[:, :, None] / np.float32(text.size)
            flat, n = error.reshape(-1, len(self.languages)), self.ways[0].units
            back = error @ self.out[0].T
            slopes = [*self.ways[0].learn(text, caches[0], back[..., :n]),
                      *self.ways[1].learn(text[::-1], caches[1], back[::-1, :, n:]),
                      states.reshape(-1, 2 * n).T @ flat, flat.sum(axis=0)]
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for w, m, s, slope in zip(weights, mean, square, slopes):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def label(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        """The likeliest language of each whole text, and its mean probability."""
        known = [x is not None and _LETTER.search(x) is not None for x in texts.to_pylist()]
        data = [np.frombuffer(x.as_buffer(), np.uint8) if ok else np.zeros(0, np.uint8) for x, ok in zip(texts, known)]
        counts = np.array([-(-len(x) // SEGMENT) for x in data], int)
        segments = np.zeros((counts.sum(), SEGMENT), np.uint8)
        firsts = np.cumsum(counts) - counts
        for start, x in zip(firsts.tolist(), data):
            segments[start:].ravel()[: len(x)] = x
        sums = np.zeros((len(segments), len(self.languages)))
        for i in range(0, len(segments), TOGETHER):
            text = segments[i : i + TOGETHER].T
            sums[i : i + TOGETHER] = np.einsum("tbl,tb->bl", self.read(text), (text != 0).astype(np.float32))
        for start, n, ok in zip(firsts.tolist(), counts.tolist(), known):
            total = sums[start : start + n].sum(axis=0)
            best = int(total.argmax()) if ok else 0
            yield (self.languages[best], min(1.0, float(total[best] / total.sum()))) if ok else (UNKNOWN, 0.0)


def train_language_model(docs: DataFrame, may_learn: Column, text_column: str = "text",
                         lang_column: str = "lang") -> LanguageModel:
    """Fit a model to a sample of the rows for which ``may_learn`` holds.

    It takes at most TRAINING_DOCUMENTS different texts of each language, chosen by a hash
    of the text, and TRAINING_CHARS characters from somewhere in each. A text teaches once
    however often it is repeated. Rows without text or language teach nothing; without any,
    as in an empty table, the model knows only UNKNOWN.
    """
    rows = docs.where(may_learn).select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(
        "lang is not null and text is not null and text != ''")
    place, length = F.xxhash64("text"), F.length("text")
    counts = {r.lang: max(1, r.n) for r in rows.groupBy("lang").agg(F.approx_count_distinct(place).alias("n")).collect()}
    if not counts:
        return LanguageModel([UNKNOWN])
    languages = sorted(counts)
    # Twice as many texts as needed, so that enough are left whatever the hashes are.
    share = F.element_at(F.lit([min(1.0, 2 * TRAINING_DOCUMENTS / counts[x]) for x in languages]),
                         F.array_position(F.lit(languages), F.col("lang")).cast("int"))
    start = F.pmod(F.shiftright(place, 8), F.greatest(F.lit(1), length - TRAINING_CHARS)) + 1
    sample = (rows.where(F.pmod(place, F.lit(1_000_000)) < share * 1_000_000)
              .select("lang", place.alias("place"), F.substr("text", start.cast("int"), F.lit(TRAINING_CHARS)).alias("part"))
              .dropDuplicates(["lang", "place"])
              .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
              .where(F.col("nth") <= TRAINING_DOCUMENTS).select("lang", "part").collect())
    segments, labels = [], []
    for row in sorted(sample):
        data = row.part.encode()
        for i in range(0, len(data), SEGMENT):
            segments.append(np.frombuffer(data[i : i + SEGMENT].ljust(SEGMENT, b"\0"), np.uint8))
            labels.append(languages.index(row.lang))
    model = LanguageModel(languages)
    if segments:
        model.train(np.stack(segments), np.array(labels))
    return model


def detect_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each text of ``docs``, read whole.

    Null texts and texts without a letter are UNKNOWN with score 0. Equal scores go to the
    language that sorts first.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        rows = [x for part in slices([pa.record_batch([texts], ["text"])], 0) for x in held.value.label(part.column(0))]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in rows], kind) for i, kind in
                                           enumerate((pa.string(), pa.float64()))], ["lang", "score"])

    return F.arrow_udf(run, "lang string, score double")(text_column)


def held_out(id_column: str = "doc_id") -> Column:
    """One in four documents, by a checksum of the id; the model never learns from them."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score.

    Repeated rows get one row each, with the same language; an empty table gives none.
    """
    docs = read(spark, data_dir, "documents")
    found = detect_language(docs, train_language_model(docs, ~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that have no letter or no clear language; all columns stay.

    If no row outside the held-out ones names a language, none can be told from another,
    and every text with a letter stays.
    """
    name = fresh_name(docs, "language")
    model = train_language_model(docs, ~held_out())
    clear = F.col(f"{name}.score") >= LEAST_SCORE
    if model.languages != [UNKNOWN]:
        clear &= F.col(f"{name}.lang") != UNKNOWN
    return docs.withColumn(name, detect_language(docs, model)).where(clear).drop(name)

"""Toxicity scores from a subsequence string kernel, Nyström landmarks and a support vector machine.

The kernel compares words by their character triples, gaps allowed: a triple spread over more characters weighs
less. So an insult still resembles itself with characters inserted, dropped or repeated. Landmarks are words that
set labelled toxic texts apart. A text is described by its best likeness to each landmark, mapped through the
landmarks' own kernel matrix; a linear machine learns from labelled texts, and its margin becomes a probability.
Two powers of the kernel are added up: the lower one forgives changed spellings, the higher one tells an insult from
ordinary words built of the same syllables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.texts import SEPARATORS, flat_text, text_blocks, word_hashes, word_spans

#: Places of the second and third character after the first.
GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
DECAY = 0.6
SHARPNESS = 2
#: Powers of the sharpened likeness, and the scale of the features that each one gives.
POWERS = {1: 1.0, 5: 0.2}
LEAST_LIKENESS = 0.5
LANDMARKS = 128
TRAINING_TEXTS = 20_000
BLOCK_BYTES = 1 << 20
MOST_REMEMBERED = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WEIGHTS = np.array([DECAY ** (b - 1) for _, b in GAPS])


def _triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, triple, weight)``, summed for triples that a word holds more than once, in word order."""
    size = ends - starts
    word = np.repeat(np.arange(len(starts)), size)
    at = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(len(word))
    low, left, keys = _LOWER[data].astype(np.int64), ends[word] - at, []
    for gap, (a, b) in enumerate(GAPS):
        use = left > b
        i = at[use]
        keys.append(word[use] << 27 | low[i] << 19 | low[i + a] << 11 | low[i + b] << 3 | gap)
    keys = np.sort(np.concatenate(keys))
    weights, keys = _WEIGHTS[keys & 7], keys >> 3
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first] >> 24, keys[first] & 0xFFFFFF, np.add.reduceat(weights, first) if len(keys) else weights


def _inverse_root(kernel: np.ndarray) -> np.ndarray:
    """The inverse square root of a symmetric matrix, with small and negative eigenvalues raised."""
    values, vectors = np.linalg.eigh(kernel)
    return vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T


@dataclass
class Landmarks:
    """Words to compare with: their triples, and a row of weights per triple with a column per word."""

    words: list[str]

    def __post_init__(self) -> None:
        self.seen: dict[int, int] = {}
        self.table = np.zeros((0, len(self.words)))
        data = np.frombuffer(" ".join(self.words).encode(), np.uint8)
        ends = np.cumsum([len(w.encode()) + 1 for w in self.words]) - 1 if self.words else np.zeros(0, np.int64)
        starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)[: len(ends)]
        word, triple, weight = _triples(data, starts, ends)
        self.triples, at = np.unique(triple, return_inverse=True)
        self.matrix = np.zeros((len(self.triples), len(self.words)))
        self.matrix[at, word] = weight
        self.matrix /= np.maximum(np.sqrt((self.matrix**2).sum(axis=0)), 1e-9)
        self.rows = self.matrix.astype(np.float32)
        # Bytes of the landmarks get small codes, so that one table tells whether a triple occurs in any.
        self.codes = np.zeros(256, np.int32)
        letters = np.unique(_LOWER[data])
        letters = letters[~np.isin(letters, list(SEPARATORS))]
        self.codes[letters] = np.arange(1, len(letters) + 1)
        self.base = len(letters) + 1
        parts = self.codes[[self.triples >> 16, self.triples >> 8 & 255, self.triples & 255]]
        self.known = np.zeros(self.base**3, bool)
        self.known[(parts[0] * self.base + parts[1]) * self.base + parts[2]] = True
        own = self.likeness(data, starts, ends)
        self.roots = [_inverse_root((own**power + own.T**power) / 2) for power in POWERS]

    def mapped(self, best: np.ndarray) -> np.ndarray:
        """Likenesses of texts (rows) to the landmarks as features whose inner products follow the summed kernels."""
        return np.column_stack([scale * best**power @ root for (power, scale), root in zip(POWERS.items(), self.roots)])

    def likeness(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The kernel of each word with each landmark, normalised to 1 for equal words and sharpened."""
        word, triple, weight = _triples(data, starts, ends)
        norm = np.sqrt(np.bincount(word, weight**2, len(starts)))
        place = np.minimum(np.searchsorted(self.triples, triple), max(0, len(self.triples) - 1))
        hit = self.triples[place] == triple if len(self.triples) else np.zeros(len(triple), bool)
        out = np.zeros((len(starts), len(self.words)))
        word, rows = word[hit], self.rows[place[hit]] * weight[hit, None].astype(np.float32)
        if len(word):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            out[word[first]] = np.add.reduceat(rows, first, axis=0)
        return (out / np.maximum(norm, 1e-9)[:, None]) ** SHARPNESS

    def remembered(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word a row of the returned likeness table, or -1 if it resembles no landmark.

        A worker computes each word once; it starts anew after ``MOST_REMEMBERED`` words.
        """
        hashes, first, back = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        if len(self.seen) > MOST_REMEMBERED:
            self.seen, self.table = {}, np.zeros((0, len(self.words)))
        missing = np.array([i for i, h in enumerate(hashes) if h not in self.seen], np.int64)
        for part in np.array_split(missing, len(missing) // 2048 + 1):
            like = self.likeness(data, starts[first[part]], ends[first[part]])
            near = like.max(axis=1, initial=0) >= LEAST_LIKENESS**SHARPNESS
            rows = np.where(near, len(self.table) + np.cumsum(near) - 1, -1)
            self.seen.update(zip((hashes[i] for i in part), rows.tolist()))
            self.table = np.concatenate([self.table, like[near]])
        return np.array([self.seen[h] for h in hashes], np.int64)[back], self.table

    def candidates(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Words that share enough triples with the landmarks to resemble one by ``LEAST_LIKENESS``."""
        codes = self.codes[_LOWER[data]]
        shared = np.zeros(len(data) + 1)
        every = np.zeros(len(starts))
        for (a, b), weight in zip(GAPS, _WEIGHTS**2):
            n = len(data) - b
            if n > 0:
                triple = (codes[:n] * self.base + codes[a : n + a]) * self.base + codes[b:]
                shared[1 : n + 1] += self.known[triple] * weight
            every += np.maximum(ends - starts - b, 0) * weight
        sums = np.cumsum(shared)
        return np.flatnonzero((sums[ends] - sums[starts] >= LEAST_LIKENESS**2 * every) & (ends - starts > 2))


def text_features(block: pa.RecordBatch, landmarks: Landmarks) -> np.ndarray:
    """For every text its best likeness to each landmark, mapped to the landmarks' own space."""
    data, offsets = flat_text(block.column("text"))
    starts, ends, ranges = word_spans(data, offsets)
    best = np.zeros((block.num_rows, len(landmarks.words)))
    chosen = landmarks.candidates(data, starts, ends)
    if len(chosen):
        rows, like = landmarks.remembered(data, starts[chosen], ends[chosen])
        near = rows >= 0
        rows, text = rows[near], np.searchsorted(ranges, chosen[near], side="right") - 1
        if len(rows):
            new = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
            best[text[new]] = np.maximum.reduceat(like[rows], new, axis=0)
    return landmarks.mapped(best)


def fit_margin(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.02) -> np.ndarray:
    """Weights (the last one constant) of a linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    y = np.where(toxic, 1.0, -1.0)
    ridge = np.diag([penalty * len(x) / 100] * (x.shape[1] - 1) + [1e-6])
    weights, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(50):
        a = x[active]
        weights = np.linalg.solve(ridge + a.T @ a, a.T @ y[active])
        now = y * (x @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights


def fit_probability(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the margins; targets a little inside 0 and 1 keep it finite."""
    positives, n = toxic.sum(), len(toxic)
    goal = np.where(toxic, (positives + 1) / (positives + 2), 1 / (n - positives + 2))
    x, at = np.column_stack([margins, np.ones(n)]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (goal - p))
        at = at + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


@dataclass
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, block: pa.RecordBatch) -> np.ndarray:
        margins = text_features(block, self.landmarks) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _telling_words(training: DataFrame) -> list[str]:
    """Words found mostly in toxic texts, and in more of them than chance explains; the most telling first."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_distinct(F.split(lowered, r"[\x20\x09-\x0D]+"))
    totals = training.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    share = (totals.toxic or 0) / max(totals.n, 1)
    expected = F.col("n") * share
    rows = (
        training.select("toxic", F.explode(words).alias("word"))
        .where(F.length("word").between(3, 40))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .where("toxic > 1 and 2 * toxic > n")
        .withColumn("surprise", (F.col("toxic") - expected) / F.sqrt(expected + 0.5))
        .where("surprise > 4")
        .orderBy(F.desc("surprise"), "word")
        .limit(LANDMARKS)
        .collect()
    )
    return [r.word for r in rows]


def fit_toxicity(labelled: DataFrame, most_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model from ``labelled(doc_id, text, toxic)``; of more than ``most_texts`` rows a fixed random choice is used.

    Rows without a label are left out. Labels of one kind only give a constant score.
    """
    known = labelled.where("toxic is not null and doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts).distinct()
    training = known.join(F.broadcast(chosen), "doc_id", "left_semi").persist()
    try:
        landmarks = Landmarks(_telling_words(training))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, "text", BLOCK_BYTES):
                rows = text_features(block, landmarks).astype(np.float32)
                cuts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
                yield pa.record_batch([block.column("doc_id"), block.column("toxic"), pa.ListArray.from_arrays(cuts, rows.ravel())], ["doc_id", "toxic", "features"])

        table = training.mapInArrow(run, "doc_id long, toxic int, features array<float>").toArrow().sort_by("doc_id")
    finally:
        training.unpersist()
    toxic = table.column("toxic").to_numpy() == 1
    share = toxic.mean() if len(toxic) else 0.0
    if not landmarks.words or share in (0.0, 1.0):
        return ToxicityModel(landmarks, np.zeros(len(POWERS) * len(landmarks.words) + 1), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    features = table.column("features").combine_chunks().flatten().to_numpy().reshape(len(toxic), -1).astype(float)
    weights = fit_margin(features, toxic)
    return ToxicityModel(landmarks, weights, *fit_probability(features @ weights[:-1] + weights[-1], toxic))


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``documents(doc_id, text)``: 0 to 1, higher for likelier toxic texts.

    A null or empty text gets the score of a text without telling words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            yield pa.record_batch([block.column("doc_id"), pa.array(model.scores(block))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            yield block.filter(pa.array(model.scores(block) < limit))

    return documents.mapInArrow(run, documents.schema)

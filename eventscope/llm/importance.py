"""Quality selection by importance resampling with hashed n-gram models.

Two generative models count hashed words and word pairs: one over texts of the wanted kind, one over the whole
corpus. A text's weight is the ratio of its probabilities under both. Adding Gumbel noise to the logarithm
of the weights and keeping the largest draws texts without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.components import saved
from eventscope.llm.texts import flat_text, mixed, text_blocks, word_hashes, word_spans

BUCKETS = 1 << 16
SMOOTHING = 1.0
BLOCK_BYTES = 1 << 21
BINS = 1024
FEW_ROWS = 50_000
BROADCAST_IDS = 1 << 20


def _grams(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs of each text, and the text of each."""
    data, offsets = flat_text(block.column("text"))
    starts, ends, ranges = word_spans(data, offsets)
    words, text = word_hashes(data, starts, ends), np.repeat(np.arange(block.num_rows), np.diff(ranges))
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[text[1:] == text[:-1]] if len(words) else words
    grams = np.concatenate([words, pairs]) & np.uint64(BUCKETS - 1)
    return grams.astype(np.int64), np.concatenate([text, text[1:][text[1:] == text[:-1]]])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        grams, text = _grams(block)
        wanted = block.column("wanted").to_numpy(zero_copy_only=False).astype(bool)[text]
        counts[0] += np.bincount(grams, minlength=BUCKETS)
        counts[1] += np.bincount(grams[wanted], minlength=BUCKETS)
    full = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(full), pa.array(counts[0][full]), pa.array(counts[1][full])], ["bucket", "raw", "wanted"])


def _gram_counts(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all texts of ``documents(text, wanted)``, and in the wanted ones."""
    rows = (
        documents.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
        .mapInArrow(_counted, "bucket long, raw long, wanted long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted"))
        .toArrow()
    )
    raw, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    at = rows.column("bucket").to_numpy()
    raw[at], wanted[at] = rows.column("raw").to_numpy(), rows.column("wanted").to_numpy()
    return raw, wanted


def _log_ratios(raw: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not wanted.any():
        return np.zeros(BUCKETS)
    # The corpus model smooths the model of wanted texts where these are few.
    common = (raw + SMOOTHING) / (raw + SMOOTHING).sum()
    return np.log((wanted + SMOOTHING * BUCKETS * common) / (wanted.sum() + SMOOTHING * BUCKETS)) - np.log(common)


def fit_ratios(documents: DataFrame) -> np.ndarray:
    """The log ratio of each bucket's share in wanted texts to its share in all, from ``documents(text, wanted)``."""
    return _log_ratios(*_gram_counts(documents))


def fit_ratios_to(documents: DataFrame, examples: DataFrame, most: int = BROADCAST_IDS) -> np.ndarray:
    """As ``fit_ratios``, with the wanted texts of ``documents(doc_id, text)`` named by ``examples(doc_id)``.

    All examples count. Their ids are broadcast in blocks of about ``most``, with a scan for each, so no text is shuffled.
    """
    raw, _ = _gram_counts(documents.withColumn("wanted", F.lit(False)))
    wanted, blocks = np.zeros(BUCKETS), -(-examples.count() // most)
    for k in range(blocks):
        block = examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == k)
        wanted += _gram_counts(documents.join(F.broadcast(block), "doc_id", "left_semi").withColumn("wanted", F.lit(True)))[1]
    return _log_ratios(raw, wanted)


def log_weights(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id, log_weight`` for every row of ``documents(doc_id, text)``; 0 for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            grams, text = _grams(block)
            yield pa.record_batch([block.column("doc_id"), pa.array(np.bincount(text, ratios[grams], block.num_rows))], ["doc_id", "log_weight"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, log_weight double")


def largest(rows: DataFrame, column: str, count: int) -> DataFrame:
    """The ``count`` rows with the largest values, ties by smaller ``doc_id``, without sorting all rows.

    Histograms narrow down where the last of them lies until few rows are left to order.
    """
    if count <= 0:
        return rows.where(F.lit(False))
    value, total = F.col(column), rows.count()
    if count >= total:
        return rows
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while True:
        inside = rows.where(value.between(low, high))
        width = (high - low) / BINS
        if width <= 0 or low + width == low:
            break
        bins = F.least(F.floor((value - low) / width), F.lit(BINS - 1))
        found = inside.groupBy(bins.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r.bin):
            if above + row.n >= count:
                low, high = row.low, row.high
                break
            above += row.n
        if row.n <= FEW_ROWS:
            break
    last = rows.where(value.between(low, high)).orderBy(F.desc(column), F.asc_nulls_first("doc_id")).select(column, "doc_id").limit(count - above)
    edge = last.agg(F.min(F.struct(column, (-F.col("doc_id")).alias("minus"))).alias("edge")).first().edge
    return rows.where((value > edge[0]) | ((value == edge[0]) & (F.col("doc_id").isNull() | (-F.col("doc_id") >= F.lit(edge.minus)))))


def resampled(documents: DataFrame, share: float, seed: int = 5, ratios: np.ndarray | None = None) -> DataFrame:
    """``doc_id, log_weight, draw`` of the documents drawn: ``share`` of all rows of ``documents(doc_id, text, wanted)``.

    ``wanted`` marks examples of the target (null or false: unknown); without any, all weights are equal and the draw is
    uniform. With ``ratios`` fitted before, the column is not needed. ``draw`` is the log weight with Gumbel noise fixed by ``doc_id`` and ``seed``, so reruns agree. Rows repeated
    with one ``doc_id`` are drawn together where they tie.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
    ratios = fit_ratios(documents) if ratios is None else ratios
    scored = saved(log_weights(documents, ratios).withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))))
    return largest(scored, "draw", round(share * scored.count()))

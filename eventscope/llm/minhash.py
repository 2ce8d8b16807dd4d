"""Near-duplicate documents: circulant MinHash bands find candidates, full shingle sets confirm them.

1. Every text becomes a set of hashed five-word shingles and a signature. Two random permutations make
   the whole signature: the first places a shingle on a ring, the second gives the ring its values, and
   coordinate k reads that ring shifted by k. One slice of the ring therefore holds a shingle's values
   for all coordinates.
2. Documents with equal sets are represented by one of them. The rest share a band of their signatures
   with another document or are settled.
3. Documents that share a band are compared on their full sets. A prefix filter orders each set from rare
   to common shingles: two sets as similar as asked for must meet early in that order. Members of a
   group of copies are first compared with its most typical member, then only where they are not
   linked yet, so that large groups do not expand into all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.components import components, saved
from eventscope.llm.texts import flat_text, mixed, shingle_hashes, text_blocks, word_hashes, word_spans

ROWS_PER_BAND = 5
MISSED = 1e-5
RING = 1 << 20
BLOCK_BYTES = 1 << 21
SLICE = 1 << 13
LARGE_CLASSES = 1_000


def bands_for(percent: int) -> int:
    """Bands with which a pair at the threshold is missed less than once in 100,000 pairs."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))


@lru_cache(maxsize=4)
def _ring(width: int) -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(7)).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[: width - 1]]), width)


def signature(shingles: np.ndarray, width: int) -> np.ndarray:
    """``width`` MinHash coordinates of a non-empty set of hashes."""
    places = (mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)) & np.uint64(RING - 1)).astype(np.int64)
    ring = _ring(width)
    return np.minimum.reduce([ring[places[i : i + SLICE]].min(axis=0) for i in range(0, len(places), SLICE)])


def _sets(block: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, offsets = flat_text(block.column("text"))
    starts, ends, ranges = word_spans(data, offsets)
    hashes, cuts = shingle_hashes(word_hashes(data, starts, ends), ranges)
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield np.unique(hashes[a:b])


def _signed(n_bands: int):
    weights = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, (n_bands, ROWS_PER_BAND), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            sizes, first, second, bands = [], [], [], []
            for shingles in _sets(block):
                sizes.append(len(shingles))
                first.append(shingles.sum(dtype=np.uint64))
                second.append(mixed(shingles).sum(dtype=np.uint64))
                if len(shingles):
                    rows = signature(shingles, n_bands * ROWS_PER_BAND).astype(np.uint64).reshape(n_bands, ROWS_PER_BAND)
                    bands.append(mixed((rows * weights).sum(axis=1, dtype=np.uint64)).view(np.int64))
            cuts = np.concatenate([[0], np.cumsum(np.array(sizes) > 0) * n_bands]).astype(np.int32)
            values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.record_batch(
                [
                    block.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(cuts, values),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        sets = list(_sets(block))
        cuts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        yield pa.record_batch(
            [block.column("doc_id"), pa.ListArray.from_arrays(cuts, np.concatenate(sets).view(np.int64))], ["doc_id", "shingles"]
        )


def _least(percent: int, total) -> F.Column:
    """The smallest overlap with which two sets of ``total`` members together are similar enough."""
    return F.ceil(F.lit(percent) * total / F.lit(100 + percent))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared))
        .select("a", "b")
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(shingle, doc_id, n, place, own)``: the early shingles of each set that another set holds too."""
    rows = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    of_doc = Window.partitionBy("doc_id")
    own = F.col("n") - F.count("*").over(of_doc)
    return (
        rows.join(shared, "shingle")
        .withColumn("own", own)
        .withColumn("place", F.col("own") + F.row_number().over(of_doc.orderBy("holders", "shingle")))
        .where(F.col("place") <= F.col("n") - F.ceil(F.lit(percent) * F.col("n") / 100) + 1)
        .select("shingle", "doc_id", "n", "place", "own")
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    early = saved(_prefixes(sets, percent))

    def reachable(na, pa_, nb, pb) -> F.Column:
        return 1 + F.least(na - pa_, nb - pb) >= _least(percent, na + nb)

    typical = early.groupBy("shingle").agg(F.min(F.struct("own", "doc_id", "n", "place")).alias("hub"))
    spokes = (
        early.join(typical, "shingle")
        .where(F.col("doc_id") != F.col("hub.doc_id"))
        .where(reachable(F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place")))
        .select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )
    first = saved(_confirmed(spokes, sets, percent))
    group = components(first).withColumnRenamed("node", "doc_id")
    labelled = early.join(group, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed_groups = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_rows = saved(labelled.join(mixed_groups.select("shingle"), "shingle"))
    a, b = open_rows.alias("x"), open_rows.alias("y")
    rest = (
        a.join(
            b,
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.component") < F.col("y.component"))
            & reachable(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place")),
        )
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )
    return first.union(_confirmed(rest, sets, percent))


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents(doc_id, text)``.

    Two documents are linked if ``100 * shared shingles >= percent * all shingles`` of the two sets of
    five-word shingles (A-Z lower-cased; a shorter text is one shingle). ``component_id`` is the smallest
    ``doc_id`` that links lead to, and ``kept`` marks the document that bears it. Texts that are null or hold
    no word are linked with nothing, and so are rows without a ``doc_id`` (their component is null; they are
    kept). Rows repeated with one ``doc_id`` each get that document's result. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    signed = saved(texts.mapInArrow(_signed(bands_for(percent)), schema))
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members"))
    firsts = classes.select(F.col("first_id").alias("doc_id")).distinct()
    banded = signed.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("band")
    candidates = banded.join(crowded, "band", "left_semi").select("doc_id").distinct()
    sets = saved(texts.join(candidates, "doc_id", "left_semi").mapInArrow(_shingled, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]))
    group = components(_links(sets, percent)).withColumnRenamed("node", "first_id")
    named = saved(classes.join(group, "first_id", "left").select("set_a", "set_b", "members", F.coalesce("component", "first_id").alias("component_id")))
    # Large classes are fewer than LARGE_CLASSES, so their names are broadcast. Their members, and texts without words,
    # are settled before the others meet their class in a shuffle, where they go by keys of their own.
    large = named.where(F.col("members") * LARGE_CLASSES > signed.count()).select("set_a", "set_b", F.col("component_id").alias("settled"))
    settled = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("settled"))
    alone = F.col("settled").isNotNull() | F.col("doc_id").isNull()
    return (
        signed.drop("bands")
        .join(F.broadcast(large), ["set_a", "set_b"], "left")
        .withColumn("settled", settled)
        .withColumn("set_a", F.when(alone, F.xxhash64("doc_id", F.rand(5))).otherwise(F.col("set_a")))
        .join(named.drop("members"), ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("settled", "component_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )

"""Mixing sources to target weights by drawing blocks of documents for output shards.

Each source is put in a fixed random order and cut into blocks. Its target in words says how often all its
blocks are drawn and how far the last, partial round goes. A splitting tree then deals the drawn blocks to the
output shards: at each node a multivariate hypergeometric draw decides how many blocks of every source go left,
so each shard holds exactly its number of blocks and a random mix of sources. The shards take disjoint
ranges of a source's draws and shuffle their documents locally.

Only one row per source, with its block quotas, passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.components import saved
from eventscope.llm.texts import flat_text, text_blocks, word_spans

BLOCK_BYTES = 1 << 20
BLOCK_BITS = 10
MOST_REPEATS = 3
NO_SOURCE = ""


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        _, _, ranges = word_spans(*flat_text(block.column("text")))
        yield pa.record_batch([block.column("doc_id"), block.column("source"), pa.array(np.diff(ranges))], ["doc_id", "source", "size"])


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of every text (0 for a null text)."""
    return documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        _counted, "doc_id long, source string, size long"
    )


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: all words shared by weight, none above ``most`` times its size.

    What a source cannot take is shared anew among the others by weight, until none is above.
    """
    size, weight = np.array(sizes, float), np.array(weights, float)
    full = np.zeros(len(size), bool)
    while True:
        free = ~full & (weight > 0)
        left = size.sum() - most * size[full].sum()
        share = np.where(full, most * size, 0.0)
        if free.any():
            share[free] = left * weight[free] / weight[free].sum()
        above = free & (share > most * size)
        if not above.any():
            return share.tolist()
        full |= above


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of every source for every shard (a row per shard), by repeated hypergeometric halving.

    Column sums equal ``quotas`` and row sums differ by one at most.
    """
    dealt = np.zeros((shards, len(quotas)), np.int64)
    open_ = [(0, shards, np.asarray(quotas, np.int64))]
    while open_:
        low, high, counts = open_.pop()
        if high - low == 1:
            dealt[low] = counts
            continue
        middle, total = (low + high) // 2, int(counts.sum())
        base, extra = divmod(total, high - low)
        left = base * (middle - low) + min(extra, middle - low)
        rng = np.random.Generator(np.random.PCG64([seed, low, high]))
        taken = rng.multivariate_hypergeometric(counts, left, method="marginals")
        open_ += [(low, middle, taken), (middle, high, counts - taken)]
    return dealt


def _plan(sized: DataFrame, weights: Sequence[float], seed: int, shards: int) -> DataFrame:
    """One row per source: its size and target, where its last draw ends, and up to which draw each shard takes."""
    spark = sized.sparkSession
    blocks = saved(sized.groupBy("origin", "block").agg(F.sum("size").alias("words")))
    rows = blocks.groupBy("origin").agg(F.sum("words").alias("words")).collect()
    rows.sort(key=lambda r: (r.origin == NO_SOURCE, r.origin))
    words = [r.words for r in rows]
    wanted = targets(words, [weights[i % len(weights)] for i in range(len(rows))])
    rounds = [int(t // w) if w else 0 for t, w in zip(wanted, words)]
    shares = spark.createDataFrame([(r.origin, t - n * r.words) for r, t, n in zip(rows, wanted, rounds)], "origin string, rest double")
    # The last round ends within one block of each source; documents of that block are taken in random order.
    before = F.sum("words").over(Window.partitionBy("origin").orderBy("block")) - F.col("words")
    ends = saved(
        blocks.join(shares, "origin")
        .withColumn("before", before)
        .where("before < rest and before + words >= rest")
        .groupBy("origin")
        .agg(F.min(F.struct("block", (F.col("rest") - F.col("before")).alias("rest"))).alias("last"))
        .select("origin", "last.*")
    )
    # Half of a document's size counts towards the limit, so that the taken words come as near as whole documents allow.
    middle = F.sum("size").over(Window.partitionBy("origin").orderBy("place")) - F.col("size") / 2
    cut = (
        sized.join(ends, ["origin", "block"])
        .withColumn("middle", middle)
        .where("middle <= rest")
        .groupBy("origin")
        .agg(F.max("place").alias("last_place"))
    )
    last = {r.origin: (r.block, r.last_place) for r in ends.join(cut, "origin", "left").collect()}
    partial = [last.get(r.origin, (-1, None)) for r in rows]
    quotas = np.array([(n << BLOCK_BITS) + b + 1 for n, (b, _) in zip(rounds, partial)], np.int64)
    ends_of = np.cumsum(split_quotas(quotas, shards, seed), axis=0)
    return spark.createDataFrame(
        [(r.origin, r.words, t, b, p, ends_of[:, i].tolist()) for i, (r, t, (b, p)) in enumerate(zip(rows, wanted, partial))],
        "origin string, source_size long, target double, last_block long, last_place long, shard_ends array<long>",
    )


def _placed(frame: DataFrame, seed: int) -> DataFrame:
    place = F.xxhash64(F.col("doc_id"), F.lit(seed))
    return (
        frame.withColumn("origin", F.coalesce(F.concat(F.lit("="), "source"), F.lit(NO_SOURCE)))
        .withColumn("place", place)
        .withColumn("block", F.shiftrightunsigned(place, 64 - BLOCK_BITS))
    )


def _dealt(plan: DataFrame) -> DataFrame:
    """The deal as a table: for each ``origin`` and ``block``, the shards that draw it, with the round of each draw.

    The last draw of a source may take only the documents up to ``until``.
    """
    number = F.col("number")
    dealt = plan.where(F.element_at("shard_ends", -1) > 0).select(
        "origin", "shard_ends", "last_block", "last_place", F.explode(F.sequence(F.lit(0).cast("long"), F.element_at("shard_ends", -1) - 1)).alias("number")
    )
    last = (F.col("last_block") >= 0) & (number == F.element_at("shard_ends", -1) - 1)
    shard = F.size(F.filter("shard_ends", lambda end: end <= number))
    draw = F.struct(
        F.shiftright(number, BLOCK_BITS).alias("round"), shard.alias("shard"), F.when(last, F.coalesce("last_place", F.lit(-(1 << 63)))).alias("until")
    )
    return dealt.groupBy("origin", number.bitwiseAND((1 << BLOCK_BITS) - 1).alias("block")).agg(F.collect_list(draw).alias("draws"))


def _drawn(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document with the ``draws`` that take it."""
    # A row per source, and one per source and block: Spark broadcasts them if their size allows.
    joined = placed.join(plan.select("origin", "source_size", "target"), "origin").join(_dealt(plan), ["origin", "block"], "left")
    return joined.withColumn("draws", F.filter("draws", lambda d: d["until"].isNull() | (F.col("place") <= d["until"])))


def draws(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 17, shards: int | None = None) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``documents(doc_id, text, source)``.

    Sources in code-point order, null last, weigh ``weights`` in turn. ``copies`` (0 to 3) says how often the mix
    holds the document. Reruns agree. Rows repeated with one ``doc_id`` are taken or left together; a source
    without words has target 0; an empty table gives an empty result.
    """
    sized = saved(_placed(document_sizes(documents), seed))
    plan = _plan(sized, weights, seed, shards or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    copies = F.coalesce(F.size("draws"), F.lit(0)).alias("copies")
    return _drawn(sized, plan).select("doc_id", "source", "size", "source_size", "target", copies)


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 17, shards: int | None = None) -> DataFrame:
    """The mix itself: rows of ``documents`` as often as drawn, dealt to shards and shuffled within each."""
    shards = shards or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = _plan(saved(_placed(document_sizes(documents), seed)), weights, seed, shards)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    placed = _placed(documents.select(row.alias("row"), F.col("doc_id"), F.col("source").cast("string").alias("source")), seed)
    return (
        _drawn(placed, plan)
        .withColumn("draw", F.explode("draws"))
        .select("row", F.col("draw.shard").alias("shard"), F.xxhash64("doc_id", "draw.round", F.lit(seed + 1)).alias("turn"))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "turn")
        .select("row.*")
    )

"""A Merkle tree over the records of a table, with the proof of each record.

The records of each source are the leaves of a tree in which 16 consecutive nodes have one parent; the roots of the
sources, in order, are the leaves of a last such tree, whose root stands for the whole table. Digests are lowercase hex
text. Leaves are dealt to aligned blocks of 256. A block keeps each of its levels as one string of concatenated digests,
so that a fixed-width substring is what a parent hashes, and what flanks a node in that substring are its siblings. The
roots of the blocks are the leaves of the next round, until one block per source is left; the siblings found above a
block are then handed down to its leaves.

A record changed, added or removed changes the root, and a record is checked against it with its siblings alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.components import saved

ARITY = 16
DIGEST = 64
RUN = ARITY * DIGEST
BLOCK_LEVELS = 2
BLOCK = ARITY**BLOCK_LEVELS


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: ``-`` for a null field, otherwise its length in UTF-8 bytes, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its ``siblings`` lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_text(siblings: Column) -> Column:
    """The digests of all siblings, level by level from the leaf upwards and from left to right."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``position`` in their ``branch`` and its ``total``, without sorting a branch in one task."""
    keys = ["branch", *order]
    ordered = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    runs = ordered.groupBy("branch", "part").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    whole = Window.partitionBy("branch")
    ahead = F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first_row")
    starts = runs.select("branch", "part", ahead.alias("shift"), F.sum("n").over(whole).alias("total"))
    return ordered.join(starts, ["branch", "part"]).select("branch", "total", (F.col("row") + F.col("shift")).alias("position"), "digest", "item")


def _runs(level: Column) -> Column:
    """The substrings of a level that have one parent each."""
    count = F.ceil(F.length(level) / RUN).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.substring(level, k * RUN + 1, F.lit(RUN)))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of 256 nodes: its nodes in order, its levels, and the digest that stands for it."""
    node = F.struct("position", "digest", "item")
    blocks = (
        nodes.groupBy("branch", "total", F.shiftright("position", 4 * BLOCK_LEVELS).alias("block"))
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .withColumn("level0", F.array_join(F.col("nodes.digest"), ""))
    )
    for k in range(BLOCK_LEVELS):
        parents = F.array_join(F.transform(_runs(F.col(f"level{k}")), lambda run: F.sha2(run, 256)), "")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("total") > ARITY**k, parents).otherwise(F.col(f"level{k}")))
    return blocks.withColumnRenamed(f"level{BLOCK_LEVELS}", "top")


def _rounds(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Blocks of the nodes, blocks of these blocks and so on, until each branch is one block; ``most`` is the largest branch."""
    rounds = [saved(_blocks(nodes))]
    while most > BLOCK:
        most = -(-most // BLOCK)
        total = F.ceil(F.col("total") / BLOCK).alias("total")
        nodes = rounds[-1].select("branch", total, F.col("block").alias("position"), F.col("top").alias("digest"), F.struct("block").alias("item"))
        rounds.append(saved(_blocks(nodes)))
    return rounds


def _handed_down(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """One row per node of the blocks: its ``siblings``, followed by those of its block from ``above``."""

    def siblings(index: Column, k: int) -> Column:
        run = F.substring(F.col(f"level{k}"), F.shiftright(index, 4 * (k + 1)) * RUN + 1, F.lit(RUN))
        own = F.shiftright(index, 4 * k).bitwiseAND(ARITY - 1) * DIGEST
        return F.struct(F.substring(run, F.lit(1), own).alias("left"), F.substring(run, own + DIGEST + 1, F.lit(RUN)).alias("right"))

    def with_siblings(node: Column, index: Column) -> Column:
        own = F.array(*[F.when(F.col("total") > ARITY**k, siblings(index, k)) for k in range(BLOCK_LEVELS)])
        return F.struct(node["digest"].alias("digest"), node["item"].alias("item"), F.concat(F.array_compact(own), F.col("siblings")).alias("siblings"))

    kept = [c for c in above.columns if c not in ("branch", "block", "siblings")]
    return blocks.join(above, ["branch", "block"]).select("branch", *kept, F.inline(F.transform("nodes", with_siblings)))


def manifest(records: DataFrame, leaf: str, by: str, order: str) -> DataFrame:
    """The rows of ``records`` with ``subroot``, ``root`` and ``siblings``: an array of ``(left, right)`` digests, leaf level first.

    ``leaf`` names the column of record digests, ``by`` that of the source (null is a source and comes first; others
    follow in UTF-8 order) and ``order`` that of the record's place in it (null first, ties by digest). Every row is a
    leaf, so repeated rows count as often as they occur. An empty table gives an empty result. Columns of ``records``
    may have any names but the three that are added.
    """
    branch = F.coalesce(F.concat(F.lit("="), F.col(f"`{by}`").cast("string")), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    leaves = saved(records.select(branch.alias("branch"), F.col(f"`{order}`").alias("place"), F.col(f"`{leaf}`").alias("digest"), row.alias("item")))
    largest = leaves.groupBy("branch").count().agg(F.max("count"), F.count("*")).first()
    rounds = _rounds(_numbered(leaves, ["place", "digest"]), largest[0] or 0)
    subroots = rounds[-1].select(F.lit("").alias("branch"), F.col("branch").alias("place"), F.col("top").alias("digest"), F.struct("branch").alias("item"))
    last_rounds = _rounds(_numbered(subroots, ["place"]), largest[1])

    none = F.array().cast("array<struct<left:string,right:string>>").alias("siblings")
    above = last_rounds[-1].select("branch", "block", F.col("top").alias("root"), none)
    for blocks in reversed(last_rounds[1:]):
        above = _handed_down(blocks, above).select("branch", "root", "siblings", "item.*")
    above = _handed_down(last_rounds[0], above).select(F.col("item.branch").alias("branch"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "root", "siblings")
    for blocks in reversed(rounds[1:]):
        above = _handed_down(blocks, above).select("branch", "subroot", "root", "siblings", "item.*")
    return _handed_down(rounds[0], above).select("item.*", "subroot", "root", "siblings")

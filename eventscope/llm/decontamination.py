"""Passages of benchmark items in documents, found by winnowing.

A window is ten consecutive words of an item. Of the five-word grams in a window, the one with the smallest hash is its
fingerprint. A text's fingerprints are few, as neighbouring windows mostly share theirs, and yet two texts with ten words
in common always share the fingerprint of that window. So documents are searched for fingerprints of items, each hit is
extended to the windows around it, and these are joined with the windows of the items. An item of fewer words is a single
window; documents are searched for windows of its length too.

A bit map of the items' fingerprints, of a fixed size, spares most document windows the join. It never decides a hit: the
more fingerprints there are, the more windows pass it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.components import saved
from eventscope.llm.texts import flat_text, mixed, text_blocks, word_hashes, word_spans

SPAN = 10
GRAM = 5
BLOCK_BYTES = 1 << 21
MOST_BITS = 26

_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_CODES = np.random.Generator(np.random.PCG64(31)).integers(1, 2**63, (2, SPAN), dtype=np.uint64) | np.uint64(1)
WINDOW = "span int, fingerprint long, window long"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts (ASCII letters, digits and all other characters beyond ASCII), and each text's range."""
    data, offsets = flat_text(column)
    starts, ends, ranges = word_spans(data, offsets, _IS_WORD)
    return word_hashes(data, starts, ends), ranges


def _hashes(words: np.ndarray, at: np.ndarray | slice, size: int, codes: np.ndarray) -> np.ndarray:
    """A hash of the ``size`` words from each place."""
    total = np.uint64(size)
    for k in range(size):
        total = total + words[k:][at] * codes[k]
    return mixed(total)


def fingerprints(words: np.ndarray, ranges: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The start of every window of ``span`` words within one text, and the smallest gram hash in it."""
    count = len(words) - span + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    size = min(GRAM, span)
    grams = _hashes(words, slice(0, len(words) - size + 1), size, _CODES[0])
    least = grams[:count].copy()
    for k in range(1, span - size + 1):
        np.minimum(least, grams[k : k + count], out=least)
    ends = np.repeat(ranges[1:], np.diff(ranges))[:count]
    at = np.flatnonzero(np.arange(span, count + span) <= ends)
    return at, least[at]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        words, ranges = _words(block.column("text"))
        lengths = np.minimum(np.diff(ranges), SPAN)
        for span in np.unique(lengths[lengths > 0]):
            at, least = fingerprints(words, ranges, int(span))
            item = np.searchsorted(ranges, at, side="right") - 1
            own = lengths[item] == span
            at, least, item = at[own], least[own], item[own]
            windows = _hashes(words, at, int(span), _CODES[1])
            columns = [block.column("item_id").take(pa.array(item)), np.full(len(at), span, np.int32), least.view(np.int64), windows.view(np.int64)]
            yield pa.record_batch(columns, ["item_id", "span", "fingerprint", "window"])


def _searched(spans: Sequence[int], bits: np.ndarray, mask: int):
    """Word counts, and the windows of each text whose fingerprint may be one of the items'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            words, ranges = _words(block.column("text"))
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
            for span in spans:
                at, least = fingerprints(words, ranges, span)
                slot = least & np.uint64(mask)
                hit = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                at, least = at[hit], least[hit]
                parts.append((at, np.full(len(at), span, np.int32), least, _hashes(words, at, span, _CODES[1])))
            at, span_of, least, windows = (np.concatenate(p) for p in zip(*parts))
            order = np.argsort(at, kind="stable")
            text = np.searchsorted(ranges, at, side="right") - 1
            columns = [(at - ranges[text])[order], span_of[order], least[order].view(np.int64), windows[order].view(np.int64)]
            found = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "span", "fingerprint", "window"])
            cuts = np.searchsorted(at[order], ranges).astype(np.int32)
            yield pa.record_batch([block.column("doc_id"), np.diff(ranges), pa.ListArray.from_arrays(cuts, found)], ["doc_id", "n_words", "found"])

    return run


def _bit_map(windows: DataFrame, count: int) -> tuple[np.ndarray, int]:
    """A bit for each fingerprint's lowest bits: 8 MB at most, however many there are."""
    size = min(max(12, int(count).bit_length() + 4), MOST_BITS)
    slot = F.col("fingerprint").bitwiseAND((1 << size) - 1)
    bit = F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")
    cells = windows.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return bits, (1 << size) - 1


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, passages, items`` for every row of ``documents(doc_id, text)``.

    A word is hit if it stands in an occurrence of a window of ``benchmark(item_id, text)``. ``passages`` lists the hit
    stretches as ``(begin, end)`` word numbers and ``items`` the items whose windows occur, sorted as strings. A-Z are
    lower-cased; null texts hold no words. Items repeated with one ``item_id`` are one item; an item without one marks
    words but is not listed. Repeated documents each get their result; an empty benchmark hits nothing.
    """
    item = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = saved(item.mapInArrow(_item_windows, f"item_id string, {WINDOW}").distinct())
    sizes = windows.groupBy("span").count().collect()
    bits, mask = _bit_map(windows, sum(r["count"] for r in sizes))

    texts = documents.select("doc_id", "text")
    own_type = texts.schema["doc_id"].dataType.simpleString()
    search = _searched(sorted(r.span for r in sizes), bits, mask)
    searched = texts.mapInArrow(search, f"doc_id {own_type}, n_words long, found array<struct<start:long,span:int,fingerprint:long,window:long>>")
    searched = saved(searched.withColumn("row", F.monotonically_increasing_id()))

    # Windows that occur in the same items share a group, so that items are listed once for each combination of groups.
    key = ["span", "fingerprint", "window"]
    names = F.concat_ws("-", F.count("item_id"), *[F.hex(F.bit_xor(F.xxhash64("item_id", F.lit(seed)))) for seed in (1, 2)])
    grouped = saved(windows.groupBy(*key).agg(names.alias("group")))
    members = grouped.groupBy("group").agg(F.min(F.struct(*key)).alias("first")).select("group", "first.*").join(windows, key).select("group", "item_id")
    hits = saved(searched.select("row", F.inline("found")).join(grouped, key).selectExpr("row", "start as begin", "start + span as end", "group"))
    groups = F.array_sort(F.collect_set("group")).alias("groups")
    named = saved(hits.groupBy("row").agg(groups).withColumn("combination", F.sha2(F.array_join("groups", ","), 256)))
    listed = (
        named.groupBy("combination")
        .agg(F.first("groups").alias("groups"))
        .select("combination", F.explode("groups").alias("group"))
        .join(members, "group")
        .groupBy("combination")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )

    # Windows that touch or overlap belong to one passage.
    in_text = Window.partitionBy("row").orderBy("begin")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    passages = (
        hits.groupBy("row", "begin")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", F.when(F.col("begin") <= reached, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(in_text))
        .groupBy("row", "passage")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(F.sum(F.col("end") - F.col("begin")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("passages"))
    )
    marked = passages.join(named.join(listed, "combination", "left").select("row", "items"), "row")
    return (
        searched.drop("found")
        .join(marked, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("passages", F.array().cast("array<struct<begin:long,end:long>>")).alias("passages"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )

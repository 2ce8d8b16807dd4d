"""Passages that occur earlier in the corpus, found with suffix arrays over shards of candidate text.

A string of ``length`` bytes is a repeat if it also starts at an earlier place: in a document with a smaller
``doc_id``, or further up in the same document.

1. Of documents with one text, the first stands for all; every string of the others is a repeat.
2. Each string of ``length`` bytes is named by the smallest hash among its 32-byte pieces. Equal strings have
   equal names, and neighbouring strings mostly share theirs, so a text yields few names. Only names that
   two texts hold, or one text twice, can belong to repeats.
3. The stretches of text under such names are dealt to shards by name. Each shard sorts its suffixes, finds
   the strings that share ``length`` bytes with a neighbour, and marks all but the earliest. A shard of more
   text than one suffix array holds looks up the strings of each array in the earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.components import saved
from eventscope.llm.suffixes import MAX_BYTES, common_prefixes, found_in, suffix_array
from eventscope.llm.texts import BYTE_CODES, HASH_BASE, binary_column, flat_text, mixed, text_blocks

PIECE = 32
BLOCK_BYTES = 1 << 18
MOST_STARTS = 1 << 16
# Text for each shard. Its candidate stretches should fit one suffix array: of several, each is looked up in all before it.
SHARD_BYTES = 1 << 20


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, by doubling the window."""
    have = 1
    while have < width:
        more = min(have, width - have)
        values = pick(values[: len(values) - more], values[more:])
        have += more
    return values


def _names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every piece of ``PIECE`` bytes, and the name of every string of ``length`` bytes."""
    h, size, power = BYTE_CODES[data], 1, HASH_BASE
    while size < PIECE:
        h = h[:-size] * np.uint64(power) + h[size:]
        power = power * power % 2**64
        size *= 2
    h = mixed(h)
    return h, _sliding(h, length - PIECE + 1, np.minimum)


def _named_pieces(block: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(name, text key)`` of all texts in a block; a name that a text holds at two places comes with the inverted key too."""
    data, offsets = flat_text(block.column("text"))
    keys = block.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes, names = _names(data, length)
    text_of = np.repeat(np.arange(len(keys)), np.diff(offsets))
    within = text_of[: len(names)] == text_of[length - 1 :]
    # A piece gives its name to some string of its text exactly if it is the greatest name among the strings around it.
    width = length - PIECE + 1
    around = np.concatenate([np.zeros(width - 1, np.uint64), np.where(within, names, np.uint64(0)), np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(_sliding(around, width, np.maximum) == hashes)
    name, key = hashes[at], keys[text_of[at]]
    order = np.lexsort((key, name))
    name, key = name[order], key[order]
    again = np.zeros(len(name), bool)
    again[1:] = (name[1:] == name[:-1]) & (key[1:] == key[:-1])
    return np.concatenate([name[~again], name[again]]), np.concatenate([key[~again], ~key[again]])


def _dealt(length: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> pa.RecordBatch:
            name, key = (np.concatenate(x) for x in zip(*held))
            held.clear()
            shard = name % np.uint64(shards)
            order = np.argsort(shard.astype(np.int32), kind="stable")
            ends = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(ends))
            cuts = np.concatenate([ends[full], ends[-1:]]) * 8
            columns = [binary_column(np.ascontiguousarray(x[order]).view(np.uint8), cuts) for x in (name, key)]
            return pa.record_batch([pa.array(full.astype(np.int32)), *columns], ["shard", "names", "keys"])

        for block in text_blocks(batches, "text", BLOCK_BYTES):
            held.append(_named_pieces(block, length))
            if sum(len(x[0]) for x in held) > 1 << 20:
                yield out()
        if held:
            yield out()

    return run


def _repeated_names(table: pa.Table) -> pa.Table:
    """The names that come with more than one text key, listed for each of these keys."""
    name, key = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64) for c in ("names", "keys"))
    order = np.argsort(name)
    name, key = name[order], key[order]
    new = np.ones(len(name), bool)
    new[1:] = name[1:] != name[:-1]
    starts = np.flatnonzero(new)
    several = np.minimum.reduceat(key, starts) != np.maximum.reduceat(key, starts) if len(name) else np.zeros(0, bool)
    keep = several[np.cumsum(new) - 1]
    name, key = name[keep], key[keep]
    # A text that holds a name twice came under two keys; both lead to it.
    order = np.lexsort((name, key))
    name, key = name[order], key[order]
    new = np.ones(len(name), bool)
    new[1:] = (key[1:] != key[:-1]) | (name[1:] != name[:-1])
    name, key = name[new], key[new]
    cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    lists = pa.ListArray.from_arrays(np.append(cuts, len(key)).astype(np.int32), name.view(np.int64))
    return pa.table([pa.array(key[cuts].view(np.int64)), lists], ["key", "names"])


def _stretches(length: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            data, offsets = flat_text(block.column("text"))
            if len(data) < length:
                continue
            _, names = _names(data, length)
            text_of = np.repeat(np.arange(block.num_rows), np.diff(offsets))
            wanted = np.zeros(len(names), bool)
            lists = block.column("names")
            for row in range(block.num_rows):
                a, b = offsets[row], offsets[row + 1] - length + 1
                if b > a:
                    wanted[a:b] = np.isin(names[a:b], lists[row].values.to_numpy().view(np.uint64))
            change = np.ones(len(names), bool)
            change[1:] = (names[1:] != names[:-1]) | (text_of[1 : len(names)] != text_of[: len(names) - 1]) | (wanted[1:] != wanted[:-1])
            first = np.flatnonzero(change)
            count = np.diff(np.append(first, len(names)))
            first, count = first[wanted[first]], count[wanted[first]]
            pieces = -(-count // MOST_STARTS)
            part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first, count = np.repeat(first, pieces) + part * MOST_STARTS, np.minimum(np.repeat(count, pieces) - part * MOST_STARTS, MOST_STARTS)
            if not len(first):
                continue
            size = count + length - 1
            cuts = np.concatenate([[0], np.cumsum(size)])
            places = np.repeat(first - cuts[:-1], size) + np.arange(cuts[-1])
            yield pa.record_batch(
                [
                    pa.array((names[first] % np.uint64(shards)).astype(np.int32)),
                    block.column("doc_id").take(pa.array(text_of[first])),
                    pa.array(first - offsets[text_of[first]]),
                    binary_column(data[places], cuts),
                ],
                ["shard", "doc_id", "start", "stretch"],
            )

    return run


def _starts_of_repeats(length: int):
    def run(table: pa.Table) -> pa.Table:
        # One column may hold more than 2 GiB, beyond the offsets of Arrow's plain binary type.
        table = table.set_column(table.schema.get_field_index("stretch"), "stretch", table.column("stretch").cast(pa.large_binary()))
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
        # A row repeated in the input brings its stretches twice; they are one place.
        place = np.column_stack([table.column(c).to_numpy() for c in ("doc_id", "start")])
        table = table.filter(pa.array(np.concatenate([[True], (place[1:] != place[:-1]).any(axis=1)])))
        # Equal stretches are read once; every string of the later ones is a repeat.
        codes = pc.dictionary_encode(table.column("stretch").combine_chunks()).indices.to_numpy()
        _, new = np.unique(codes, return_index=True)
        new.sort()
        column = table.column("stretch").combine_chunks().take(pa.array(new))
        data, cuts = flat_text(column)
        repeated, arrays, row = np.zeros(len(data), bool), [], 0
        while row < len(new):
            stop = max(row + 1, int(np.searchsorted(cuts, cuts[row] + MAX_BYTES, side="right")) - 1)
            text, inner = data[cuts[row] : cuts[stop]], cuts[row : stop + 1] - cuts[row]
            order = suffix_array(text)
            shared = common_prefixes(text, order, length)
            left = np.repeat(inner[1:], np.diff(inner)) - np.arange(len(text))
            use = left[order] >= length
            group = np.cumsum(shared < length)[use]
            order = order[use]
            heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            earliest = np.minimum.reduceat(order, heads)
            mark = np.ones(len(text), bool)
            mark[left < length] = False
            for known, known_starts in arrays:
                seen = found_in(text, earliest, known, known_starts, length)
                earliest = earliest[~seen]
            mark[earliest] = False
            repeated[cuts[row] : cuts[stop]] = mark
            arrays.append((text, earliest))
            row = stop
        # Runs of repeated starts, within one stretch each.
        stretch = np.repeat(np.arange(len(new)), np.diff(cuts))
        edge = np.flatnonzero(np.diff(np.concatenate([[0], repeated.view(np.int8), [0]])))
        begin, end = edge[::2], edge[1::2]
        row = new[stretch[begin]]
        begin, end = begin - cuts[stretch[begin]], end - cuts[stretch[begin]]
        later = np.ones(table.num_rows, bool)
        later[new] = False
        later = np.flatnonzero(later)
        sizes = pc.binary_length(table.column("stretch")).to_numpy()[later]
        rows = np.concatenate([row, later])
        start = table.column("start").to_numpy()[rows]
        begin = start + np.concatenate([begin, np.zeros(len(later), np.int64)])
        end = start + np.concatenate([end + length - 1, sizes])
        return pa.table([table.column("doc_id").take(pa.array(rows)), pa.array(begin), pa.array(end)], ["doc_id", "begin", "end"])

    return run


def shards_for(n_bytes: int, partitions: int) -> int:
    """Shards for so much text, at least one for each shuffle partition."""
    return max(partitions, -(-n_bytes // SHARD_BYTES))


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, spans`` for the documents in which a string of ``length`` bytes repeats an earlier one.

    ``spans`` is an array of ``(begin, end)`` byte ranges of the UTF-8 text, which may overlap; together they
    cover exactly the repeated strings. Matches never cross documents. A null or short text has no spans;
    rows without a ``doc_id`` take no part; rows repeated with one ``doc_id`` count as one document.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("key"))
    long_enough = texts.where(F.octet_length("text") >= length)
    known = saved(long_enough.select("doc_id", "key", F.octet_length("text").alias("n_bytes"), F.unhex(F.sha2("text", 256)).alias("digest")))
    measured = known.agg(F.sum("n_bytes").cast("long")).first()[0] or 0
    shards = shards_for(measured, int(spark.conf.get("spark.sql.shuffle.partitions")))
    firsts = saved(known.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("key").alias("key")))
    copies = (
        known.join(firsts.drop("key"), "digest")
        .where("doc_id > first_id")
        .select("doc_id", F.lit(0).cast("long").alias("begin"), F.col("n_bytes").cast("long").alias("end"))
    )
    dealt = long_enough.select("key", "text").mapInArrow(_dealt(length, shards), "shard int, names binary, keys binary")
    repeated = dealt.groupBy("shard").applyInArrow(_repeated_names, "key long, names array<long>")
    twice = repeated.select(F.bitwise_not("key").alias("key"), "names")
    names = saved(
        firsts.join(repeated.union(twice), "key").groupBy(F.col("first_id").alias("doc_id")).agg(F.flatten(F.collect_list("names")).alias("names"))
    )
    stretches = (
        texts.select("doc_id", "text")
        .join(names, "doc_id")
        .mapInArrow(_stretches(length, shards), "shard int, doc_id long, start long, stretch binary")
    )
    found = stretches.groupBy("shard").applyInArrow(_starts_of_repeats(length), "doc_id long, begin long, end long")
    return found.union(copies).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        data, offsets = flat_text(block.column("text"))
        spans = block.column("spans")
        flat, per_row = spans.flatten(), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
        base = np.repeat(offsets[:-1], per_row)
        depth = np.zeros(len(data) + 1, np.int64)
        np.add.at(depth, base + flat.field("begin").to_numpy(), 1)
        np.add.at(depth, base + flat.field("end").to_numpy(), -1)
        gone = np.cumsum(depth)[:-1] > 0
        sums = np.concatenate([[0], np.cumsum(gone)])
        opens = gone.copy()
        inner = np.zeros(len(data) + 1, bool)
        inner[offsets] = True
        opens[1:] &= ~gone[:-1] | inner[1:-1]
        runs = np.concatenate([[0], np.cumsum(opens)])
        removed = np.diff(sums[offsets])
        yield pa.record_batch(
            [
                block.column("doc_id"),
                pa.array(np.diff(offsets)),
                pa.array(removed),
                pa.array(np.diff(runs[offsets])),
                binary_column(data[~gone], offsets - sums[offsets]),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``documents(doc_id, text)``.

    ``kept`` holds the UTF-8 bytes outside every repeated string of ``length`` bytes, joined; a cut may fall
    inside a character. ``n_spans`` counts the separate stretches removed. See ``repeated_spans`` for odd rows.
    """
    return (
        documents.select("doc_id", "text")
        .join(repeated_spans(documents, length), "doc_id", "left")
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def texts_without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``documents``, with all their columns, and every repeated string of ``length`` bytes cut from ``text``.

    Where a cut falls inside a character, the rest of that character goes too.
    """


    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b.decode("utf-8", "ignore") for b in batch.column("kept").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "left_text"])

    cut = without_repeats(documents, length).where("n_removed > 0").dropDuplicates(["doc_id"]).select("doc_id", "kept")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    joined = documents.select("doc_id", row).join(cut.mapInArrow(run, "doc_id long, left_text string"), "doc_id", "left")
    return joined.select(F.col("row").withField("text", F.coalesce("left_text", "row.text")).alias("row")).select("row.*")

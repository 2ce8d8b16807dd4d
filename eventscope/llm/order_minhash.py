"""Order MinHash fingerprints: similar fingerprints mean a small edit distance, not only shared content.

Each coordinate ranks all substrings of ``SUBSTRING`` bytes, numbered by occurrence, under its own hash, takes the
two smallest, puts them back in text order and hashes the pair. Moving passages around changes the order and
so the coordinate, which a plain MinHash does not notice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventscope.llm.texts import BYTE_CODES, HASH_BASE, mixed

SUBSTRING = 12
SMALLEST = 2
COORDINATES = 32
_MOST_AT_ONCE = 1 << 18
_FACTORS = np.random.Generator(np.random.PCG64(23)).integers(1, 2**32, COORDINATES, dtype=np.uint32) | np.uint32(1)
_PLACES = np.random.Generator(np.random.PCG64(29)).integers(1, 2**63, SMALLEST, dtype=np.uint64) | np.uint64(1)


def _numbered(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each substring, without and with the number of its occurrence in the text."""
    data = np.frombuffer(text, np.uint8)
    h, have, power = BYTE_CODES[data], 1, [1]
    for _ in range(SUBSTRING):
        power.append(power[-1] * HASH_BASE % 2**64)
    width = min(SUBSTRING, len(data))
    while have < width:
        more = min(have, width - have)
        # The last ``more`` bytes of the longer substring: overlap is harmless, since equal substrings get equal hashes.
        h = h[: len(h) - more] * np.uint64(power[more]) + h[more:]
        have += more
    h = mixed(h)
    order = np.argsort(h, kind="stable") if len(h) >= 1 << 20 else (np.sort((h >> np.uint64(20)) << np.uint64(20) | np.arange(len(h), dtype=np.uint64)) & np.uint64(0xFFFFF)).astype(np.int64)
    same = h[order[1:]] == h[order[:-1]]
    if not same.any():
        return h, h
    place = np.arange(len(h))
    starts = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), place, 0))
    numbers = np.empty(len(h), np.uint64)
    numbers[order] = (place - starts).astype(np.uint64)
    return h, np.where(numbers > 0, mixed(h + numbers), h)


def fingerprint(text: str) -> np.ndarray:
    """``COORDINATES`` 32-bit values; a text shorter than a substring counts as one, an empty text gives zeros."""
    if not text:
        return np.zeros(COORDINATES, np.uint32)
    plain, numbered = _numbered(text.encode())
    ranks = (numbered >> np.uint64(32)).astype(np.uint32)
    out, step = np.empty(COORDINATES, np.uint32), max(1, _MOST_AT_ONCE // len(ranks))
    for first in range(0, COORDINATES, step):
        values = ranks[None, :] * _FACTORS[first : first + step, None]
        rows, chosen = np.arange(len(values)), []
        for _ in range(min(SMALLEST, len(ranks))):
            chosen.append(values.argmin(axis=1))
            values[rows, chosen[-1]] = np.uint32(2**32 - 1)
        in_order = np.sort(np.stack(chosen), axis=0)
        pair = (plain[in_order] * _PLACES[: len(chosen), None]).sum(axis=0, dtype=np.uint64)
        out[first : first + step] = mixed(pair) >> np.uint64(32)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal coordinates, from 0 to 1."""
    return float(np.mean(a == b))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _with_following(documents: DataFrame) -> DataFrame:
    """Rows sorted by falling ``doc_id`` within ranges; each range ends with a copy of the next range's first row."""
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("at"))
    cuts = np.array(sorted(set(rows.approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else [])

    @pandas_udf("int")
    def part_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(-cuts[::-1], -at.to_numpy().astype(float), side="left").astype(np.int32))

    firsts = rows.select("at").withColumn("part", part_of("at")).groupBy("part").agg(F.max("at").alias("at")).orderBy("part").collect()
    if not firsts:
        return rows.select("doc_id", "text", F.lit(0).alias("part"), F.lit(False).alias("border"))
    # One row per range: the first row of a range also goes to the range before it, the very first to the last.
    borders = spark.createDataFrame([(b.at, a.part) for a, b in zip(firsts, firsts[1:] + firsts[:1])], "at long, before int")
    own = rows.withColumn("part", part_of("at")).join(F.broadcast(borders), "at", "left")
    place = F.array(F.struct(F.col("part"), F.lit(False).alias("border")))
    copy = F.array(F.struct(F.col("before").alias("part"), F.lit(True).alias("border")))
    return (
        own.withColumn("to", F.explode(F.when(F.col("before").isNull(), place).otherwise(F.concat(place, copy))))
        .select("doc_id", "text", "at", "to.part", "to.border")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "border", F.desc("at"))
        .select("doc_id", "text", "part", "border")
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held = None
    for batch in batches:
        out = []
        for doc_id, text, part, border in zip(*(c.to_pylist() for c in batch.columns)):
            print_ = fingerprint(text)
            if held is not None and held[2] == part:
                own_id, own, _, own_print = held
                changed = edited(own, text)
                changed_print = fingerprint(changed)
                digest = hashlib.sha256(changed.encode()).hexdigest()
                prints = own_print.astype(">u4").tobytes().hex(), changed_print.astype(">u4").tobytes().hex()
                out.append((own_id, len(own), digest, *prints, likeness(own_print, changed_print), likeness(own_print, print_)))
            held = None if border else (doc_id, text, part, print_)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types)], names)


def edit_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``documents(doc_id, text)`` and of an edited version of it, and their likeness.

    The edited text takes its end from the next document in order of falling ``doc_id`` (the first follows the last).
    ``near_edited`` compares the fingerprint with that of the edited text, ``near_next`` with that of the next document.
    A null text counts as empty, a null ``doc_id`` comes after all others. A single document follows itself.
    """
    return _with_following(documents).mapInArrow(
        _compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )

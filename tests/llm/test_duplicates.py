"""Near duplicates and repeated passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from eventscope.llm.minhash import near_duplicates
from eventscope.llm.repeats import texts_without_repeats, without_repeats

SCHEMA = "doc_id long, text string, a string, `n_bytes` int"


def _documents(spark, rows):
    """Rows with two more columns whose names clash with ones that the operators use."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA)


def _copies():
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for group in range(6):
        base = [rng.choice(words) for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(12):
            changed = [rng.choice(words) if rng.random() < 0.012 else w for w in base]
            rows.append((len(rows) * 3 % 101, " ".join(changed)))
    return rows + [(200, None), (201, ""), (202, " \n"), (203, "Ab cd"), (204, "aB  cd"), (205, "one " * 5000)]


def _components(rows, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(spark):
    rows = _copies()
    for percent in (80, 85):
        got = near_duplicates(_documents(spark, rows), percent).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == _components(rows, percent)


def test_large_classes_and_empty_texts_are_spread(spark):
    """Made-up rows: one text a thousand times, as many without words, and many small classes."""
    rows = [(k, "one two three four five six" if k % 3 == 0 else " " if k % 3 == 1 else f"pair {k // 6}") for k in range(3600)]
    got = {r.doc_id: r.component_id for r in near_duplicates(_documents(spark, rows)).collect()}
    first = {}
    for k, text in rows:
        assert got[k] == (k if text == " " else first.setdefault(text, k))


def test_near_duplicates_of_odd_rows(spark):
    assert near_duplicates(_documents(spark, [])).collect() == []
    rows = near_duplicates(_documents(spark, [(None, "a b"), (5, "a b"), (5, "a b"), (3, "A b")])).collect()
    assert sorted(((r.doc_id or 0, r.component_id, r.kept) for r in rows)) == [(0, None, True), (3, 3, True), (5, 3, False), (5, 3, False)]


def _cut(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(data[k : k + length])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), len([p for p in bytes(gone).split(b"\0") if p]), kept)
    return out


def test_repeats_match_brute_force(spark):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdé ") for _ in range(400))
    rows = [(k, "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 400))) + passage[: rng.choice([0, 99, 130, 400])]) for k in range(40)]
    rows += [(50, None), (51, ""), (52, "ab" * 300), (53, "ab" * 300), (54, "a" * 99), (55, "a" * 500), (56, rows[3][1]), (57, "\0" * 250), (58, "é" * 130)]
    got = without_repeats(_documents(spark, rows)).collect()
    want = _cut(rows, 100)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    texts = {r.doc_id: r.text for r in texts_without_repeats(_documents(spark, rows)).collect()}
    assert texts[50] is None and all((texts[i] or "") == w[3].decode("utf-8", "ignore") for i, w in want.items())


def test_many_small_shards_find_the_same_repeats(spark, monkeypatch):
    from eventscope.llm import repeats

    rng = random.Random(6)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(300))
    rows = [(k, "".join(rng.choice("abcdefgh ") for _ in range(200)) + passage) for k in range(30)]
    monkeypatch.setattr(repeats, "SHARD_BYTES", 100)
    got = without_repeats(_documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == _cut(rows, 100)


def test_the_text_of_a_shard_fits_one_suffix_array():
    from eventscope.llm import repeats

    for n_bytes in (10**8, 10**9, 10**10):
        assert n_bytes / repeats.shards_for(n_bytes, partitions=8) <= repeats.MAX_BYTES / 2


def test_repeats_of_odd_rows(spark):
    assert without_repeats(_documents(spark, [])).collect() == []
    text = hashlib.sha256(b"x").hexdigest() * 3
    rows = without_repeats(_documents(spark, [(None, text), (1, text), (1, text), (2, text)])).select("doc_id", "n_removed")
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows.collect()) == [(0, 0), (1, 128), (1, 128), (2, 192)]


def test_shards_larger_than_a_suffix_array(spark, monkeypatch):
    from eventscope.llm import repeats

    rows = [(k, "".join(random.Random(k % 4).choice("abcdefgh") for _ in range(700)) + str(k)) for k in range(12)]
    monkeypatch.setattr(repeats, "MAX_BYTES", 900)
    run = repeats._starts_of_repeats(100)
    import pyarrow as pa

    table = pa.table([pa.array([i for i, _ in rows]), pa.array([0] * 12), pa.array([t.encode() for _, t in rows], pa.binary())], ["doc_id", "start", "stretch"])
    spans = run(table).to_pylist()
    covered = {i: set() for i, _ in rows}
    for s in spans:
        covered[s["doc_id"]] |= set(range(s["begin"], s["end"]))
    assert {i: len(c) for i, c in covered.items()} == {i: w[1] for i, w in _cut(rows, 100).items()}


def test_extra_columns_do_not_matter(spark):
    frame = _documents(spark, [(1, "a b c"), (2, "a b c")]).withColumn("component_id", F.lit(9))
    assert near_duplicates(frame).where("not kept").count() == 1

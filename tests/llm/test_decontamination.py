"""Benchmark passages against a search of every window in Python, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

from eventscope.llm import decontamination, queries


def _words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(documents: list[tuple], items: list[tuple]) -> dict:
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item_id)
    spans, out = {len(w) for w in windows}, {}
    for doc_id, text in documents:
        words, hit, found = _words(text), set(), set()
        for span in spans:
            for k in range(len(words) - span + 1):
                owners = windows.get(tuple(words[k : k + span]))
                if owners:
                    hit |= set(range(k, k + span))
                    found |= owners
        out[doc_id] = (len(words), len(hit), sorted(str(i) for i in found if i is not None))
    return out


def _tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(40)] + ["É", "日本", "x1"]

    def text(count):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(count))

    items = [(k, text(rng.choice([1, 3, 9, 10, 11, 30]) if k % 9 else 10)) for k in range(60)]
    items += [(70, None), (71, " .. "), (None, text(12)), (3, items[3][1]), (99, items[5][1]), (98, items[5][1] + text(3)), (97, "rareword")]
    documents = []
    for k in range(150):
        pasted = rng.choice(items)[1] or ""
        start = rng.randint(0, 8) if k % 2 else 0
        documents.append((k, text(rng.randint(0, 30)) + " " + pasted[start:].upper() + " " + text(rng.randint(0, 9))))
    documents += [(500, None), (501, ""), (502, "rareword"), (503, "a rareword " * 4000), (504, items[5][1] * 300)]
    return documents, items


def test_passages_match_a_search_of_every_window(spark):
    documents, items = _tables()
    long_items = [i for i in items if len(_words(i[1])) != 1 or i[0] == 97]
    for chosen in (long_items, [i for i in items if len(_words(i[1])) >= 10]):
        frame = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, `row` int, `begin` string")
        got = decontamination.benchmark_passages(frame, spark.createDataFrame(chosen, "item_id long, text string")).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == _expected(documents, chosen)
        for r in got:
            assert sum(p.end - p.begin for p in r.passages) == r.n_hit and all(a.end < b.begin for a, b in zip(r.passages, r.passages[1:]))


def test_hits_come_from_shared_fingerprints(spark, monkeypatch):
    documents, items = spark.createDataFrame([(1, "a b c d e f g h i j k")], "doc_id long, text string"), spark.createDataFrame(
        [(1, "b c d e f g h i j k")], "item_id long, text string"
    )
    assert decontamination.benchmark_passages(documents, items).first().n_hit == 10
    monkeypatch.setattr(decontamination, "_bit_map", lambda windows, count: (decontamination.np.zeros(1, "uint64"), 63))
    assert decontamination.benchmark_passages(documents, items).first().n_hit == 0


def test_empty_tables_and_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "A")], "item_id string, text string")
    got = decontamination.benchmark_passages(documents, items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in got) == [(0, 1, 1, ["q"]), (1, 2, 1, ["q"]), (1, 2, 1, ["q"])]
    assert [r.n_hit for r in decontamination.benchmark_passages(documents, items.limit(0)).collect()] == [0, 0, 0]
    assert decontamination.benchmark_passages(documents.limit(0), items).collect() == []


def test_benchmark_overlaps_of_the_odd_sample(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = [tuple(r) for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in queries.table(spark, folder, "benchmark").collect()]
    want = _expected(documents, items)
    for r in queries.benchmark_overlaps(spark, folder).collect():
        n_words, n_hit, found = want[r.doc_id]
        assert tuple(r)[1:] == (n_words, n_hit, len(found), sha256(",".join(found).encode()).hexdigest(), n_hit > 0)

"""The corpus pipeline and each of its stages, on made-up documents with odd rows and columns of clashing names."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `block` string, `target` int"


def _row(doc_id, text, source="web"):
    return (doc_id, text, "en", source, None if text is None else len(text), "x", 1)


def _words(rng, count):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """``zorbling`` stands in for an insult."""
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("tables"))
    passage = _words(rng, 60)
    rows = [_row(k, _words(rng, 30) + (" zorbling " if k % 10 == 0 else " ") + _words(rng, 10), "abc"[k % 3]) for k in range(300)]
    rows += [_row(400 + k, rows[5][1]) for k in range(5)] + [_row(500 + k, _words(rng, 40) + " " + passage) for k in range(3)]
    rows += [_row(600, None, None), _row(601, ""), _row(602, "é " * 3000), _row(603, "one")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(k, 1, int(k % 10 == 0)) for k in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r[1] for r in rows}, passage


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_stages_act_on_what_they_get(spark, tables):
    folder, texts, passage = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = {name: _stage(name)(spark, docs, folder) for name, _ in corpus_pipeline.STAGES[:4]}
    assert all(frame.columns == docs.columns for frame in result.values())
    kept = {name: {r.doc_id: r.text for r in frame.collect()} for name, frame in result.items()}
    assert set(texts) - set(kept["toxicity"]) == {k for k in range(0, 300, 10)}
    assert set(texts) - set(kept["near duplicates"]) == set(range(400, 405))
    assert kept["repeated passages"][500] == texts[500] and len(kept["repeated passages"][501]) < len(texts[501]) - len(passage) + 10
    assert all(texts[k] == t for k, t in kept["source mix"].items())


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, tables, name):
    if name == "pieces" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0)
    assert _stage(name)(spark, docs, tables[0]).collect() == []


def test_whole_pipeline(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, tables[0]).select("doc_id").collect()}
    assert len(ids) > 150 and not ids & ({k for k in range(0, 300, 10)} | set(range(400, 405)))

"""Mixing, quality, toxicity, page texts and nearest vectors on small made-up tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventscope.llm import mixing, queries
from eventscope.llm.hamming import nearest_vectors
from eventscope.llm.importance import fit_ratios, fit_ratios_to, largest, resampled
from eventscope.llm.main_text import extracted, fit_weights, main_text
from eventscope.llm.mixing import draws, mixed_documents, split_quotas, targets
from eventscope.llm.toxicity import Landmarks, fit_toxicity, text_features, toxicity_scores, without_toxic


def test_targets_reshare_what_small_sources_cannot_take():
    assert targets([100, 10, 90], [1, 2, 1]) == pytest.approx([85, 30, 85])
    assert targets([5, 0], [1, 1]) == [5, 0]
    assert targets([], []) == []


def test_splitting_tree_deals_every_block():
    dealt = split_quotas(np.array([1000, 3, 0, 250]), 7, seed=1)
    assert dealt.sum(axis=0).tolist() == [1000, 3, 0, 250] and np.ptp(dealt.sum(axis=1)) <= 1 and (dealt >= 0).all()


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(k, "w " * rng.randint(0, 30), rng.choice(["a", "b", "c", "b", None]), 1) for k in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    got = draws(documents).collect()
    assert len(got) == 3000 and sorted(map(tuple, got), key=str) == sorted(map(tuple, draws(documents).collect()), key=str)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 30 and max(r.copies for r in own) <= 3
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()} == {r.doc_id: r.copies for r in got if r.copies}
    assert draws(documents.limit(0)).collect() == [] and mixed_documents(documents.limit(0)).collect() == []


def test_the_mix_follows_the_deal(spark, monkeypatch):
    documents = spark.createDataFrame([(k, "a b c", "xy"[k % 2]) for k in range(400)], "doc_id long, text string, source string")
    assert sum(r.copies for r in draws(documents, shards=5).collect()) == 400
    monkeypatch.setattr(mixing, "split_quotas", lambda quotas, shards, seed: np.array([quotas // 2] + [quotas * 0] * (shards - 1)))
    assert 150 < sum(r.copies for r in draws(documents, shards=5).collect()) < 250


def test_resampling_prefers_the_target(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choice("red green blue".split() if k % 2 else "xx yy zz".split()) for _ in range(40)), k % 2 == 1 if k % 3 else None) for k in range(400)]
    frame = spark.createDataFrame(rows + [(900, None, None), (None, "", False)], "doc_id long, text string, wanted boolean")
    chosen = [r.doc_id for r in resampled(frame, 0.4).collect()]
    assert len(chosen) == 161 and sum(i is not None and i % 2 == 1 for i in chosen) >= 155
    assert resampled(frame.limit(0), 0.5).collect() == []


def test_every_good_label_shapes_the_quality_sample(spark, scratch_dir):
    documents = spark.range(30_000).selectExpr("id as doc_id", "concat('word', id % 97, ' and ', id % 89) as text")
    labels = documents.selectExpr("doc_id", "cast(doc_id % 97 < 80 as int) as quality")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    marked = documents.join(labels.selectExpr("doc_id", "quality = 1 as wanted"), "doc_id")
    want = {r.doc_id: r.log_weight for r in resampled(marked, labels.agg(F.avg("quality")).first()[0]).collect()}
    assert {r.doc_id: r.log_weight for r in queries.quality_sample(spark, scratch_dir).collect()} == want
    assert (fit_ratios_to(documents, labels.where("quality = 1").select("doc_id"), most=9_000) == fit_ratios(marked)).all()


def test_largest_equals_a_sort(spark):
    rows = [(k, float(k * 7919 % 1000 // 3)) for k in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, v double")
    for count in (0, 1, 500, 999, 1000):
        want = sorted(rows, key=lambda r: (-r[1], r[0]))[:count]
        assert sorted(map(tuple, largest(frame, "v", count).collect())) == sorted(want)


def test_toxicity_is_learned_from_labels(spark):
    """``zorbling`` and ``frimpact`` stand in for insults."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(3, 9))) for _ in range(400)]
    rows = []
    for k in range(900):
        text = [rng.choice(words) for _ in range(30)]
        if k % 5 == 0:
            text[rng.randrange(30)] = rng.choice(["zorbling", "frimpact"])
        rows.append((k, " ".join(text), int(k % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(frame.where("doc_id < 600"))
    scores = {r.doc_id: r.score for r in toxicity_scores(frame, model).collect()}
    assert all((scores[k] >= 0.7) == (k % 5 == 0) for k in range(600, 900))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a Zorbbling b"), (4, "zorblinng")], "doc_id long, text string")
    assert {r.doc_id for r in without_toxic(odd, model).collect()} == {1, 2}
    assert toxicity_scores(odd, fit_toxicity(frame.limit(0))).count() == 4


def test_insults_with_inserted_characters_count():
    """The misspelt insults are made up for the test."""
    landmarks = Landmarks(["idiot", "trash", "moron", "stupid", "clown"])
    texts = ["such an id*iot", "it is tr.ash", "a mo-ron wrote it", "how stu*pid", "you clown!!!", "an ordinary text"]
    features = text_features(pa.record_batch([pa.array(texts)], ["text"]), landmarks)
    assert features.any(axis=1).tolist() == [True] * 5 + [False]


PAGE = (
    '<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy now</div>'
    "<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four five six<p>Seven eight nine ten"
    '<aside>Read also this</aside><form>Name <button>Send</button></form><p>The end of it all</p></article>'
    '<section id="comments"><p>I do not agree at all</p></section><footer>&copy; us</footer><script>var t="</p>";</script></body></html>'
)


def test_page_texts(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain words & more"), (5, "u", "<nav>menu</nav>"), (6, "u", "<p>open <a href='x>y'>link</a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    weights = fit_weights(pages)
    got = {r.page_id: r.text for r in extracted(pages, weights).collect()}
    assert got[1] == "A & B\n\nOne two three four five six\n\nSeven eight nine ten\n\nThe end of it all"
    assert (got[2], got[3], got[4], got[5]) == ("", "", "plain words & more", "")
    assert main_text(PAGE.replace("article", "div"), weights).startswith("A & B")


def _words(count: int) -> str:
    return " ".join(f"word{k}" for k in range(count))


def test_articles_keep_their_ends(spark):
    weights = fit_weights(spark.createDataFrame([(1, "u", PAGE)], "page_id long, url string, html string"))
    menu = "<nav><ul>" + '<li><a href="/">Link</a></li>' * 40 + "</ul></nav>"
    lead, body, end = _words(40), _words(300), _words(12)
    items = [f"item number {k}" for k in range(9)]
    inner = f"<p>{lead}</p>{menu}<p>{body}</p>{menu}<p>{end}</p><ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
    for tag in ("article", "main", "div"):
        assert main_text(f"<body>{menu}<{tag}>{inner}</{tag}>{menu}</body>", weights).split("\n\n") == [lead, body, end, *items]


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post-12 category-social'>{}</article>",
        "<article class='social'>{}</article><div id='comments'><article>I agree</article></div>",
        "<div class='content-sidebar-wrap'><p>{}</p></div>",
        "<div class='site-content has-sidebar'><p>{}</p></div>",
        "<div class='page-content no-comments'><p>{}</p></div>",
        "<div class='widget'><main><div class='related'><article>{}</article></div></main></div>",
        "<form id='all'><article>{}</article></form>",
        "<form id='all'><nav>Menu</nav><div><p>{}</p></div></form>",
    ],
)
def test_names_do_not_hide_the_article(page):
    assert main_text(f"<body><div class='ad'>Buy now</div>{page.format(_words(50))}<div id='comments'><p>I agree</p></div></body>", {}) == _words(50)


COMMENT = "<p>" + "made up reader comment " * 30 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><p>{{}}</p></article><section id='comments'><article>{COMMENT}</article></section>",
        f"<main><article><p>{{}}</p></article><div class='comment-list'><article>{COMMENT}</article></div></main>",
        f"<main><p>{{}}</p><div class='comment-list'>{COMMENT}</div></main>",
        f"<div><p>{{}}</p></div><div class='commentList'>{COMMENT}</div>",
        "<article><div class='ad-slot'>Buy it now</div><p>{}</p><div class='share-buttons'>Tell your friends</div></article>",
        "<article><div id='cookie-banner'><p>We use cookies</p></div><div class='post-content has-sidebar'><p>{}</p></div></article>",
        "<article><p>{}</p><div class='post-comments'><p>I agree</p></div><ul class='main-menu'><li>Home</li></ul></article>",
        "<div class='social-page'><p>{}</p></div>",
    ],
)
def test_parts_around_the_article_stay_out(spark, page):
    learned = fit_weights(spark.createDataFrame([(k, "u", PAGE) for k in range(20)], "page_id long, url string, html string"))
    for weights in ({}, learned):
        assert main_text(f"<body><nav><a href='/'>Home</a></nav>{page.format(_words(30))}</body>", weights) == _words(30)


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 32))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [None] + [1.0] * 31), (9004, [float("nan")] * 32), (9005, [1.0] * 3), (9006, rows[20][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(frame, frame.where("vec_id % 20 = 0"), 10).collect()
    assert len(got) == 150 * 10 and not {r.vec_id for r in got} & set(range(9001, 9006))
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    hits = sum(r.vec_id in np.argsort(-products[r.query_id])[:10] for r in got)
    assert hits >= 0.9 * len(got)
    assert next(r.vec_id for r in got if r.query_id == 20 and r.rank == 1) == 9006
    few = frame.where("vec_id < 5")
    assert nearest_vectors(few, few.where("vec_id = 0")).count() == 4
    assert nearest_vectors(few.limit(0), few.limit(0)).count() == 0


def test_vectors_of_each_length_are_searched(spark):
    rng = np.random.default_rng(7)
    vectors = {k: rng.normal(size=3 if k % 7 == 0 else 8) for k in range(200)}
    frame = spark.createDataFrame([(k, v.tolist(), "x") for k, v in vectors.items()], "vec_id long, embedding array<double>, rank string")
    got = {(r.query_id, r["rank"]): r.vec_id for r in nearest_vectors(frame, frame.where("vec_id % 20 = 0"), 5).collect()}
    for query in range(0, 200, 20):
        alike = [k for k, v in vectors.items() if k != query and len(v) == len(vectors[query])]
        best = sorted(alike, key=lambda k: (-(vectors[k] @ vectors[query]), k))[:5]
        assert len(set(best) & {got[query, rank] for rank in range(1, 6)}) >= 4


def test_jobs_accept_rows_with_nulls(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = queries.table(spark, folder, "documents").count()
    for job in (queries.source_mix, queries.toxic_documents, queries.near_duplicate_groups, queries.repeated_passages):
        assert job(spark, folder).count() == documents

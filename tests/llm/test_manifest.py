"""The Merkle tree against one built level by level in Python, on made-up records."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from eventscope.llm import queries
from eventscope.llm.manifest import folded, manifest, proof_text, record_digest


def _sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings as one text."""
    proofs, at, nodes = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, own in enumerate(at):
            low = own // 16 * 16
            proofs[k] += "".join(nodes[low:own] + nodes[own + 1 : low + 16])
        nodes = [_sha("".join(nodes[low : low + 16])) for low in range(0, len(nodes), 16)]
        at = [own // 16 for own in at]
    return nodes[0], proofs


def _record(*fields) -> str:
    return _sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _expected(rows: list[tuple]) -> dict:
    """``doc_id -> (leaf, subroot, root, proof digest)`` for rows of ``(doc_id, source, lang, n_chars, text)``."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: _tree([_record(*r) for r in own[s]]) for s in sources}
    root, above = _tree([trees[s][0] for s in sources])
    return {
        r[0]: (_record(*r), trees[s][0], root, _sha(proof + upper))
        for s, upper in zip(sources, above)
        for r, proof in zip(own[s], trees[s][1])
    }


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def test_tree_matches_one_built_level_by_level(spark, scratch_dir):
    sizes = {None: 1, "": 2, "hot": 4400, "a": 16, "b": 17, "é": 256, "z": 257, "-": 300} | {f"s{k}": 1 for k in range(12)}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            n = len(rows)
            rows.append((n * 7919 % 100_003, source, None if n % 5 == 0 else "en", n or None, None if n % 7 == 0 else f"Text É {n}"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    got = queries.document_manifest(spark, scratch_dir).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in got} == _expected(rows)
    texts = {r[0]: r[4] for r in rows}
    for r in got:
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and texts[r.doc_id] is not None
        assert r.verified == (r.folded_root == r.root) == (not changed)


def test_odd_records(spark):
    rows = [(None, None, None, None, None), (1, "a", None, None, ""), (1, "a", None, None, ""), (2, "a", "x" * 100_000, 1, "é" * 100_000)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", record_digest(*[F.col(c) for c in SCHEMA.replace(",", "").split()[::2]]))
    frame = frame.withColumnRenamed("lang", "branch").withColumnRenamed("n_chars", "position")
    got = manifest(frame, "leaf", "source", "doc_id")
    assert got.columns == [*frame.columns, "subroot", "root", "siblings"]
    checked = got.select("leaf", folded(F.col("leaf"), F.col("siblings")).alias("to"), "root", proof_text(F.col("siblings")).alias("proof")).collect()
    own = [_record(*r) for r in rows]
    subroot = _sha("".join(own[1:]))
    assert sorted(r.leaf for r in checked) == sorted(own) and {r.to for r in checked} == {r.root for r in checked} == {_sha(own[0] + subroot)}
    assert next(r.proof for r in checked if r.leaf == own[0]) == subroot
    assert manifest(frame.limit(0), "leaf", "source", "doc_id").collect() == []


def test_manifest_covers_rows_with_nulls(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = queries.document_manifest(spark, folder)
    assert got.count() == queries.table(spark, folder, "documents").count()

"""Edit fingerprints against plain counting of substrings, and the edited texts against slices."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from eventscope.llm import order_minhash
from eventscope.llm.order_minhash import SUBSTRING, edit_fingerprints, fingerprint


def _texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["abcabcabcabcabcabc", "the same passage again ", "é", "ab", "über alles hinaus "]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(40)]


def test_substrings_are_numbered_by_occurrence():
    """One hash for each substring and number, the same one in every text."""
    hashes: dict[tuple[bytes, int], int] = {}
    for text in _texts(1):
        data, seen = text.encode(), Counter()
        width = min(SUBSTRING, len(data))
        for at, value in enumerate(order_minhash._numbered(data)[1].tolist()):
            piece = data[at : at + width]
            assert hashes.setdefault((piece, seen[piece]), value) == value
            seen[piece] += 1
    assert len(set(hashes.values())) == len(hashes)


def test_coordinates_hold_the_smallest_substrings_in_text_order():
    coordinates: dict[tuple[int, bytes, bytes], int] = {}
    for text in _texts(2):
        data = text.encode()
        if len(data) <= SUBSTRING:
            continue
        ranks = order_minhash._numbered(data)[1] >> np.uint64(32)
        for k, (factor, value) in enumerate(zip(order_minhash._FACTORS.tolist(), fingerprint(text).tolist())):
            first, second = sorted(sorted(range(len(ranks)), key=lambda at: int(ranks[at]) * factor % 2**32)[:2])
            pair = (k, data[first : first + SUBSTRING], data[second : second + SUBSTRING])
            assert coordinates.setdefault(pair, value) == value
    by_coordinate = {(k, value) for (k, _, _), value in coordinates.items()}
    assert len(by_coordinate) == len(coordinates)


def test_each_text_is_edited_with_the_next_one(spark):
    texts = [*_texts(3), "", None, "x", "word " * 5_000]
    rows = [(k * 3, text, 1) for k, text in enumerate(texts)]
    got = {r.doc_id: r for r in edit_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, part int")).collect()}
    assert len(got) == len(rows)
    for place, (doc_id, text, _) in enumerate(rows):
        own, following = text or "", rows[place - 1][1] or ""
        changed = own[: len(own) - len(own) // 3] + following[: len(own) // 3]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(changed.encode()).hexdigest())
        assert row.fingerprint == "".join(f"{v:08x}" for v in fingerprint(own))
        assert row.edited_fingerprint == "".join(f"{v:08x}" for v in fingerprint(changed))
        same = [row.fingerprint[k : k + 8] == got[rows[place - 1][0]].fingerprint[k : k + 8] for k in range(0, len(row.fingerprint), 8)]
        assert row.near_next == sum(same) / len(same)

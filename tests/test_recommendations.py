"""Recommendations against a comparison of every pair of items, with accounts that like nearly everything."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from eventscope.plans.recommendations import recommended, similar_items


def _similar(likes: set[tuple[int, int]]) -> dict[tuple[int, int], float]:
    fans: dict[int, set[int]] = {}
    for user, item in likes:
        fans.setdefault(item, set()).add(user)
    out = {}
    for a, b in combinations(fans, 2):
        if len(fans[a] & fans[b]) >= 2:
            out[a, b] = out[b, a] = len(fans[a] & fans[b]) / len(fans[a] | fans[b])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_recommendations_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    items = range(-50, 150)
    likes = {(rng.randrange(120), int(rng.triangular(-50, 150, -50))) for _ in range(500)}
    # Two shared accounts like nearly everything, so most pairs of items have them in common.
    likes |= {(user, item) for user in (900, 901)[: seed] for item in items if rng.random() < 0.9}
    frame = spark.createDataFrame(sorted(likes), "user_id long, item_id long")
    alike = _similar(likes)
    assert {(r.item_id, r.other_id): r.similarity for r in similar_items(frame).collect()} == alike
    want = set()
    for user in {u for u, _ in likes}:
        own = {i for u, i in likes if u == user}
        best: dict[int, tuple[float, int]] = {}
        for (a, b), score in alike.items():
            if a in own and b not in own:
                best[b] = min(best.get(b, (0.0, 0)), (-score, a))
        top = sorted(best, key=lambda b: (best[b][0], b))[:3]
        want |= {(user, rank, b, -best[b][0], best[b][1]) for rank, b in enumerate(top, 1)}
    assert set(map(tuple, recommended(frame).collect())) == want


def test_no_likes_give_no_recommendations(spark):
    assert recommended(spark.createDataFrame([], "user_id long, item_id long")).collect() == []

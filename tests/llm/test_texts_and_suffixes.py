"""Suffix arrays, word splitting and connected components against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventscope.llm.components import components
from eventscope.llm.suffixes import common_prefixes, found_in, suffix_array
from eventscope.llm.texts import flat_text, shingle_hashes, text_blocks, word_hashes, word_spans

TEXTS = st.one_of(st.binary(max_size=120), st.text("ab", max_size=200).map(str.encode), st.text("a\0", max_size=60).map(str.encode))


@settings(max_examples=150, deadline=None)
@given(text=TEXTS, other=TEXTS, length=st.integers(1, 40))
def test_suffix_arrays(text, other, length):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    want = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == want
    if text:

        def shared(i, j):
            k = 0
            while max(i, j) + k < len(text) and text[i + k] == text[j + k] and k < length:
                k += 1
            return k

        pairs = [0] + [shared(a, b) for a, b in zip(want, want[1:])]
        assert common_prefixes(data, order, length, lane=7).tolist() == pairs
    if len(text) >= length and len(other) >= length:
        starts = np.arange(len(other) - length + 1)
        found = found_in(np.frombuffer(other, np.uint8), starts, data, order[order <= len(text) - length], length)
        assert found.tolist() == [other[i : i + length] in text for i in starts]


def test_words_and_shingles_of_a_batch():
    texts = ["One two\tthree", None, "", "  ", "a b c d e F", "A B C D E f", "ein schönes Wort\x0bhier"]
    data, offsets = flat_text(pa.array(texts))
    starts, ends, ranges = word_spans(data, offsets)
    words = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
    assert [words[a:b] for a, b in zip(ranges, ranges[1:])] == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    hashes, cuts = shingle_hashes(word_hashes(data, starts, ends), ranges)
    assert np.diff(cuts).tolist() == [1, 0, 0, 0, 2, 2, 1]
    assert hashes[cuts[4] : cuts[5]].tolist() == hashes[cuts[5] : cuts[6]].tolist()


def test_blocks_hold_whole_texts():
    batch = pa.record_batch([pa.array(["x" * 10, None, "y" * 300, "z"])], ["text"])
    assert [b.column(0).to_pylist() for b in text_blocks(iter([batch]), "text", 50)] == [["x" * 10, None], ["y" * 300], ["z"]]


@pytest.mark.parametrize("links", [[], [(1, 2), (2, 1), (None, 3), (4, 4)], [(k + 1, k) for k in range(40)] + [(99, 100), (50, 0)]])
def test_components(spark, links):
    parent: dict[int, int] = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            parent[max(top(a), top(b))] = min(top(a), top(b))
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {x: top(x) for x in parent}

"""Search terms come out alike however they were typed or encoded."""

from __future__ import annotations

import pytest

from eventscope.plans.traffic import search_terms_from

SAME = ["/search?q=caf%C3%A9", "/search?q=CAF%c3%89", "/search?q=café&page=2", "/search?a=1&q=+Caf%65%CC%81%20#top", "/search?q=%09café%0A&q=tea"]


def _terms(spark, urls: list[str]) -> list[tuple[str, int, int]]:
    rows = [("f", k, f"10.0.0.{k % 2} - - 02/03/2026:10:00:00 +0800 GET {url}") for k, url in enumerate(urls)]
    lines = spark.createDataFrame(rows + rows[:1], "log_file string, line_no long, line string")
    return sorted((r.term, r.searches, r.clients) for r in search_terms_from(lines).collect())


def test_spellings_of_one_term(spark):
    assert _terms(spark, SAME) == [("café", len(SAME), 2)]


@pytest.mark.parametrize(
    "url,term",
    [
        ("/search?q=100%+Wool", "100%+wool"),
        ("/search?q=a+%C3", "a+%c3"),
        ("/search?q=%EF%BF%BD+x", "� x"),
        ("/search?q=%F0%EF%BF%BD", "%f0%ef%bf%bd"),
        ("/search?q=%ED%A0%80", "%ed%a0%80"),
        ("/search?q=a=b?c", "a=b?c"),
        ("/search?q=1%2B1", "1+1"),
        ("/search?q", None),
        ("/search?q&q=tea", None),
        ("/search?q=+%20", None),
        ("/search?Q=tea&qq=tea", None),
        ("/search#?q=tea", None),
        ("/search/?q=tea", None),
        ("/search?a=1#&q=tea", None),
        ("/shop?next=/search?q=tea", None),
    ],
)
def test_values_and_escapes(spark, url, term):
    assert _terms(spark, [url]) == ([] if term is None else [(term, 1, 1)])

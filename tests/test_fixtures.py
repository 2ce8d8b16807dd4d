"""Golden cases: small hand-made inputs with expected results worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventscope.operators import ingest
from eventscope.operators.report import ranking_report
from eventscope.operators.windows import sliding_counts, top_n_sliding
from eventscope.plans import behavior, logins, orders, traffic
from eventscope.sources.tables import ACCESS_LOG_LINES, BEHAVIOR_FEED, LOGIN_EVENTS, ORDER_EVENTS

UTC = dt.timezone.utc


def _feed(spark, lines):
    ts = dt.datetime(2017, 11, 26, tzinfo=UTC)
    return spark.createDataFrame([(0, i, ts, line) for i, line in enumerate(lines)], BEHAVIOR_FEED)


def _log(spark, lines):
    return spark.createDataFrame([("a.log", i + 1, line) for i, line in enumerate(lines)], ACCESS_LOG_LINES)


def _logins(spark, rows):
    """rows: (user_id, ip, type, epoch seconds); event_seq is the position."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], LOGIN_EVENTS)


def _orders(spark, rows):
    """rows: (order_id, type, epoch seconds); event_seq is the position."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ORDER_EVENTS)


BEHAVIOR_LINES = [
    "1,10,100,pv,1511658000",
    "2,10,100,pv,1511658060",
    "3,20,200,pv,1511658299",
    "4,20,200,buy,1511658299",
    "5,30,300,pv,1511658300",
    "6,40,400,pv,1511658300",
]


def test_hot_items_windows(spark):
    ranked = behavior.ranked_behavior(_feed(spark, BEHAVIOR_LINES))
    rows = ranked.orderBy("window_end", "rank").collect()
    assert len(rows) == 37
    ends = sorted({r.window_end for r in rows})
    assert len(ends) == 13
    by_end = {}
    for r in rows:
        by_end.setdefault(r.window_end, []).append((r.item_id, r.view_count))
    assert by_end[ends[0]] == [(10, 2), (20, 1)]
    for e in ends[1:12]:
        assert by_end[e] == [(10, 2), (20, 1), (30, 1)]
    assert by_end[ends[12]] == [(30, 1), (40, 1)]


def test_hot_items_report_layout(spark):
    ranked = behavior.ranked_behavior(_feed(spark, BEHAVIOR_LINES))
    first = ranking_report(ranked, "item_id", "view_count").orderBy("window_end").first()
    assert first.report == (
        "====================================\n"
        "时间：2017-11-26 01:05:00.0\n"
        "No1:  商品ID=10  浏览量=2\n"
        "No2:  商品ID=20  浏览量=1\n"
        "====================================\n\n"
    )


def test_malformed_behavior_lines_are_quarantined(spark):
    # Made-up malformed lines: missing field, non-numeric id, 32-bit overflow, empty,
    # padded id, decimal time, and a null line.
    bad = ["1,10,100,pv", "x,10,100,pv,1511658000", "1,10,3000000000,pv,1511658000", "",
           " 1,10,100,pv,1511658000", "1,10,100,pv,1511658000.5", None]
    good = ["1,10,100,,1511658000", "-1,10,100,PV ,1511658000,extra,fields", "007,1,2,pv,0"]
    feed = _feed(spark, bad + good)
    assert ingest.behavior_events(feed).count() == len(good)
    q = ingest.behavior_quarantine(feed).orderBy("kafka_offset").collect()
    assert [r.line for r in q] == bad
    events = {r.kafka_offset: r for r in ingest.behavior_events(feed).collect()}
    assert events[len(bad)].behavior == ""
    assert events[len(bad) + 1].behavior == "PV "
    assert events[len(bad) + 2].user_id == 7


ACCESS_LINES = [
    "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a",
    "10.0.0.1 - - 17/05/2015:10:05:04 +0000 GET /b",
    "10.0.0.2 - - 17/05/2015:10:05:04 +0000 POST /b",
    "10.0.0.3 - - 17/05/2015:12:05:03 +0000 GET /a",
    "10.0.0.3 - - 17/05/2015:13:05:03 +0800 GET /a",
]


@pytest.mark.parametrize("key", ["ip", "url"])
def test_top_traffic_windows(spark, key):
    ranked = traffic.ranked_requests(_log(spark, ACCESS_LINES), key)
    rows = ranked.collect()
    assert len(rows) == 48
    assert len({r.window_end for r in rows}) == 36
    first = sorted((r.window_end, r.rank, r[key], r.request_count) for r in rows)[:2]
    if key == "ip":
        assert [(k, c) for _, _, k, c in first] == [("10.0.0.1", 2), ("10.0.0.2", 1)]
    else:
        assert [(k, c) for _, _, k, c in first] == [("/b", 2), ("/a", 1)]


def test_noon_as_midnight_moves_hour_twelve(spark):
    quirk = ingest.noon_as_midnight(F.col("ts"), F.col("hour_field"))
    ranked = traffic.ranked_requests(_log(spark, ACCESS_LINES), "ip", event_time=quirk)
    hours = {r.window_end.hour for r in ranked.collect() if r.ip == "10.0.0.3"}
    assert hours == {0, 13}


def test_malformed_access_lines_are_quarantined(spark):
    # Made-up malformed lines: bracketed time, day 32, unpadded date, cut after the
    # zone, empty line, doubled space (shifts the fields).
    bad = [
        "10.0.0.1 - - [17/05/2015:10:05:03 +0000] GET /a",
        "10.0.0.1 - - 32/05/2015:10:05:03 +0000 GET /a",
        "10.0.0.1 - - 7/5/2015:10:05:03 +0000 GET /a",
        "10.0.0.1 - - 17/05/2015:10:05:03 +0000",
        "",
        "10.0.0.1 - -  17/05/2015:10:05:03 +0000 GET /a",
    ]
    good = ["10.0.0.1 - - 17/05/2015:10:05:03 +0000 get / HTTP/1.1"]
    lines = _log(spark, bad + good)
    assert [r.line for r in ingest.access_quarantine(lines).orderBy("line_no").collect()] == bad
    req = ingest.access_requests(lines).collect()
    assert len(req) == 1 and req[0].method == "get" and req[0].url == "/"


# Made-up attempts: the timer set by the attempt at 100 fires at 102 and empties all three.
LOGIN_TIMER_ROWS = [
    (5, "10.1.0.1", "success", 101),
    (5, "10.1.0.2", "fail", 100),
    (5, "10.1.0.3", "fail", 102),
    (6, "10.1.0.4", "fail", 101),
]


def test_repeated_logins_golden(spark):
    rows = logins.repeated_logins_from(_logins(spark, LOGIN_TIMER_ROWS)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.user_id, r.event_count, r.first_ip) == (5, 3, "10.1.0.1")
    assert r.drain_time == dt.datetime.fromtimestamp(102, UTC).replace(tzinfo=None)


@pytest.mark.parametrize(
    "events,expected",
    [
        ("S0 S1", 1),
        ("F0 F2", 1),
        ("F0 F3", 0),
        ("F0 F1 F3 F4", 1),
    ],
)
def test_repeated_logins_edges(spark, events, expected):
    rows = [(1, "ip", "fail" if e[0] == "F" else "success", 1000 + int(e[1:])) for e in events.split()]
    assert logins.repeated_logins_from(_logins(spark, rows)).count() == expected


# Made-up attempts: five failures in a row; the other account's failure is followed by a success.
LOGIN_PATTERN_ROWS = [(9, f"10.2.0.{k + 1}", "fail", 200 + k) for k in range(5)] + [
    (3, "10.2.0.8", "fail", 200),
    (3, "10.2.0.9", "success", 201),
]


@pytest.mark.parametrize(
    "times,pairs",
    [
        (4, [(".1", ".2")]),
        (3, [(".1", ".2"), (".2", ".3")]),
        (1, [(".1", ".2"), (".2", ".3"), (".3", ".4"), (".4", ".5")]),
    ],
)
def test_login_fail_pattern_golden(spark, times, pairs):
    df = logins.fail_pattern_from(_logins(spark, LOGIN_PATTERN_ROWS), times=times)
    got = sorted((r.begin_ip[-2:], r.next_ip[-2:]) for r in df.collect())
    assert got == pairs


@pytest.mark.parametrize(
    "events,expected",
    [
        ("F0 F1 S2 F3 F4 F5", 1),
        ("F0 S1 F2 F3 F4 F5", 0),
        ("F0 F1 F2 F3 F10", 0),
        ("F0 F1 F2 F3 F4 F5", 2),
    ],
)
def test_login_fail_pattern_edges(spark, events, expected):
    rows = [(1, "ip", "fail" if e[0] == "F" else "success", 1000 + int(e[1:])) for e in events.split()]
    assert logins.fail_pattern_from(_logins(spark, rows)).count() == expected


def test_order_outcomes_golden(spark):
    # Order 11 is paid one second after its deadline.
    rows = [(11, "create", 5000), (12, "create", 5100), (12, "pay", 5400), (11, "pay", 5901)]
    got = {r.order_id: r.status for r in orders.order_outcomes_from(_orders(spark, rows)).collect()}
    assert got == {11: "timeout", 12: "success"}


@pytest.mark.parametrize(
    "events,expected",
    [
        ("C0 P899", ["success"]),
        ("C0 P900", ["timeout"]),
        ("C0 P1 P2", ["success"]),
        ("C0 C1 P2", ["success", "success"]),
        ("C0 P0", ["success"]),
        ("P0 C0", ["timeout"]),
        ("P0", []),
    ],
)
def test_order_outcome_edges(spark, events, expected):
    rows = [(1, "create" if e[0] == "C" else "pay", 1000 + int(e[1:])) for e in events.split()]
    got = orders.order_outcomes_from(_orders(spark, rows)).orderBy("create_seq").collect()
    assert [r.status for r in got] == expected


def test_fail_mode_stops_on_a_malformed_line(spark):
    # Made-up feed with one malformed line.
    feed = _feed(spark, ["1,10,100,pv,1511658000", "1,10,100,pv"])
    assert ingest.behavior_events(feed).count() == 1
    with pytest.raises(Exception, match="malformed behaviour line: 1,10,100,pv"):
        ingest.behavior_events(feed, on_error="fail").collect()
    lines = _log(spark, ["10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a", "bad"])
    assert ingest.access_requests(lines).count() == 1
    with pytest.raises(Exception, match="malformed log line: bad"):
        ingest.access_requests(lines, on_error="fail").collect()


def test_five_minute_steps_are_exact_for_far_times(spark):
    # Made-up views with times in milliseconds: far ahead, but valid.
    times = [5_000_000_000_000 + 7 * k for k in range(200)]
    views = ingest.page_views(_feed(spark, [f"{k},1,1,pv,{t}" for k, t in enumerate(times)]), keep=[])
    got = sliding_counts(views, "ts", ["item_id"], "5 minutes", "5 minutes").select(F.unix_seconds("window_start"), "cnt")
    want = Counter(t // 300 * 300 for t in times)
    assert {r[0]: r[1] for r in got.collect()} == dict(want)


@pytest.mark.parametrize("seconds", [-9223372036000, 9223372036800])
def test_times_at_the_ends_of_the_range_do_not_stop_a_job(spark, seconds):
    views = ingest.page_views(_feed(spark, [f"1,1,1,pv,{seconds}", "1,2,1,pv,1000"]), keep=[])
    # Python has no such dates, so only the items come back.
    assert {r.item_id for r in top_n_sliding(views, "ts", "item_id", "1 hour", "5 minutes").select("item_id").collect()} >= {2}
    assert sliding_counts(views, "ts", ["item_id"], "1 hour", "5 minutes").where("item_id = 2").count() == 12

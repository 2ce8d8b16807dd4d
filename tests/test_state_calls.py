"""Streams call the state store per group of keys, not per key. All events are made up."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd

from eventscope.streaming import seen_lines, stateful


class Store:
    """A list state and timers in memory that count the calls."""

    def __init__(self):
        self.rows, self.timers, self.calls = [], set(), 0

    def getListState(self, name, schema):
        return self

    def registerTimer(self, at_ms):
        self.calls += 1
        self.timers.add(at_ms)

    def appendList(self, rows):
        self.calls += 1
        self.rows += rows

    def put(self, rows):
        self.calls += 1
        self.rows = list(rows)

    def clear(self):
        self.calls += 1
        self.rows = []

    def exists(self):
        return bool(self.rows)

    def get(self):
        self.calls += 1
        return iter(self.rows)


def _clock(second):
    return SimpleNamespace(getCurrentWatermarkInMs=lambda: second * 1000, getExpiryTimeInMs=lambda: second * 1000)


def _through(processor, rows, second):
    """Give ``rows`` to a processor, then let its timer fire at ``second``."""
    store = Store()
    processor.init(store)
    list(processor.handleInputRows((0,), iter([pd.DataFrame(rows, columns=processor.COLUMNS)]), _clock(0)))
    found = list(processor.handleExpiredTimer((0,), _clock(second), _clock(second)))
    return store, pd.concat(found) if found else None


def test_many_orders_take_few_state_calls():
    creates = [(k, k, "create", 1000 + k) for k in range(500)]
    pays = [(k, 500 + k, "pay", 1100 + k) for k in range(0, 500, 2)]
    store, found = _through(stateful.OrderTimeoutProcessor(900), creates + pays, 2100)
    status = dict(zip(found.order_id, found.status))
    assert status == {k: "timeout" if k % 2 else "success" for k in range(500) if k % 2 == 0 or k <= 200}
    assert {r[0] for r in store.rows} == {k for k in range(201, 500, 2)}
    assert min(t for t in store.timers if t > 2_100_000) == (1000 + 201 + 900) * 1000
    assert store.calls < 10


def test_many_users_take_few_state_calls():
    rows = [(user, 0, None if user == 7 and k == 0 else user * 10 + k, "10.0.0.1", "fail", 5 + k) for user in range(300) for k in range(5)]
    store, found = _through(stateful.FailRunProcessor(bucket_s=30), rows, 40)
    assert sorted(found.user_id) == list(range(300)) and not store.rows
    assert store.calls < 10


def test_many_attempts_take_one_row_of_state():
    attempts = [(user, 0, user, None, "fail", 5) for user in range(300)]
    store, found = _through(stateful.FailRunProcessor(bucket_s=30), attempts, 0)
    assert found is None and len(store.rows) == 1
    processor = stateful.FailRunProcessor()
    processor.init(store)
    assert processor.stored() == attempts


def test_new_orders_take_one_row_of_state():
    events = [(k, None if k == 3 else k, "create", 1000 + k) for k in range(500)]
    processor = stateful.OrderTimeoutProcessor(900)
    store, found = _through(processor, events, 1000)
    assert found is None and len(store.rows) == 1 and processor.stored() == events


class Value:
    """A value state in memory that counts the rows it is given."""

    def __init__(self):
        self.value, self.rows = None, 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value, self.rows = value, self.rows + 1


def test_lines_out_of_order_take_one_row_of_state():
    state, processor = Value(), seen_lines.SeenLinesProcessor()
    processor.init(state)
    passed = []
    for numbers in (range(0, 9000, 3), range(0, 9000, 2), range(9000)):
        lines = pd.DataFrame({"log_file": "a.log", "line_no": list(numbers), "block": 0})
        passed += [n for found in processor.handleInputRows(("a.log", 0), iter([lines]), None) for n in found.line_no]
    assert sorted(passed) == list(range(9000))
    assert state.rows == 3

"""Text log files, loaded at once and as they arrive, and lines delivered more than once."""

from __future__ import annotations

import os
import random

import numpy as np

from eventscope.operators import ingest as lines_of
from eventscope.sources.tables import ACCESS_LOG_LINES
from eventscope.streaming import ingest, seen_lines

NOW = {"availableNow": True}


def _line(k: int) -> str:
    if k % 7 == 3:
        return "" if k % 2 else f"broken {k}"
    return f"10.0.0.{k % 50} - - 02/03/2026:10:{k // 60 % 60:02d}:{k % 60:02d} +0000 GET /item/{k}"


def _files() -> dict[str, list[str]]:
    rng = random.Random(2)
    return {f"edge{n}.log": [_line(rng.randrange(10_000)) for _ in range(rng.choice([1, 40, 3000]))] for n in range(9)}


def _write(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f".{name}"), "w", newline="") as out:
        out.write(end.join(lines) + end)
    os.rename(os.path.join(folder, f".{name}"), os.path.join(folder, name))


def _expected(spark, files):
    rows = [(name, k + 1, line) for name, lines in files.items() for k, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, ACCESS_LOG_LINES)
    return _rows(lines_of.access_requests(frame)), _rows(lines_of.access_quarantine(frame))


def _rows(frame):
    return sorted(map(str, frame.collect()))


def _outputs(spark, out):
    tables = ((ingest.REQUESTS, lines_of.REQUEST_COLUMNS), (ingest.QUARANTINE, lines_of.LOG_COLUMNS))
    return tuple(_rows(spark.read.parquet(os.path.join(out, name)).select(*columns)) for name, columns in tables)


def test_ranges_of_numbers():
    rng = random.Random(3)
    ranges, seen = np.zeros((0, 2), np.int64), set()
    for _ in range(60):
        numbers = np.array(sorted({rng.randrange(200) for _ in range(rng.choice([1, 9]))}))
        assert seen_lines.is_seen(ranges, numbers).tolist() == [n in seen for n in numbers]
        fresh = numbers[~seen_lines.is_seen(ranges, numbers)]
        if len(fresh):
            ranges = seen_lines.with_numbers(ranges, fresh)
        seen |= set(numbers.tolist())
        assert seen == {n for a, b in ranges for n in range(a, b + 1)} and (ranges[1:, 0] > ranges[:-1, 1] + 1).all()

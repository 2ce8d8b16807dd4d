"""Lines of a stream that were not delivered before, told by the ranges of line numbers seen of each file.

Log lines mostly arrive in order, so what was seen of a file is a range or a few, however many lines it has. Ranges are
kept for blocks of line numbers: a long file is spread over tasks, and an update rewrites the ranges of one block only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from eventscope.functions.arith import floor_div

BLOCK_LINES = 65_536


def is_seen(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which numbers lie in one of the sorted, disjoint ``(first, last)`` rows of ``ranges``."""
    if not len(ranges):
        return np.zeros(len(numbers), bool)
    at = np.searchsorted(ranges[:, 0], numbers, side="right") - 1
    return (at >= 0) & (numbers <= ranges[at, 1])


def with_numbers(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``ranges`` after adding distinct numbers outside them; neighbouring ranges become one."""
    every = np.concatenate([ranges.reshape(-1, 2), np.column_stack([numbers, numbers])])
    every = every[np.argsort(every[:, 0])]
    opens = np.concatenate([[True], every[1:, 0] > every[:-1, 1] + 1])
    closes = np.concatenate([opens[1:], [True]])
    return np.column_stack([every[opens, 0], every[closes, 1]])


class SeenLinesProcessor(StatefulProcessor):
    """Pass on the rows of one block of a file whose line number is new.

    All ranges of a block are one value of the state: lines that arrive out of order leave thousands of ranges, and the
    state store takes far longer to pass on as many rows.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ranges = handle.getValueState("ranges", "ranges binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        stored = self.ranges.get()
        ranges, grown = np.frombuffer(stored[0] if stored else b"", "<i8").reshape(-1, 2), False
        for frame in rows:
            frame = frame.drop_duplicates("line_no")
            fresh = frame[~is_seen(ranges, frame["line_no"].to_numpy(np.int64))]
            if len(fresh):
                ranges, grown = with_numbers(ranges, fresh["line_no"].to_numpy(np.int64)), True
                yield fresh.drop(columns="block")
        if grown:
            self.ranges.update((ranges.astype("<i8").tobytes(),))

    def close(self) -> None:
        pass


def unseen_lines(lines: DataFrame) -> DataFrame:
    """The rows of a stream with ``log_file`` and ``line_no``, each such pair once, whatever its micro-batch.

    Rows without a file or number are ignored. The state grows with the ranges of numbers seen, not with the lines.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema)
    return (
        lines.where("log_file is not null and line_no is not null")
        .withColumn("block", floor_div(F.col("line_no"), BLOCK_LINES))
        .groupBy("log_file", "block")
        .transformWithStateInPandas(statefulProcessor=SeenLinesProcessor(), outputStructType=schema, outputMode="Append", timeMode="None")
    )

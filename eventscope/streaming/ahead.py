"""Keeping events timed far ahead away from the watermark, in a table of their own.

A watermark follows the largest event time seen, so one event stamped far in the future (a time written in
milliseconds read as seconds) would close every open window and turn all later events into late data. Jobs with
a watermark set such events aside: a second query over the same source stores them in ``set_aside``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventscope.streaming.ingest import _start
from eventscope.streaming.tables import write_batch

SET_ASIDE = "set_aside"


def is_ahead(ts: Column, arrived: str | None, max_ahead: str) -> Column:
    """Whether ``ts`` lies more than ``max_ahead`` past the column ``arrived``, or past the clock if there is none."""
    reference = F.current_timestamp() if arrived is None else F.col(arrived)
    return F.coalesce(ts > reference + F.expr(f"INTERVAL {max_ahead}"), F.lit(False))


@dataclass
class StreamJob:
    """The queries of one job, waited for and stopped together; the first is the job's main query."""

    queries: list[StreamingQuery]

    def awaitTermination(self, poll_s: int = 1) -> None:
        """Wait until all queries have ended; a failure of any is raised at once."""
        running = list(self.queries)
        while running:
            running = [query for query in running if not query.awaitTermination(poll_s)]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def with_set_aside(
    main: StreamingQuery, ahead: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None
) -> StreamJob:
    """``main`` together with a query that stores the rows of ``ahead`` in ``out_dir/set_aside``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out_dir, SET_ASIDE), batch_id)

    return StreamJob([main, _start(ahead, per_batch, os.path.join(checkpoint, SET_ASIDE), trigger, None)])

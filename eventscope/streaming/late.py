"""How many rows the watermark of a running job dropped, stored per micro-batch."""

from __future__ import annotations

import os
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from eventscope.streaming.tables import write_batch

LATE = "late"


class LateRowLog(StreamingQueryListener):
    """Write ``dropped``, the late rows of a micro-batch, to ``out_dir/late``; a micro-batch without any gives no row.

    Made before the query starts, so that its first micro-batches are not missed; :meth:`follow` then names the query.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.path = spark, os.path.join(out_dir, LATE)
        self.query_id, self.early, self.lock = None, [], threading.Lock()
        spark.streams.addListener(self)

    def follow(self, query: StreamingQuery) -> None:
        with self.lock:
            self.query_id = str(query.id)
            early, self.early = self.early, []
        for found in early:
            self._store(*found)

    def _store(self, query_id: str, batch_id: int, dropped: int) -> None:
        if dropped and query_id == self.query_id:
            write_batch(self.spark.createDataFrame([(dropped,)], "dropped long"), self.path, batch_id)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        found = (str(progress.id), progress.batchId, sum(o.numRowsDroppedByWatermark for o in progress.stateOperators))
        with self.lock:
            if self.query_id is None:
                self.early.append(found)
                return
        self._store(*found)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self.query_id:
            self.spark.streams.removeListener(self)

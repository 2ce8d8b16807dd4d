"""Continuous typed ingest of the behaviour topic and of arriving access-log files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventscope.operators import ingest
from eventscope.plans.load import parsed_and_numbered
from eventscope.sources.text import placed
from eventscope.streaming.seen_lines import unseen_lines
from eventscope.streaming.tables import write_batch

EVENTS = "events"
REQUESTS = "requests"
QUARANTINE = "quarantine"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE = "spark.sql.adaptive.enabled"
#: A cluster may still be starting when a query does, and the query keeps its number of state partitions.
LEAST_STATE_PARTITIONS = 8


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _start(stream: DataFrame, per_batch, checkpoint: str, trigger: dict | None, name: str | None, mode: str = "append"):
    """Start a query that hands its micro-batches to ``per_batch``.

    Every micro-batch opens and commits each state partition, however few rows it brings, so there is one per core. The
    work on a micro-batch's rows is dealt by their size instead: Spark turns that off for streams, for the sake of the
    state, which these steps do not touch.
    """
    spark = stream.sparkSession
    # RocksDB keeps state on disk, not in the executors' heap; list state and timers need it.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    partitions = spark.conf.get(PARTITIONS)
    state_partitions = min(int(partitions), max(spark.sparkContext.defaultParallelism, LEAST_STATE_PARTITIONS))

    def sized_by_rows(batch: DataFrame, batch_id: int) -> None:
        with _settings(batch.sparkSession, {PARTITIONS: partitions, ADAPTIVE: "true"}):
            per_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(sized_by_rows).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    with _settings(spark, {PARTITIONS: str(state_partitions)}):
        return writer.start()


def start_behavior_ingest(
    feed: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Load the behaviour stream into ``out_dir/events`` and ``out_dir/quarantine``.

    Every message lands in exactly one of the two tables, once: consumed offsets
    (or files) are tracked in ``checkpoint`` and each micro-batch replaces its own
    partition, so a restart neither loses nor repeats a message. Nothing is
    dropped by event time; the same line at two offsets stays twice.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_behavior(batch).persist()
        write_batch(
            parsed.where("valid").select(*ingest.BEHAVIOR_COLUMNS),
            os.path.join(out_dir, EVENTS),
            batch_id,
        )
        write_batch(
            parsed.where("not valid").select(*ingest.FEED_COLUMNS),
            os.path.join(out_dir, QUARANTINE),
            batch_id,
        )
        parsed.unpersist()

    return _start(feed, per_batch, checkpoint, trigger, name)


def start_access_log_ingest(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Load arriving log lines into ``out_dir/requests`` and ``out_dir/quarantine``.

    A line shipped again, in the same or a later micro-batch, is recognised by the
    ranges of line numbers seen of its file and loaded once. Nothing is dropped by
    event time.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_access_log(batch).persist()
        _write_requests(parsed, out_dir, batch_id)
        parsed.unpersist()

    return _start(unseen_lines(lines.select(*ingest.LOG_COLUMNS)), per_batch, checkpoint, trigger, name)


def _write_requests(parsed: DataFrame, out_dir: str, batch_id: int) -> None:
    write_batch(parsed.where("valid").select(*ingest.REQUEST_COLUMNS), os.path.join(out_dir, REQUESTS), batch_id)
    write_batch(parsed.where("not valid").select(*ingest.LOG_COLUMNS), os.path.join(out_dir, QUARANTINE), batch_id)


def start_log_file_ingest(
    lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Load text log files as they arrive (:func:`~eventscope.streaming.sources.log_files`), each line with its number.

    A file belongs to one micro-batch as a whole, so its lines are numbered there, however many tasks read it. The
    parsed lines are stored first, in one of two folders that take turns.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_requests(parsed_and_numbered(placed(batch), os.path.join(out_dir, f"_lines-{batch_id % 2}")), out_dir, batch_id)

    return _start(lines, per_batch, checkpoint, trigger, name)

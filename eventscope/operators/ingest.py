"""Turn raw feed lines into typed rows, splitting off the lines that cannot be parsed.

Validation is a set of column expressions evaluated once per row; the typed table
and the quarantine are two filters over the same parsed projection, so together
they hold every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.parsing import (
    ACCESS_LINE_SHAPE,
    BEHAVIOR_LINE_SHAPE,
    epoch_seconds_to_ts,
    field,
    fields,
    parse_log_time,
)

BEHAVIOR_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "user_id",
    "item_id",
    "category_id",
    "behavior",
    "ts",
]
REQUEST_COLUMNS = ["log_file", "line_no", "ip", "user_id", "ts", "method", "url"]


def fence(df: DataFrame, columns: list[str]) -> DataFrame:
    """Materialise ``columns`` once per row before any later filter runs on them.

    Filters are normally pushed below projections by substituting the projected
    expressions, which would re-run an expensive parse inside the filter for each
    reference. Passing the row through a one-element ``inline`` keeps the parsed
    values as plain columns, so the parse runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


# ---------------------------------------------------------------------------
# Behaviour topic: "user_id,item_id,category_id,behavior,epoch_seconds[,extra...]"
# ---------------------------------------------------------------------------

FEED_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "line"]
PARSED_BEHAVIOR = ["user_id", "item_id", "category_id", "behavior", "epoch_seconds", "ts", "valid"]


def parse_behavior(feed: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """Typed behaviour fields and a ``valid`` flag for every message.

    A line is valid when it is not null, has at least five comma-separated fields
    (extra ones are ignored), fields 0, 1 and 4 are plain 64-bit integers and
    field 2 a plain 32-bit integer ("plain": digits with an optional leading '-',
    nothing else). Field 3 is kept verbatim, even when empty. One regular
    expression checks the shape of the whole line; the casts then only reject
    numbers too large for their type. Returns ``keep`` (default: the feed's
    columns) followed by the parsed columns.
    """
    keep = list(FEED_COLUMNS if keep is None else keep)
    text = F.col(line)
    shape = F.coalesce(text.rlike(BEHAVIOR_LINE_SHAPE), F.lit(False))
    parts = fields(text, ",", 6)
    user_id = F.when(shape, field(parts, 0).try_cast("bigint"))
    item_id = F.when(shape, field(parts, 1).try_cast("bigint"))
    category_id = F.when(shape, field(parts, 2).try_cast("int"))
    seconds = F.when(shape, field(parts, 4).try_cast("bigint"))
    parsed = feed.select(
        *keep,
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        category_id.alias("category_id"),
        F.when(shape, field(parts, 3)).alias("behavior"),
        seconds.alias("epoch_seconds"),
    ).select(
        *keep,
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        "epoch_seconds",
        epoch_seconds_to_ts(F.col("epoch_seconds")).alias("ts"),
        (
            F.col("user_id").isNotNull()
            & F.col("item_id").isNotNull()
            & F.col("category_id").isNotNull()
            & F.col("epoch_seconds").isNotNull()
        ).alias("valid"),
    )
    return fence(parsed, keep + PARSED_BEHAVIOR)


def _checked(parsed: DataFrame, on_error: str, what: str) -> DataFrame:
    """Keep valid rows; with ``on_error="fail"`` the job stops at the first invalid one."""
    if on_error == "fail":
        message = F.concat(F.lit(f"malformed {what}: "), F.coalesce(F.col("line"), F.lit("<null>")))
        return parsed.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))
    if on_error != "skip":
        raise ValueError("on_error must be 'skip' or 'fail'")
    return parsed.where("valid")


def behavior_events(feed: DataFrame, on_error: str = "skip") -> DataFrame:
    """Typed events of every valid message, repeated lines at other offsets included.

    Invalid messages are skipped (they belong in :func:`behavior_quarantine`), or
    with ``on_error="fail"`` the job fails on the first one, naming it.
    """
    keep = ["kafka_partition", "kafka_offset", "line"] if on_error == "fail" else [
        "kafka_partition",
        "kafka_offset",
    ]
    return _checked(parse_behavior(feed, keep), on_error, "behaviour line").select(*BEHAVIOR_COLUMNS)


def behavior_quarantine(feed: DataFrame) -> DataFrame:
    """Messages that are not valid behaviour lines, with their position and verbatim text."""
    return parse_behavior(feed).where(~F.col("valid")).select(*FEED_COLUMNS)


def behavior_of(feed: DataFrame, code: str, keep: list[str] | None = None) -> DataFrame:
    """Valid events whose behaviour is exactly ``code`` (case and white space matter).

    A cheap substring test on the raw line (",code,") runs before the parse:
    every line whose field 3 equals ``code`` contains it, so nothing is lost and
    most other lines are dropped before parsing. ``keep`` lists feed columns to
    carry along (default: partition and offset).
    """
    keep = ["kafka_partition", "kafka_offset"] if keep is None else keep
    marker = f",{code},"
    return (
        parse_behavior(feed.where(F.col("line").contains(marker)), keep)
        .where(F.col("valid") & (F.col("behavior") == code))
        .select(*keep, *BEHAVIOR_COLUMNS[2:])
    )


def page_views(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid events whose behaviour is exactly ``pv``; ``keep`` as in :func:`behavior_of`."""
    return behavior_of(feed, "pv", keep)


# ---------------------------------------------------------------------------
# Access log: "ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url"
# ---------------------------------------------------------------------------

LOG_COLUMNS = ["log_file", "line_no", "line"]
PARSED_REQUEST = ["ip", "user_id", "ts", "hour_field", "method", "url", "valid"]


def parse_access_log(lines: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """Typed request fields and a ``valid`` flag for every log line.

    Lines are split on single spaces keeping empty fields. A line is valid when it
    has at least seven fields and field 3 is exactly ``dd/MM/yyyy:HH:mm:ss`` naming
    a real date and time. The zone in field 4 is not applied: ``ts`` is field 3 as
    UTC. ``hour_field`` keeps the written hour for clock-quirk variants.
    """
    keep = list(LOG_COLUMNS if keep is None else keep)
    text = F.col(line)
    shape = F.coalesce(text.rlike(ACCESS_LINE_SHAPE), F.lit(False))
    parts = fields(text, " ", 8)
    time_text = field(parts, 3)
    parsed = lines.select(
        *keep,
        F.when(shape, field(parts, 0)).alias("ip"),
        F.when(shape, field(parts, 1)).alias("user_id"),
        F.when(shape, parse_log_time(time_text)).alias("ts"),
        F.when(shape, F.substring(time_text, 12, 2)).alias("hour_field"),
        F.when(shape, field(parts, 5)).alias("method"),
        F.when(shape, field(parts, 6)).alias("url"),
    )
    parsed = parsed.withColumn("valid", F.col("ts").isNotNull())
    return fence(parsed, keep + PARSED_REQUEST)


def access_requests(
    lines: DataFrame, columns: list[str] | None = None, on_error: str = "skip"
) -> DataFrame:
    """Typed requests, one per distinct (log_file, line_no) with a valid line.

    Rows shipped twice are exact copies (same file, line number and text), so a
    ``distinct`` over the key and any typed columns keeps one row per key. It runs
    as a hash aggregate with map-side combining, so a heavily repeated line cannot
    overload one task. Only the key and ``columns`` (default: every request
    column) cross the shuffle; the raw line, whose query string can run to
    kilobytes, never does. ``on_error`` is as in :func:`behavior_events`.
    """
    wanted = [c for c in (columns or REQUEST_COLUMNS) if c not in ("log_file", "line_no")]
    keep = ["log_file", "line_no", "line"] if on_error == "fail" else ["log_file", "line_no"]
    return (
        _checked(parse_access_log(lines, keep), on_error, "log line")
        .select("log_file", "line_no", *wanted)
        .distinct()
    )


def access_quarantine(lines: DataFrame) -> DataFrame:
    """Distinct (log_file, line_no) whose line is not a valid request, with the verbatim line."""
    return (
        parse_access_log(lines)
        .where(~F.col("valid"))
        .select(*LOG_COLUMNS)
        .distinct()
    )


def noon_as_midnight(ts: Column, hour_field: Column) -> Column:
    """Read a written hour of 12 as hour 0 of the same day (a 12-hour-clock parser quirk)."""
    return F.when(hour_field == "12", ts - F.expr("INTERVAL 12 HOURS")).otherwise(ts)

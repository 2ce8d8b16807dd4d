"""Column-level parsing and time helpers, including the awkward inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventscope.functions.timefmt import java_timestamp_text, utc_date, utc_hour
from eventscope.operators import ingest
from eventscope.sources.tables import ACCESS_LOG_LINES, BEHAVIOR_FEED

TS = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _valid(spark, lines):
    feed = spark.createDataFrame([(0, i, TS, s) for i, s in enumerate(lines)], BEHAVIOR_FEED)
    rows = ingest.parse_behavior(feed).orderBy("kafka_offset").collect()
    return [r.valid for r in rows]


def test_behavior_validity_edges(spark):
    # Made-up lines around the validity rule.
    lines = [
        "1,2,3,pv,4",                       # minimal valid
        "1,2,3,pv,4\n",                     # trailing newline in field 4
        "1,2,2147483647,pv,4",              # largest 32-bit category
        "1,2,2147483648,pv,4",              # category overflows 32 bits
        "9223372036854775807,2,3,pv,4",     # largest 64-bit user
        "9223372036854775808,2,3,pv,4",     # user overflows 64 bits
        "-1,-2,-3,,-4",                     # negatives and an empty behaviour
        "1,2,3,p,v,4",                      # comma inside the behaviour shifts fields
        "1,2,3,pv,４",                      # full-width digit
        "+1,2,3,pv,4",                      # explicit plus sign
    ]
    assert _valid(spark, lines) == [True, False, True, False, True, False, True, False, False, False]


def test_access_time_must_exist(spark):
    # Made-up log lines: Feb 29 of a leap year, of a non-leap year, hour 24, second 60.
    times = ["29/02/2024:00:00:00", "29/02/2026:00:00:00", "02/03/2026:24:00:00", "02/03/2026:10:00:60"]
    lines = [f"10.0.0.1 - - {t} +0000 GET /" for t in times]
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], ACCESS_LOG_LINES)
    rows = ingest.parse_access_log(df).orderBy("line_no").collect()
    assert [r.valid for r in rows] == [True, False, False, False]


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([(1772445914,), (1772445900,)], "s long").select(
            F.timestamp_seconds("s").alias("ts")
        )
        shifted = df.select((F.col("ts") + F.expr("INTERVAL 9.999 SECONDS")).alias("ts"))
        got = df.union(shifted).select(
            java_timestamp_text(F.col("ts")).alias("text"),
            F.unix_seconds(utc_hour(F.col("ts"))).alias("hour"),
            F.unix_date(utc_date(F.col("ts"))).alias("day"),
        ).collect()
        assert sorted(r.text for r in got) == [
            "2026-03-02 10:05:00.0",
            "2026-03-02 10:05:09.999",
            "2026-03-02 10:05:14.0",
            "2026-03-02 10:05:23.999",
        ]
        assert {r.hour for r in got} == {1772445600}
        assert {r.day for r in got} == {1772445600 // 86400}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

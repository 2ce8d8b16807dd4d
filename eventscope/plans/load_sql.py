"""Reference SQL (DuckDB dialect) stating how a load of both raw feeds accounts for its input."""

from __future__ import annotations

from eventscope.plans.behavior_sql import BEHAVIOR_QUARANTINE_SQL, INGEST_BEHAVIOR_LINES_SQL
from eventscope.plans.traffic_sql import ACCESS_LOG_QUARANTINE_SQL, INGEST_ACCESS_LOG_SQL

LOAD_RAW_FEEDS_SQL = f"""
SELECT 'behavior_feed' AS source, CAST(kafka_partition AS VARCHAR) AS container, kafka_offset AS position,
       true AS accepted, ts AS event_time, CAST(NULL AS VARCHAR) AS line FROM ({INGEST_BEHAVIOR_LINES_SQL})
UNION ALL
SELECT 'behavior_feed', CAST(kafka_partition AS VARCHAR), kafka_offset, false, NULL, line FROM ({BEHAVIOR_QUARANTINE_SQL})
UNION ALL
SELECT 'access_log_lines', log_file, line_no, true, ts, NULL FROM ({INGEST_ACCESS_LOG_SQL})
UNION ALL
SELECT 'access_log_lines', log_file, line_no, false, NULL, line FROM ({ACCESS_LOG_QUARANTINE_SQL})
"""

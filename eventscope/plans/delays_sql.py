"""Reference SQL (DuckDB dialect) for the watermark delays, over the feeds with arrival times."""

from __future__ import annotations

from eventscope.plans.behavior_sql import INGEST_BEHAVIOR_LINES_SQL
from eventscope.plans.traffic_sql import INGEST_ACCESS_LOG_SQL

WATERMARK_DELAYS_SQL = f"""
WITH rows AS (
  SELECT 'behavior_feed' AS feed, epoch_us(b.kafka_ts) AS arrived, epoch_us(e.ts) // 1000000 AS t
  FROM ({INGEST_BEHAVIOR_LINES_SQL}) e JOIN behavior_feed b USING (kafka_partition, kafka_offset) WHERE e.ts IS NOT NULL
  UNION ALL
  SELECT 'access_log_feed', epoch_us(a.arrived_at), epoch_us(r.ts) // 1000000
  FROM ({INGEST_ACCESS_LOG_SQL.replace("access_log_lines", "access_log_feed")}) r
  JOIN (SELECT DISTINCT log_file, line_no, arrived_at FROM access_log_feed) a USING (log_file, line_no)
  UNION ALL
  SELECT 'login_feed', epoch_us(arrived_at), event_time FROM (SELECT DISTINCT event_seq, arrived_at, event_time FROM login_feed)
  WHERE event_time IS NOT NULL
  UNION ALL
  SELECT 'order_feed', epoch_us(arrived_at), event_time FROM (SELECT DISTINCT event_seq, arrived_at, event_time FROM order_feed)
  WHERE event_time IS NOT NULL
),
marked AS (SELECT *, t::HUGEINT * 1000000 > arrived + 86400000000 AS aside FROM rows),
lagged AS (SELECT feed, max(t) OVER (PARTITION BY feed ORDER BY arrived RANGE UNBOUNDED PRECEDING) - t AS lag FROM marked WHERE NOT aside),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY lag) AS place, count(*) OVER (PARTITION BY feed) AS n FROM lagged)
SELECT feed, max(n) AS counted, (SELECT count(*) FROM marked m WHERE m.feed = r.feed AND m.aside) AS set_aside,
       count(*) FILTER (lag > CASE feed WHEN 'access_log_feed' THEN 10 ELSE 0 END) AS late,
       min(lag) FILTER (place * 1000 >= n * 990) AS delay_99, min(lag) FILTER (place * 1000 >= n * 999) AS delay_999,
       max(lag) AS delay_max
FROM ranked r GROUP BY feed
"""

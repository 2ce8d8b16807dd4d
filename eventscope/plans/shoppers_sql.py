"""Reference SQL (DuckDB dialect) for the jobs on retention, rising items and suspect purchases."""

from __future__ import annotations

from eventscope.plans.behavior_sql import INGEST_BEHAVIOR_LINES_SQL
from eventscope.plans.logins_sql import LOGIN_BREACHES_SQL

USER_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, ts::DATE AS day FROM ({INGEST_BEHAVIOR_LINES_SQL}) WHERE ts IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_since, any_value(cohort_users) AS cohort_users, count(*) AS active_users,
       count(*) / any_value(cohort_users) AS share
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, days_since
"""

TRENDING_ITEMS_SQL = f"""
WITH counts AS (SELECT date_trunc('hour', ts) AS hour, item_id, count(*) AS views FROM ({INGEST_BEHAVIOR_LINES_SQL})
                WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY ALL),
totals AS (SELECT hour, sum(views) AS v FROM counts GROUP BY hour),
past AS (SELECT t.hour, t.v, sum(p.v) AS pv FROM totals t JOIN totals p ON p.hour < t.hour AND p.hour >= t.hour - INTERVAL 24 HOURS GROUP BY ALL),
own AS (SELECT c.hour, c.item_id, c.views, coalesce(sum(p.views), 0) AS before FROM counts c
        LEFT JOIN counts p ON p.item_id = c.item_id AND p.hour < c.hour AND p.hour >= c.hour - INTERVAL 24 HOURS GROUP BY ALL),
gains AS (SELECT *, views * pv - v * before AS beyond FROM own JOIN past USING (hour)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY beyond DESC, item_id) AS r FROM gains WHERE beyond > 0)
SELECT hour, r::INTEGER AS rank, item_id, views, v * before / pv AS usual_views, beyond / pv AS gain FROM ranked WHERE r <= 3
"""

SUSPECT_PURCHASES_SQL = f"""
SELECT b.kafka_partition, b.kafka_offset, b.user_id, b.item_id, b.ts AS buy_time, count(*) AS breaches,
       arg_max(l.success_seq, (l.success_time, l.success_seq)) AS success_seq, max(l.success_time) AS success_time,
       last(l.success_ip ORDER BY l.success_time, l.success_seq) AS success_ip
FROM ({INGEST_BEHAVIOR_LINES_SQL}) b JOIN ({LOGIN_BREACHES_SQL}) l
  ON b.user_id = l.user_id AND b.ts >= l.success_time AND b.ts < l.success_time + INTERVAL 24 HOURS
WHERE b.behavior = 'buy' GROUP BY b.kafka_partition, b.kafka_offset, b.user_id, b.item_id, b.ts
"""

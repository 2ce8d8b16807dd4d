"""Reference SQL (DuckDB dialect) stating what the order jobs return.

The first payment after a creation is a correlated ``min`` here, not the
bucketed running minimum of the Spark job.
"""

from __future__ import annotations

_OUTCOMES = """
o AS (SELECT DISTINCT event_seq, order_id, event_type, event_time FROM order_events
      WHERE event_time IS NOT NULL),
c AS (SELECT * FROM o WHERE event_type = 'create'),
p AS (SELECT * FROM o WHERE event_type = 'pay'),
m AS (SELECT c.order_id, c.event_seq AS create_seq, c.event_time AS ct,
             (SELECT min(p.event_time) FROM p
              WHERE p.order_id = c.order_id
                AND (p.event_time > c.event_time OR (p.event_time = c.event_time AND p.event_seq > c.event_seq)))
             AS pt
      FROM c),
outcomes AS (
  SELECT order_id, create_seq, make_timestamp(ct * 1000000) AS create_time,
         make_timestamp((ct + 900) * 1000000) AS deadline, make_timestamp(pt * 1000000) AS pay_time,
         CASE WHEN pt < ct + 900 THEN 'success' ELSE 'timeout' END AS status, ct, pt
  FROM m)"""

ORDER_OUTCOMES_SQL = f"""
WITH {_OUTCOMES}
SELECT order_id, create_seq, create_time, deadline, pay_time, status FROM outcomes
"""

ORDER_TIMEOUTS_SQL = f"""
WITH {_OUTCOMES}
SELECT order_id, create_seq, create_time, deadline, pay_time FROM outcomes WHERE status = 'timeout'
"""

ORDER_SUCCESSES_SQL = f"""
WITH {_OUTCOMES}
SELECT order_id, create_seq, create_time, deadline, pay_time FROM outcomes WHERE status = 'success'
"""

LATE_PAYMENTS_SQL = f"""
WITH {_OUTCOMES}
SELECT order_id, create_seq, create_time, pay_time, pt - ct AS delay_seconds
FROM outcomes WHERE status = 'timeout' AND pt IS NOT NULL
"""

ORDER_OUTCOMES_DAILY_SQL = f"""
WITH {_OUTCOMES}
SELECT CAST(create_time AS DATE) AS day, count(*) AS creates,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'timeout') AS timeouts,
       count(*) FILTER (WHERE status = 'success') / count(*) AS success_rate
FROM outcomes GROUP BY ALL
"""

SUCCESS_LATENCIES_SQL = f"""
WITH {_OUTCOMES}
SELECT CAST(create_time AS DATE) AS day, pt - ct AS latency FROM outcomes WHERE status = 'success'
"""

UNMATCHED_PAYMENTS_SQL = """
WITH o AS (SELECT DISTINCT event_seq, order_id, event_type, event_time FROM order_events
           WHERE event_time IS NOT NULL)
SELECT p.order_id, p.event_seq AS pay_seq, make_timestamp(p.event_time * 1000000) AS pay_time,
       EXISTS (SELECT 1 FROM o c WHERE c.order_id = p.order_id AND c.event_type = 'create') AS has_create
FROM o p
WHERE p.event_type = 'pay'
  AND NOT EXISTS (SELECT 1 FROM o c
                  WHERE c.order_id = p.order_id AND c.event_type = 'create'
                    AND (c.event_time < p.event_time OR (c.event_time = p.event_time AND c.event_seq < p.event_seq)))
"""

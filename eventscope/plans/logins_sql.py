"""Reference SQL (DuckDB dialect) stating what the login jobs return.

Formulated with correlated subqueries and position self-joins rather than the
range frames and leads of the Spark jobs, so the two can disagree.
"""

from __future__ import annotations


def _clean(key: str) -> str:
    return f"""
l AS (SELECT DISTINCT event_seq, user_id, ip, event_type, event_time FROM login_events
      WHERE {key} IS NOT NULL AND event_time IS NOT NULL)"""


def _repeated_sql(key: str, other: str, only_failures: bool = False, with_type: bool = True) -> str:
    where = "WHERE event_type = 'fail'" if only_failures else ""
    type_col = "f.event_type AS first_event_type, " if with_type else ""
    return f"""
WITH {_clean(key)},
r AS (SELECT * FROM l {where}),
d AS (SELECT a.*, 2 + (SELECT min(b.event_time) FROM r b
                       WHERE b.{key} = a.{key} AND b.event_time BETWEEN a.event_time - 2 AND a.event_time)
                   AS drain_s
      FROM r a),
g AS (SELECT {key}, drain_s, count(*) AS n, min(event_seq) AS first_seq FROM d GROUP BY ALL HAVING count(*) > 1)
SELECT g.{key}, make_timestamp(g.drain_s * 1000000) AS drain_time, g.n AS event_count, g.first_seq,
       f.{other} AS first_{other}, {type_col}make_timestamp(f.event_time * 1000000) AS first_time
FROM g JOIN r f ON f.event_seq = g.first_seq
"""


REPEATED_LOGINS_SQL = _repeated_sql("user_id", "ip")
REPEATED_FAILURES_SQL = _repeated_sql("user_id", "ip", only_failures=True, with_type=False)
REPEATED_LOGINS_BY_IP_SQL = _repeated_sql("ip", "user_id")


def _pattern_sql(key: str, other: str, times: int, with_type: bool = True) -> str:
    type_col = "b.event_type, " if with_type else ""
    return f"""
WITH {_clean(key)},
o AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY event_time, event_seq) AS pos FROM l),
f AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY event_time, event_seq) AS fpos
      FROM o WHERE event_type = 'fail')
SELECT a.{key}, a.event_seq AS begin_seq, make_timestamp(a.event_time * 1000000) AS begin_time,
       a.{other} AS begin_{other}, b.{other} AS next_{other}, {type_col}
       make_timestamp(c.event_time * 1000000) AS end_time
FROM f a
JOIN o b ON b.{key} = a.{key} AND b.pos = a.pos + 1 AND b.event_type = 'fail'
JOIN f c ON c.{key} = a.{key} AND c.fpos = a.fpos + {times}
WHERE c.event_time - a.event_time < 10
"""


LOGIN_FAIL_PATTERN_SQL = _pattern_sql("user_id", "ip", 4)
LOGIN_FAIL_PATTERN_BY_IP_SQL = _pattern_sql("ip", "user_id", 4, with_type=False)
CONSECUTIVE_FAILURES_SQL = _pattern_sql("user_id", "ip", 1)

LOGIN_BREACHES_SQL = f"""
WITH {_clean("user_id")},
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_seq) AS pos FROM l),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_seq) AS fpos
      FROM o WHERE event_type = 'fail'),
m AS (SELECT a.user_id, a.event_time AS begun, c.pos
      FROM f a
      JOIN o b ON b.user_id = a.user_id AND b.pos = a.pos + 1 AND b.event_type = 'fail'
      JOIN f c ON c.user_id = a.user_id AND c.fpos = a.fpos + 4
      WHERE c.event_time - a.event_time < 10),
n AS (SELECT m.user_id, m.begun, m.pos, min(s.pos) AS success_pos
      FROM m JOIN o s ON s.user_id = m.user_id AND s.pos > m.pos AND s.event_type = 'success' GROUP BY ALL)
SELECT s.user_id, s.event_seq AS success_seq, make_timestamp(s.event_time * 1000000) AS success_time,
       s.ip AS success_ip, count(*) AS matches, make_timestamp(min(n.begun) * 1000000) AS first_fail_time
FROM n JOIN o s ON s.user_id = n.user_id AND s.pos = n.success_pos
       JOIN o c ON c.user_id = n.user_id AND c.pos = n.pos
WHERE s.event_time - c.event_time < 10
GROUP BY s.user_id, s.event_seq, s.event_time, s.ip
"""

LOGIN_FAIL_RATE_HOURLY_SQL = """
WITH l AS (SELECT DISTINCT event_seq, user_id, ip, event_type, event_time FROM login_events
           WHERE event_time IS NOT NULL)
SELECT date_trunc('hour', make_timestamp(event_time * 1000000)) AS hour,
       count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'fail') AS fails,
       count(*) FILTER (WHERE event_type = 'success') AS successes,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('fail', 'success')) AS other,
       count(*) FILTER (WHERE event_type = 'fail') / count(*) AS fail_rate
FROM l GROUP BY ALL
"""

LOGIN_ALERTS_DAILY_SQL = f"""
WITH t AS ({REPEATED_LOGINS_SQL}), p AS ({LOGIN_FAIL_PATTERN_SQL}),
tc AS (SELECT user_id, CAST(drain_time AS DATE) AS day, count(*) AS n FROM t GROUP BY ALL),
pc AS (SELECT user_id, CAST(begin_time AS DATE) AS day, count(*) AS n FROM p GROUP BY ALL)
SELECT coalesce(tc.user_id, pc.user_id) AS user_id, coalesce(tc.day, pc.day) AS day,
       coalesce(tc.n, 0) AS timer_alerts, coalesce(pc.n, 0) AS pattern_matches
FROM tc FULL OUTER JOIN pc ON tc.user_id = pc.user_id AND tc.day = pc.day
"""

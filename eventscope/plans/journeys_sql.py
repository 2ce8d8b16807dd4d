"""Reference SQL (DuckDB dialect) stating what the jobs over users' paths return.

Written over the raw events with plain window functions and correlated joins, without the time cells of the jobs.
"""

from __future__ import annotations

from eventscope.plans.behavior_sql import _PARSED

VISITOR_SESSIONS_SQL = f"""
WITH {_PARSED},
e AS (SELECT *, secs - lag(secs) OVER (PARTITION BY user_id ORDER BY secs) AS idle FROM events WHERE ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN idle IS NULL OR idle >= 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY secs RANGE UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(DISTINCT item_id) AS items,
       count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'cart') AS cart,
       count(*) FILTER (behavior = 'fav') AS fav, count(*) FILTER (behavior = 'buy') AS buy
FROM s GROUP BY user_id, visit
"""

PURCHASE_JOURNEYS_SQL = f"""
WITH {_PARSED},
e AS (SELECT * FROM events WHERE ts IS NOT NULL),
b AS (SELECT x.*, (SELECT max(y.secs) FROM e y WHERE y.behavior = 'buy' AND y.user_id = x.user_id
                   AND y.item_id = x.item_id AND y.secs < x.secs) AS bought_before
      FROM e x WHERE x.behavior = 'buy')
SELECT b.kafka_partition, b.kafka_offset, b.user_id, b.item_id, b.ts AS buy_time,
       count(*) FILTER (e.behavior = 'pv') AS views, count(*) FILTER (e.behavior = 'cart') AS carts,
       min(e.ts) FILTER (e.behavior = 'pv') AS first_view_time, max(e.ts) FILTER (e.behavior = 'pv') AS last_view_time
FROM b JOIN e ON e.user_id = b.user_id AND e.item_id = b.item_id AND e.secs <= b.secs
             AND (b.bought_before IS NULL OR e.secs > b.bought_before)
GROUP BY b.kafka_partition, b.kafka_offset, b.user_id, b.item_id, b.ts
"""

NEXT_ITEM_VIEWS_SQL = f"""
WITH {_PARSED},
v AS (SELECT item_id AS next_item_id, secs, lag(item_id) OVER w AS item_id, lag(secs) OVER w AS before
      FROM events WHERE behavior = 'pv' AND ts IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY secs, kafka_partition, kafka_offset)),
m AS (SELECT item_id, next_item_id, count(*) AS moves FROM v
      WHERE item_id <> next_item_id AND secs - before < 1800 GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id) AS INTEGER) AS rank,
       next_item_id, moves, moves / sum(moves) OVER (PARTITION BY item_id) AS share
FROM m QUALIFY rank <= 3
"""

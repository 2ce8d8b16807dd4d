"""Reference SQL (DuckDB dialect) for recommendations, which compares every pair of items that share a user."""

from __future__ import annotations

from eventscope.plans.behavior_sql import INGEST_BEHAVIOR_LINES_SQL

PERSONAL_RECOMMENDATIONS_SQL = f"""
WITH likes AS (SELECT DISTINCT user_id, item_id FROM ({INGEST_BEHAVIOR_LINES_SQL}) WHERE behavior IN ('cart', 'fav', 'buy')),
fans AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id),
alike AS (SELECT a.item_id AS i, b.item_id AS j, count(*) AS c FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id
          GROUP BY ALL HAVING count(*) >= 2),
scores AS (SELECT i, j, c / (f.n + g.n - c) AS s FROM alike JOIN fans f ON f.item_id = i JOIN fans g ON g.item_id = j),
best AS (SELECT l.user_id, j AS item_id, max(s) AS score FROM likes l JOIN scores ON l.item_id = i
         WHERE NOT EXISTS (SELECT 1 FROM likes o WHERE o.user_id = l.user_id AND o.item_id = j) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS r FROM best)
SELECT r.user_id, r.r::INTEGER AS rank, r.item_id, r.score, min(i) AS because_item_id
FROM ranked r JOIN likes l ON l.user_id = r.user_id JOIN scores ON i = l.item_id AND j = r.item_id AND s = r.score
WHERE r.r <= 3 GROUP BY ALL
"""

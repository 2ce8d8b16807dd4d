"""Reference SQL (DuckDB dialect) stating what the behaviour-topic jobs return.

Each constant is a complete query over the raw table ``behavior_feed``; tests run
it in DuckDB and compare with the Spark job. Timestamps are naive UTC.
"""

from __future__ import annotations

# Valid behaviour lines with typed fields. Fields are 1-based in DuckDB lists.
_PARSED = r"""
parsed AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, line, f,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS category_id,
         f[4] AS behavior,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS secs
  FROM (SELECT *, string_split(line, ',') AS f FROM behavior_feed)
),
events AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, user_id, item_id, category_id, behavior, secs,
         CASE WHEN abs(secs) <= 9223372036854 THEN make_timestamp(secs * 1000000) END AS ts
  FROM parsed
  WHERE line IS NOT NULL AND len(f) >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
    AND category_id IS NOT NULL AND secs IS NOT NULL
)"""

INGEST_BEHAVIOR_LINES_SQL = f"""
WITH {_PARSED}
SELECT kafka_partition, kafka_offset, user_id, item_id, category_id, behavior, ts FROM events
"""

BEHAVIOR_QUARANTINE_SQL = f"""
WITH {_PARSED}
SELECT b.kafka_partition, b.kafka_offset, timezone('UTC', b.kafka_ts) AS kafka_ts, b.line
FROM behavior_feed b
WHERE NOT EXISTS (SELECT 1 FROM events e
                  WHERE e.kafka_partition = b.kafka_partition AND e.kafka_offset = b.kafka_offset)
"""

PAGE_VIEW_EVENTS_SQL = f"""
WITH {_PARSED}
SELECT kafka_partition, kafka_offset, user_id, item_id, category_id, ts
FROM events WHERE behavior = 'pv'
"""


def _ranked_sql(code: str, key: str, count_col: str, size_us: int, slide_us: int,
                partition: str = "") -> str:
    """Top 3 keys per sliding window, windows enumerated by joining window offsets."""
    span = size_us // slide_us
    part_sel = f"{partition}, " if partition else ""
    part_by = f", {partition}" if partition else ""
    return f"""
WITH {_PARSED},
hits AS (SELECT {part_sel}{key}, epoch_us(ts) AS us FROM events
         WHERE behavior = '{code}' AND ts IS NOT NULL),
win AS (SELECT {part_sel}{key},
               ((us - ((us % {slide_us}) + {slide_us}) % {slide_us}) // {slide_us} + k) * {slide_us} AS end_us
        FROM hits, range(1, {span + 1}) AS r(k)),
counts AS (SELECT end_us{part_by}, {key}, count(*) AS c FROM win GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY end_us{part_by} ORDER BY c DESC, {key}) AS rk
           FROM counts)
SELECT make_timestamp(end_us - {size_us}) AS window_start, make_timestamp(end_us) AS window_end,
       {part_sel}CAST(rk AS INTEGER) AS rank, {key}, c AS {count_col}
FROM ranked WHERE rk <= 3
"""


_HOUR = 3_600_000_000
_FIVE_MIN = 300_000_000

HOT_ITEMS_SQL = _ranked_sql("pv", "item_id", "view_count", _HOUR, _FIVE_MIN)
HOT_ITEMS_DAILY_SQL = _ranked_sql("pv", "item_id", "view_count", 24 * _HOUR, 6 * _HOUR)
HOT_ITEMS_BY_BUYS_SQL = _ranked_sql("buy", "item_id", "buy_count", _HOUR, _FIVE_MIN)
HOT_CATEGORIES_SQL = _ranked_sql("pv", "category_id", "view_count", _HOUR, _FIVE_MIN)
TOP_USERS_BY_VIEWS_SQL = _ranked_sql("pv", "user_id", "view_count", _HOUR, _FIVE_MIN)
HOT_ITEMS_PER_CATEGORY_SQL = _ranked_sql(
    "pv", "item_id", "view_count", _HOUR, _FIVE_MIN, partition="category_id"
)

HOT_ITEMS_REPORT_SQL = f"""
WITH ranked AS ({HOT_ITEMS_SQL})
SELECT window_end,
       '====================================' || chr(10) || '时间：'
       || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ':  商品ID=' || item_id || '  浏览量=' || view_count || chr(10), ''
                     ORDER BY rank)
       || '====================================' || chr(10) || chr(10) AS report
FROM ranked GROUP BY window_end
"""

ITEM_VIEW_COUNTS_SQL = f"""
WITH {_PARSED},
views AS (SELECT item_id, epoch_us(ts) AS us FROM events WHERE behavior = 'pv' AND ts IS NOT NULL),
ends AS (SELECT DISTINCT item_id,
                ((us - ((us % {_FIVE_MIN}) + {_FIVE_MIN}) % {_FIVE_MIN}) // {_FIVE_MIN} + k) * {_FIVE_MIN} AS end_us
         FROM views, range(1, 13) AS r(k))
SELECT e.item_id, make_timestamp(e.end_us - {_HOUR}) AS window_start, make_timestamp(e.end_us) AS window_end,
       (SELECT count(*) FROM views v
        WHERE v.item_id = e.item_id AND v.us >= e.end_us - {_HOUR} AND v.us < e.end_us) AS view_count
FROM ends e
"""

ITEM_VIEWS_HOURLY_SQL = f"""
WITH {_PARSED}
SELECT item_id, date_trunc('hour', ts) AS hour, count(*) AS view_count
FROM events WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY ALL
"""

ITEM_BEHAVIOR_COUNTS_SQL = f"""
WITH {_PARSED}
SELECT item_id, date_trunc('hour', ts) AS hour,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM events WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND ts IS NOT NULL GROUP BY ALL
"""

DAILY_VIEWERS_SQL = f"""
WITH {_PARSED}
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS viewers, count(*) AS views,
       count(DISTINCT item_id) AS items
FROM events WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY ALL
"""

FEED_LATENESS_HOURLY_SQL = f"""
WITH {_PARSED},
lag AS (SELECT kafka_partition, kafka_offset,
               (epoch_us(kafka_ts) - secs * 1000000) / 1000000.0 AS lag_s
        FROM events)
SELECT date_trunc('hour', timezone('UTC', b.kafka_ts)) AS arrival_hour,
       count(*) AS messages,
       count(l.kafka_offset) AS valid,
       count(*) FILTER (WHERE l.lag_s > 60) AS late_1m,
       max(l.lag_s) AS max_lag_seconds
FROM behavior_feed b
LEFT JOIN lag l ON l.kafka_partition = b.kafka_partition AND l.kafka_offset = b.kafka_offset
GROUP BY ALL
"""

DISTINCT_VIEWERS_EXACT_SQL = f"""
WITH {_PARSED}
SELECT item_id, CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS viewers
FROM events WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY ALL
"""

INGEST_LINE_QUALITY_SQL = f"""
WITH {_PARSED},
b AS (SELECT 'behavior_feed' AS source, (SELECT count(*) FROM behavior_feed) AS rows,
             (SELECT count(*) FROM events) AS valid,
             (SELECT count(*) FROM events WHERE behavior = 'pv') AS page_views),
a AS (SELECT DISTINCT log_file, line_no, line FROM access_log_lines),
av AS (SELECT count(*) AS rows,
              count(*) FILTER (WHERE len(string_split(line, ' ')) >= 7
                AND regexp_full_match(string_split(line, ' ')[4],
                                      '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                AND try_strptime(string_split(line, ' ')[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL) AS valid
       FROM a)
SELECT source, rows, valid, rows - valid AS invalid, page_views FROM b
UNION ALL
SELECT 'access_log_lines', rows, valid, rows - valid, CAST(NULL AS BIGINT) FROM av
"""

PUBLISH_BEHAVIOR_FEED_SQL = """
SELECT 'test' AS topic, CAST(NULL AS BLOB) AS key, encode(line) AS value
FROM behavior_feed WHERE line IS NOT NULL
"""

CATEGORY_FUNNEL_DAILY_SQL = f"""
WITH {_PARSED},
c AS (SELECT category_id, CAST(ts AS DATE) AS day,
             count(*) FILTER (WHERE behavior = 'pv') AS pv,
             count(*) FILTER (WHERE behavior = 'cart') AS cart,
             count(*) FILTER (WHERE behavior = 'fav') AS fav,
             count(*) FILTER (WHERE behavior = 'buy') AS buy
      FROM events WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND ts IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN pv > 0 THEN buy / pv END AS buy_per_view FROM c
"""

"""Reference SQL (DuckDB dialect) stating what the access-log jobs return.

Each constant is a complete query over the raw table ``access_log_lines``.
Timestamps are naive UTC.
"""

from __future__ import annotations

# Valid, de-duplicated requests. Fields are 1-based in DuckDB lists.
_REQUESTS = r"""
parsed AS (
  SELECT log_file, line_no, line, f, f[4] AS time_text,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM (SELECT *, string_split(line, ' ') AS f FROM access_log_lines)
),
requests AS (
  SELECT DISTINCT log_file, line_no, f[1] AS ip, f[2] AS user_id, ts,
         substr(time_text, 12, 2) AS hour_field, f[6] AS method, f[7] AS url
  FROM parsed WHERE len(f) >= 7 AND ts IS NOT NULL
)"""

INGEST_ACCESS_LOG_SQL = f"""
WITH {_REQUESTS}
SELECT log_file, line_no, ip, user_id, ts, method, url FROM requests
"""

ACCESS_LOG_QUARANTINE_SQL = f"""
WITH {_REQUESTS}
SELECT DISTINCT a.log_file, a.line_no, a.line
FROM access_log_lines a
WHERE NOT EXISTS (SELECT 1 FROM requests r WHERE r.log_file = a.log_file AND r.line_no = a.line_no)
"""

_MINUTE = 60_000_000
_FIVE_S = 5_000_000


def _ranked_sql(key: str, time_expr: str = "ts") -> str:
    """Top 3 keys per 1-minute window sliding by 5 seconds."""
    return f"""
WITH {_REQUESTS},
hits AS (SELECT {key} AS k, epoch_us({time_expr}) AS us FROM requests),
win AS (SELECT k, ((us - ((us % {_FIVE_S}) + {_FIVE_S}) % {_FIVE_S}) // {_FIVE_S} + j) * {_FIVE_S} AS end_us
        FROM hits, range(1, 13) AS r(j)),
counts AS (SELECT end_us, k, count(*) AS c FROM win GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY c DESC, k) AS rk FROM counts)
SELECT make_timestamp(end_us - {_MINUTE}) AS window_start, make_timestamp(end_us) AS window_end,
       CAST(rk AS INTEGER) AS rank, k AS {key}, c AS request_count
FROM ranked WHERE rk <= 3
"""


TOP_TRAFFIC_IP_SQL = _ranked_sql("ip")
TOP_TRAFFIC_URL_SQL = _ranked_sql("url")
TOP_TRAFFIC_NOON_AS_MIDNIGHT_SQL = _ranked_sql(
    "ip", "CASE WHEN hour_field = '12' THEN ts - INTERVAL 12 HOUR ELSE ts END"
)

TOP_TRAFFIC_REPORT_SQL = f"""
WITH ranked AS ({TOP_TRAFFIC_IP_SQL})
SELECT window_end,
       '====================================' || chr(10) || '时间：'
       || strftime(window_end + INTERVAL 9 SECOND, '%Y-%m-%d %H:%M:%S') || '.999' || chr(10)
       || string_agg('No' || rank || ':  商品ID=' || ip || '  浏览量=' || request_count || chr(10), ''
                     ORDER BY rank)
       || '====================================' || chr(10) || chr(10) AS report
FROM ranked GROUP BY window_end
"""

IP_REQUEST_COUNTS_SQL = f"""
WITH {_REQUESTS},
hits AS (SELECT ip, epoch_us(ts) AS us FROM requests),
ends AS (SELECT DISTINCT ip, ((us - ((us % {_FIVE_S}) + {_FIVE_S}) % {_FIVE_S}) // {_FIVE_S} + j) * {_FIVE_S} AS end_us
         FROM hits, range(1, 13) AS r(j))
SELECT e.ip, make_timestamp(e.end_us - {_MINUTE}) AS window_start, make_timestamp(e.end_us) AS window_end,
       (SELECT count(*) FROM hits h WHERE h.ip = e.ip AND h.us >= e.end_us - {_MINUTE} AND h.us < e.end_us)
         AS request_count
FROM ends e
"""

URL_HITS_HOURLY_SQL = f"""
WITH {_REQUESTS}
SELECT date_trunc('hour', ts) AS hour, url, method, count(*) AS request_count
FROM requests GROUP BY ALL
"""

DISTINCT_CLIENTS_HOURLY_EXACT_SQL = f"""
WITH {_REQUESTS}
SELECT date_trunc('hour', ts) AS hour, url, count(*) AS requests, count(DISTINCT ip) AS clients
FROM requests GROUP BY ALL
"""

SEARCH_TERMS_DAILY_SQL = f"""
WITH {_REQUESTS},
searches AS (SELECT ts::DATE AS day, ip, string_split(string_split(substr(url, 9), '#')[1], '&') AS params FROM requests WHERE url LIKE '/search?%'),
written AS (SELECT day, ip, substr(list_filter(params, lambda p: p = 'q' OR starts_with(p, 'q='))[1], 3) AS v FROM searches),
decoded AS (SELECT day, ip, CASE WHEN regexp_matches(v, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)') THEN v
                                 ELSE coalesce(TRY(url_decode(replace(v, '+', ' '))), v) END AS v FROM written),
terms AS (SELECT day, ip, nfc_normalize(trim(regexp_replace(lower(v), '[ \\t\\r\\n]+', ' ', 'g'))) AS term FROM decoded)
SELECT day, term, count(*) AS searches, count(DISTINCT ip) AS clients FROM terms WHERE term <> '' GROUP BY day, term
"""

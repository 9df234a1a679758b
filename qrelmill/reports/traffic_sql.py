"""DuckDB SQL reference implementations of the traffic reports, used by the tests."""

from qrelmill.operators.definitions_sql import REQUESTS_CTES

SEARCH_REQUESTS_EXTRACT_SQL = (
    f"WITH {REQUESTS_CTES} SELECT term, ip, lang FROM form_requests"
)

REQUEST_FILTER_FUNNEL_SQL = f"""
WITH {REQUESTS_CTES}
SELECT dt::DATE AS day,
       CASE WHEN "database" IS DISTINCT FROM 'commonswiki' THEN 'database'
            WHEN source IS DISTINCT FROM 'web' THEN 'source'
            WHEN NOT has_params THEN 'params'
            WHEN hits IS NULL THEN 'hits'
            WHEN uselang IS NULL THEN 'uselang'
            WHEN (contains(title, 'Special:Search') OR contains(title, 'Special:MediaSearch')) IS NOT TRUE THEN 'title'
            WHEN contains(referer, 'index.php') IS NOT TRUE THEN 'referer'
            WHEN "search" IS NULL THEN 'search'
            ELSE 'kept' END AS stage,
       count(*) AS deliveries, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (late) AS late_requests
FROM flat_log GROUP BY 1, 2
"""

TERM_CLIENT_REACH_SQL = f"""
WITH {REQUESTS_CTES}
SELECT term, count(ip) AS freq, count(DISTINCT ip) AS clients,
       max(from_client) / nullif(count(ip), 0) AS top_client_share
FROM (SELECT term, ip, count(ip) OVER (PARTITION BY term, ip) AS from_client FROM searches)
GROUP BY term
"""

QUERY_REFORMULATIONS_SQL = f"""
WITH {REQUESTS_CTES},
steps AS (
    SELECT ip, lag(term) OVER in_order AS from_term, term AS to_term, dt - lag(dt) OVER in_order AS pause,
           lag(hit_count) OVER in_order = 0 AND hit_count > 0 AS was_rescued
    FROM requests WHERE term <> '' AND ip IS NOT NULL
    WINDOW in_order AS (PARTITION BY ip ORDER BY dt, request_id)
)
SELECT from_term, to_term, count(*) AS times, count(DISTINCT ip) AS clients,
       count(*) FILTER (was_rescued) AS rescued
FROM steps WHERE from_term <> to_term AND pause <= INTERVAL 300 SECONDS GROUP BY 1, 2
"""

AUTOMATED_CLIENTS_SQL = f"""
WITH {REQUESTS_CTES},
spans AS (
    SELECT one.ip, one.request_id, one.term, count(*) AS in_span
    FROM requests one JOIN requests other
      ON other.ip = one.ip AND other.dt >= one.dt AND other.dt < one.dt + INTERVAL 60 SECONDS
    GROUP BY ALL
)
SELECT ip, count(*) AS searches, count(DISTINCT term) AS terms, max(in_span) AS peak_minute,
       max(in_span) >= 20 AS automated
FROM spans GROUP BY ip
"""

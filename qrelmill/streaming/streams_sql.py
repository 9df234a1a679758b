"""DuckDB reference queries for tests, giving each streaming job's expected output after a full replay."""

from qrelmill.operators.definitions_sql import (
    ENTITIES_CTES,
    REQUESTS_CTES,
    RESPONSES_CTES,
    VOTES_CTES,
    normalize_sql,
)

STREAM_SEARCH_INGEST_SQL = f"""
WITH {REQUESTS_CTES} SELECT request_id, dt::DATE AS day, dt, term, ip, lang, hit_count FROM requests
"""

STREAM_TERM_STATS_SQL = f"WITH {REQUESTS_CTES} SELECT term, freq, languages FROM terms"

STREAM_HOURLY_TRAFFIC_SQL = f"""
WITH {REQUESTS_CTES}
SELECT date_trunc('hour', dt) AS hour, lang, count(*) AS searches, count(*) FILTER (hit_count = 0) AS zero_hits
FROM requests WHERE NOT late GROUP BY 1, 2
"""

STREAM_SEARCH_SESSIONS_SQL = f"""
WITH {REQUESTS_CTES},
marked AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY ip ORDER BY dt, request_id) > INTERVAL 30 MINUTES AS after_pause
    FROM requests WHERE ip IS NOT NULL AND NOT late
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ip ORDER BY dt, request_id) AS pauses FROM marked
)
SELECT ip, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS searches, count(DISTINCT term) AS terms,
       last(hit_count ORDER BY dt, request_id) = 0 AS ended_empty
FROM numbered GROUP BY ip, pauses
"""

STREAM_BAD_RESULTS_SHOWN_SQL = f"""
WITH {REQUESTS_CTES},
ratings AS (SELECT {normalize_sql("searchTerm")} AS term, language AS lang, result, rating FROM rated_results),
bad AS (
    SELECT term, lang, result FROM ratings WHERE rating = -1
    EXCEPT SELECT term, lang, result FROM ratings WHERE rating = 1
),
shown AS (
    SELECT request_id, term, lang, unnest([hit.title FOR hit IN hits]) AS result, unnest(range(hit_count)) AS place
    FROM requests
)
SELECT request_id, term, lang, result, min(place)::INT AS pos
FROM shown JOIN bad USING (term, lang, result) WHERE place < 12 GROUP BY ALL
"""

STREAM_RESPONSE_TRIAGE_SQL = f"""
WITH {RESPONSES_CTES}
SELECT date_trunc('hour', fetched_at) AS hour, outcome, count(DISTINCT response_id) AS responses, count(pos) AS hits
FROM outcomes LEFT JOIN top_hits USING (response_id) GROUP BY 1, 2
"""

STREAM_VOTE_CONSENSUS_SQL = (
    f"WITH {VOTES_CTES} SELECT * RENAME (majority AS rating) FROM tallies"
)

STREAM_JUDGMENT_UPDATES_SQL = f"""
WITH {ENTITIES_CTES}
SELECT searchTermExactMatchWikidataId AS entity_id, snapshot, searchTerm, language, result, rating
FROM all_judgments WHERE is_newest
"""

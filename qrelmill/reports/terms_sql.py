"""DuckDB SQL reference implementations of the term reports, used by the tests."""

from qrelmill.operators.definitions_sql import REQUESTS_CTES

TERM_FREQUENCY_RANKING_SQL = f"""
WITH {REQUESTS_CTES}
SELECT row_number() OVER (ORDER BY freq DESC, term) AS position, term, freq, languages FROM terms
"""

TERM_FREQUENCY_DISTRIBUTION_SQL = f"""
WITH {REQUESTS_CTES}
SELECT freq, count(*) AS terms, (sum(count(*)) OVER (ORDER BY freq DESC))::BIGINT AS terms_at_least,
       sum(sum(freq)) OVER (ORDER BY freq DESC) / nullif(sum(sum(freq)) OVER (), 0) AS traffic_share
FROM terms GROUP BY freq
"""

TOP_TERMS_BY_COUNTRY_SQL = f"""
WITH {REQUESTS_CTES}
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY n DESC, term))::INT AS position,
       term, n AS searches, n / sum(n) OVER (PARTITION BY country) AS share
FROM (SELECT coalesce(country, 'unknown') AS country, term, count(*) AS n
      FROM searches WHERE term <> '' GROUP BY 1, 2)
QUALIFY position <= 10
"""

ZERO_RESULT_TERMS_SQL = f"""
WITH {REQUESTS_CTES}
SELECT *, zero_hits / searches AS zero_share,
       EXISTS (SELECT 1 FROM requests other
               WHERE other.term = own.term AND other.lang <> own.lang AND hit_count > 0) AS found_elsewhere
FROM (SELECT term, lang, count(*) AS searches, count(*) FILTER (hit_count = 0) AS zero_hits
      FROM requests WHERE term <> '' GROUP BY ALL) own
WHERE zero_hits > 0
"""

TERM_WEEKLY_DRIFT_SQL = f"""
WITH {REQUESTS_CTES},
shares AS (
    SELECT week, term, n, n / sum(n) OVER (PARTITION BY week) AS share
    FROM (SELECT date_trunc('week', dt)::DATE AS week, term, count(*) AS n FROM requests GROUP BY ALL)
),
earlier AS (SELECT week + 7 AS week, term, share AS share_before FROM shares)
SELECT week, sum(n)::BIGINT AS searches, count(n) AS terms, count(*) FILTER (share_before IS NULL) AS new_terms,
       coalesce(sum(n) FILTER (share_before IS NULL), 0) / sum(n) AS new_share,
       sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2 AS distance
FROM shares FULL JOIN earlier USING (week, term)
GROUP BY week HAVING count(n) > 0 AND count(share_before) > 0
"""

# DuckDB's edit distance operates on bytes, so enumerate the edits by code point instead.
TERM_TYPO_MATCHES_SQL = f"""
WITH {REQUESTS_CTES},
cuts AS (
    SELECT term, cut, left(term, cut) || substr(term, cut + 2) AS rest
    FROM (SELECT term, unnest(range(length(term))) AS cut FROM terms)
),
neighbours AS (
    SELECT one.term, other.term AS suggestion FROM cuts one JOIN cuts other USING (cut, rest)
    UNION SELECT term, rest FROM cuts WHERE rest <> ''
    UNION SELECT rest, term FROM cuts WHERE rest <> ''
)
SELECT own.term, own.searches, suggestion, other.searches AS suggestion_searches
FROM neighbours JOIN terms own USING (term) JOIN terms other ON other.term = suggestion
WHERE other.searches > own.searches
QUALIFY row_number() OVER (PARTITION BY own.term ORDER BY other.searches DESC, suggestion) = 1
"""

TERM_BLOCKLIST_SCREEN_SQL = f"""
WITH {REQUESTS_CTES}
SELECT term, searches, count(word) > 0 AS blocked, string_agg(word, ',' ORDER BY word) AS words
FROM terms LEFT JOIN blocked_words ON contains(term, word) GROUP BY term, searches
"""

BLOCKLIST_IMPACT_SQL = f"""
WITH {REQUESTS_CTES},
matches AS (
    SELECT word, term, searches, count(*) OVER (PARTITION BY term) AS words
    FROM terms JOIN blocked_words ON contains(term, word)
)
SELECT word, count(term) AS terms, coalesce(sum(searches), 0)::BIGINT AS searches,
       count(*) FILTER (NOT contains(' ' || term || ' ', ' ' || word || ' ')) AS inside_terms,
       count(*) FILTER (words = 1) AS sole_terms
FROM blocked_words LEFT JOIN matches USING (word) GROUP BY word
"""

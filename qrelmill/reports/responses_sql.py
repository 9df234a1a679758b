"""DuckDB reference queries used to test the response reports."""

from qrelmill.operators.definitions_sql import RESPONSES_CTES, normalize_sql

RESPONSE_OUTCOMES_SQL = f"""
WITH {RESPONSES_CTES}
SELECT response_id, outcome, CASE WHEN outcome = 'ok' THEN hit_count ELSE 0 END AS n_results,
       least(n_results, 12) AS n_sampled
FROM outcomes
"""

RESPONSE_HITS_FLATTEN_SQL = f"WITH {RESPONSES_CTES} SELECT * FROM top_hits"

SYNONYM_RESULT_OVERLAP_SQL = f"""
WITH {RESPONSES_CTES},
shown AS (
    SELECT term, language, synonyms, list_distinct(list(result)) AS results,
           max(result) FILTER (pos = 0) AS first_result
    FROM latest_valid LEFT JOIN top_hits USING (response_id, term, language, synonyms) GROUP BY ALL
)
SELECT term, language, len(a.results)::INT AS on_results, len(b.results)::INT AS off_results,
       len(list_intersect(a.results, b.results))::INT AS shared,
       shared / nullif(len(list_distinct(a.results || b.results)), 0) AS jaccard,
       coalesce(a.first_result = b.first_result, false) AS same_first
FROM shown a JOIN shown b USING (term, language) WHERE a.synonyms AND NOT b.synonyms
"""

RESULT_DRIFT_SQL = f"""
WITH {RESPONSES_CTES},
first_pages AS (
    SELECT response_id, term, language, synonyms, fetched_at,
           list_distinct(list(CASE WHEN pos < 12 THEN result END)) AS page
    FROM valid LEFT JOIN top_hits USING (response_id, term, language, synonyms) GROUP BY ALL
),
steps AS (
    SELECT response_id, page, lag(response_id) OVER calls AS previous_id, lag(page) OVER calls AS previous_page,
           (epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER calls) // 1000000 AS seconds
    FROM first_pages WINDOW calls AS (PARTITION BY term, language, synonyms ORDER BY fetched_at, response_id)
)
SELECT response_id, previous_id, seconds, (len(page) - common)::INT AS entered,
       (len(previous_page) - common)::INT AS dropped, common::INT AS stayed
FROM (SELECT *, len(list_intersect(page, previous_page)) AS common FROM steps WHERE previous_id IS NOT NULL)
"""

HUB_RESULTS_SQL = f"""
WITH {RESPONSES_CTES}
SELECT (row_number() OVER (ORDER BY terms DESC, result))::INT AS position, *
FROM (SELECT result, count(DISTINCT term) AS terms, count(DISTINCT response_id) AS responses, min(pos) AS best_pos
      FROM top_hits WHERE synonyms AND result IS NOT NULL GROUP BY result)
QUALIFY position <= 100
"""

UNRATED_HIT_POOL_SQL = f"""
WITH {RESPONSES_CTES},
rated AS (
    SELECT term, language, result FROM rater_votes WHERE rating IN (1, -1)
    UNION SELECT {normalize_sql("searchTerm")}, language, result FROM rated_results WHERE rating IN (1, -1)
)
SELECT term, language, result, min(pos) AS best_pos,
       CASE WHEN count(DISTINCT synonyms) = 2 THEN 'both' WHEN max(synonyms) THEN 'on' ELSE 'off' END AS found_by
FROM top_hits SEMI JOIN latest_valid USING (response_id) ANTI JOIN rated USING (term, language, result)
WHERE pos < 12 AND result IS NOT NULL AND NOT EXISTS (SELECT 1 FROM blocked_words WHERE contains(term, word))
GROUP BY term, language, result
"""

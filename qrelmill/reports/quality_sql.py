"""DuckDB reference queries used to test the quality reports."""

from qrelmill.operators.definitions_sql import (
    ENTITIES_CTES,
    REQUESTS_CTES,
    RESPONSES_CTES,
    normalize_sql,
)

SEARCH_QUALITY_METRICS_SQL = f"""
WITH {RESPONSES_CTES},
relevant AS (
    SELECT {normalize_sql("searchTerm")} AS term, language, result
    FROM rated_results WHERE rating = 1 AND result IS NOT NULL
    EXCEPT SELECT {normalize_sql("searchTerm")}, language, result FROM rated_results WHERE rating = -1
),
good AS (
    SELECT response_id, min(pos) + 1 AS place, rank() OVER (PARTITION BY response_id ORDER BY min(pos)) AS so_far
    FROM top_hits JOIN relevant USING (term, language, result) GROUP BY response_id, result
)
SELECT term, language, synonyms, count(*) FILTER (place <= 12) / 12 AS precision_at_12,
       count(place) / total AS recall, coalesce(sum(so_far / place), 0) / total AS average_precision,
       coalesce(sum(1 / log2(place + 1)) FILTER (place <= 12), 0) / ideal AS ndcg_at_12
FROM latest_valid
JOIN (SELECT term, language, count(*) AS total, sum(1 / log2(nth + 1)) FILTER (nth <= 12) AS ideal
      FROM (SELECT *, row_number() OVER (PARTITION BY term, language) AS nth FROM relevant)
      GROUP BY ALL) USING (term, language)
LEFT JOIN good USING (response_id)
GROUP BY term, language, synonyms, total, ideal
"""

TRAFFIC_WEIGHTED_QUALITY_SQL = f"""
WITH {REQUESTS_CTES},
scored AS (
    SELECT lang, ndcg_at_12, row_number() OVER (PARTITION BY lang, requests.term) AS nth
    FROM requests LEFT JOIN ({SEARCH_QUALITY_METRICS_SQL}) metrics
      ON metrics.term = requests.term AND language = lang AND synonyms
)
SELECT lang, count(*) AS searches, count(ndcg_at_12) AS measured, avg(ndcg_at_12) AS weighted_ndcg,
       avg(ndcg_at_12) FILTER (nth = 1) AS plain_ndcg
FROM scored GROUP BY lang
"""

SYNONYM_EFFECT_BY_LANGUAGE_SQL = f"""
WITH metrics AS ({SEARCH_QUALITY_METRICS_SQL}),
paired AS (
    SELECT language, a.average_precision AS with_synonyms, b.average_precision AS without_synonyms,
           with_synonyms - without_synonyms AS gain
    FROM metrics a JOIN metrics b USING (term, language) WHERE a.synonyms AND NOT b.synonyms
)
SELECT language, count(*) AS pairs, avg(with_synonyms) AS mean_on, avg(without_synonyms) AS mean_off,
       count(*) FILTER (gain > 1e-9) AS wins, count(*) FILTER (gain < -1e-9) AS losses,
       stddev_samp(gain) / sqrt(count(*)) AS std_error
FROM paired GROUP BY language
"""

CLAIM_RANK_PAIR_ACCURACY_SQL = f"""
WITH {ENTITIES_CTES}, {RESPONSES_CTES},
places AS (
    SELECT response_id, language, synonyms, result, verdict, coalesce(min(pos), 50) AS place
    FROM latest_valid JOIN judged_items USING (term, language)
    LEFT JOIN top_hits USING (response_id, term, language, synonyms, result)
    GROUP BY ALL
)
SELECT language, synonyms, count(*) FILTER (good.place < bad.place) AS correct,
       count(*) FILTER (good.place > bad.place) AS wrong, count(*) FILTER (good.place = bad.place) AS undecided
FROM places good JOIN places bad USING (response_id, language, synonyms)
WHERE good.verdict = 1 AND bad.verdict = -1 GROUP BY language, synonyms
"""

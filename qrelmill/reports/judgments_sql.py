"""DuckDB reference queries used to test the judgment reports."""

from qrelmill.operators.definitions_sql import (
    ENTITIES_CTES,
    REQUESTS_CTES,
    VOTES_CTES,
    normalize_sql,
)

JUDGMENT_KEY_CONFLICTS_SQL = f"""
WITH {ENTITIES_CTES}
SELECT lower(searchTerm) AS term_key, lower(language) AS language_key, lower(result) AS result_key,
       count(*) FILTER (rating = 1) AS positives, count(*) FILTER (rating = -1) AS negatives,
       count(DISTINCT searchTermExactMatchWikidataId) AS entities,
       CASE WHEN count(DISTINCT rating) = 2 THEN 'contradiction' ELSE 'repeat' END AS kind
FROM judgments WHERE searchTerm IS NOT NULL AND result IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

JUDGMENTS_SNAPSHOT_CHANGES_SQL = f"""
WITH {ENTITIES_CTES},
steps AS (
    SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS earlier
    FROM (SELECT DISTINCT snapshot FROM entities) QUALIFY earlier IS NOT NULL
),
states AS (
    SELECT snapshot AS seen_in, searchTermExactMatchWikidataId AS entity_id, searchTerm, language, result,
           CASE sum(DISTINCT rating) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'both' END AS state
    FROM all_judgments WHERE searchTerm IS NOT NULL AND result IS NOT NULL GROUP BY ALL
)
SELECT snapshot, entity_id, searchTerm, language, result,
       coalesce(was.state, 'absent') AS old_state, coalesce(now.state, 'absent') AS new_state
FROM (SELECT * FROM steps JOIN states ON seen_in = earlier) was
FULL JOIN (SELECT * FROM steps JOIN states ON seen_in = snapshot) now
    USING (snapshot, entity_id, searchTerm, language, result)
WHERE old_state <> new_state
"""

JUDGMENT_LANGUAGE_BALANCE_SQL = f"""
WITH {ENTITIES_CTES}
SELECT language, count(*) FILTER (rating = 1) AS positives, count(*) FILTER (rating = -1) AS negatives,
       count(*) FILTER (result IS NULL) AS null_results, count(DISTINCT searchTerm) AS terms,
       count(DISTINCT searchTerm) FILTER (sides = 2) AS two_sided_terms
FROM (SELECT *, count(DISTINCT rating) OVER (PARTITION BY language, searchTerm) AS sides FROM judgments)
GROUP BY language
"""

IMAGE_CLAIM_RANK_PROFILE_SQL = """
WITH described AS (
    SELECT DISTINCT snapshot, id,
           coalesce([claim.rank FOR claim IN claims IF claim.mainSnak.property = 'P18'], []) AS ranks,
           len([link FOR link IN siteLinks IF link.site <> 'commonswiki']) > 0 AS linked
    FROM entities WHERE typ = 'item'
)
SELECT snapshot,
       CASE WHEN len(ranks) = 0 THEN 'no_image'
            WHEN list_has_all(ranks, ['preferred', 'deprecated']) THEN 'both'
            WHEN list_contains(ranks, 'preferred') THEN 'preferred'
            WHEN list_contains(ranks, 'deprecated') THEN 'deprecated'
            ELSE 'unranked' END AS profile,
       count(*) AS items, sum(len(ranks))::BIGINT AS image_claims, count(*) FILTER (linked) AS linked_items
FROM described GROUP BY 1, 2
"""

JUDGMENT_TRAFFIC_COVERAGE_SQL = f"""
WITH {REQUESTS_CTES}, {ENTITIES_CTES},
judged AS (
    SELECT DISTINCT {normalize_sql("searchTerm")} AS term, language AS lang, true AS covered
    FROM judgments WHERE result IS NOT NULL
)
SELECT lang, count(*) AS searches, count(covered) AS covered_searches, count(DISTINCT term) AS terms,
       count(DISTINCT term) FILTER (covered) AS covered_terms, count(covered) / count(*) AS coverage
FROM searches LEFT JOIN judged USING (term, lang) GROUP BY lang
"""

JUDGMENTS_VS_VOTES_SQL = f"""
WITH {ENTITIES_CTES}, {VOTES_CTES}
SELECT language, verdict AS claim_rating, majority AS vote_rating, count(*) AS items
FROM judged_items JOIN tallies USING (term, language, result) WHERE majority IS NOT NULL GROUP BY ALL
"""

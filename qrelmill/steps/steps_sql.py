"""DuckDB reference queries used to test the steps that involve no random sampling."""

from qrelmill.operators.definitions_sql import (
    ENTITIES_CTES,
    RECORDS_CTES,
    REQUESTS_CTES,
    RESPONSES_CTES,
    normalize_sql,
)

LOGGED_REQUESTS_SQL = (
    f"WITH {REQUESTS_CTES} SELECT * EXCLUDE (hits, has_params, dt, late) FROM flat_log"
)

VALID_REQUESTS_SQL = f"""
{LOGGED_REQUESTS_SQL}
WHERE "database" = 'commonswiki' AND source = 'web' AND hits IS NOT NULL AND uselang IS NOT NULL
"""

SEARCH_PAGE_REQUESTS_SQL = f"""
{LOGGED_REQUESTS_SQL} WHERE contains(title, 'Special:Search') OR contains(title, 'Special:MediaSearch')
"""

FORM_REFERRED_REQUESTS_SQL = (
    f"{LOGGED_REQUESTS_SQL} WHERE contains(referer, 'index.php')"
)

TYPED_QUERIES_SQL = f"""
WITH {REQUESTS_CTES} SELECT request_id, "search" AS term, client_ip AS ip, uselang AS lang FROM flat_log
"""

NORMALIZED_QUERIES_SQL = f"""
WITH {REQUESTS_CTES} SELECT request_id, "search" AS typed, {normalize_sql("typed")} AS term FROM flat_log
"""

FREQUENCY_PER_TERM_SQL = f"WITH {REQUESTS_CTES} SELECT term, freq FROM terms"

LANGUAGES_PER_TERM_SQL = f"WITH {REQUESTS_CTES} SELECT term, languages FROM terms"

TERMS_BY_FREQUENCY_SQL = f"WITH {REQUESTS_CTES} SELECT term, freq, languages FROM terms ORDER BY freq DESC, term"

ALLOWED_TERMS_SQL = (
    f"WITH {REQUESTS_CTES} SELECT term, freq, languages FROM allowed_terms"
)

PARSED_RESPONSES_SQL = f"WITH {RESPONSES_CTES} SELECT response_id, status, is_json, hit_count FROM outcomes"

ACCEPTED_RESPONSES_SQL = f"""
WITH {RESPONSES_CTES} SELECT response_id, term, language, synonyms, status FROM outcomes WHERE outcome = 'ok'
"""

HIT_COUNTS_SQL = f"""
WITH {RESPONSES_CTES}
SELECT response_id, term, language, synonyms, hit_count AS n_results, least(hit_count, 12) AS n_sampled
FROM outcomes WHERE outcome = 'ok'
"""

RETURNED_HITS_SQL = (
    f"WITH {RESPONSES_CTES} SELECT response_id, pos, result, score FROM all_hits"
)

ELIGIBLE_HITS_SQL = (
    f"WITH {RESPONSES_CTES} SELECT response_id, pos, result, score FROM top_hits"
)

NUMBERED_SEARCHES_SQL = f"""
WITH {RESPONSES_CTES}
SELECT (row_number() OVER (ORDER BY fetched_at, response_id))::INT AS search_id, response_id, term, language
FROM outcomes WHERE outcome = 'ok'
"""

HITS_IN_FILE_ORDER_SQL = f"""
SELECT search_id, term, language, result, score
FROM ({NUMBERED_SEARCHES_SQL}) JOIN ({ELIGIBLE_HITS_SQL}) USING (response_id)
ORDER BY search_id, score DESC NULLS LAST, result NULLS FIRST
"""

HITS_CSV_ROUND_TRIP_SQL = f"""
SELECT search_id, nullif(term, '') AS term, nullif(language, '') AS language, nullif(result, '') AS result, score
FROM ({HITS_IN_FILE_ORDER_SQL})
"""

NUMBERED_CANDIDATES_SQL = f"""
WITH {RECORDS_CTES} SELECT row_number() OVER (ORDER BY file_name, record_id) - 1 AS id, * FROM waiting
"""

UNRATED_CANDIDATES_SQL = (
    f"WITH {RECORDS_CTES} SELECT *, NULL::SMALLINT AS rating FROM waiting"
)

LABELING_COLUMN_WIDTHS_SQL = f"""
WITH {RECORDS_CTES}
SELECT coalesce(max(length(term)), 0)::INT AS term, coalesce(max(length(language)), 0)::INT AS language,
       coalesce(max(length(result)), 0)::INT AS result
FROM waiting
"""

STORED_LABELING_ROWS_SQL = (
    f"WITH {RECORDS_CTES} SELECT *, NULL::SMALLINT AS rating FROM labeling"
)

SNAPSHOT_ITEMS_SQL = f"""
WITH {ENTITIES_CTES} SELECT id, snapshot, len(claims)::INT AS claim_count, len(siteLinks)::INT AS link_count FROM items
"""

ITEM_CLAIMS_SQL = f"WITH {ENTITIES_CTES} SELECT * FROM item_claims"

ITEM_LINKS_SQL = f"WITH {ENTITIES_CTES} SELECT id, site, title FROM item_links"

SITE_LANGUAGES_SQL = f"WITH {ENTITIES_CTES} SELECT site, count(*) AS links, language FROM item_links GROUP BY ALL"

RATED_IMAGE_LINKS_SQL = f"""
WITH {ENTITIES_CTES} SELECT * EXCLUDE (snapshot, is_newest) FROM image_links WHERE snapshot = '2021-12-13'
"""

RANKED_IMAGE_LINKS_SQL = f"SELECT * EXCLUDE (rating) FROM ({RATED_IMAGE_LINKS_SQL})"

UNNUMBERED_JUDGMENTS_SQL = f"WITH {ENTITIES_CTES} SELECT * FROM judgments"

JUDGMENTS_ORDERED_BY_RATING_SQL = f"{UNNUMBERED_JUDGMENTS_SQL} ORDER BY rating"

JUDGMENTS_WITH_DENSE_IDS_SQL = f"""
WITH {ENTITIES_CTES}
SELECT row_number() OVER (
           ORDER BY searchTerm NULLS FIRST, searchTermExactMatchWikidataId, language, result NULLS FIRST, rating
       ) - 1 AS id, *
FROM judgments
"""

JUDGMENTS_PARQUET_ROUND_TRIP_SQL = JUDGMENTS_WITH_DENSE_IDS_SQL

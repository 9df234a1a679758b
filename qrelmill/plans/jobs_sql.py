"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from qrelmill.operators.definitions_sql import (
    ENTITIES_CTES,
    RECORDS_CTES,
    REQUESTS_CTES,
    RESPONSES_CTES,
    VOTES_CTES,
    normalize_sql,
    unquote_sql,
)
from qrelmill.reports.media_sql import RENAMES
from qrelmill.reports.quality_sql import SEARCH_QUALITY_METRICS_SQL

CANDIDATES_FULL_POOL_SQL = f"""
WITH {REQUESTS_CTES}, {RESPONSES_CTES},
asked AS (SELECT DISTINCT term, unnest(string_split(languages, ',')) AS language FROM allowed_terms WHERE freq > 0)
SELECT term, language, pos, result, score
FROM asked JOIN service_answers USING (term, language) JOIN top_hits USING (response_id, term, language)
"""

SEARCH_RESULTS_FETCH_SQL = f"""
WITH {REQUESTS_CTES}, {RESPONSES_CTES}
SELECT term, language, status, body
FROM (SELECT DISTINCT term, lang AS language FROM searches) LEFT JOIN service_answers USING (term, language)
"""

LABELING_TABLE_LOAD_SQL = (
    f"WITH {RECORDS_CTES} SELECT *, NULL::SMALLINT AS rating FROM labeling"
)

LABELING_RATINGS_MERGE_SQL = f"""
WITH {RECORDS_CTES}, {VOTES_CTES}
SELECT labeling.*, majority::SMALLINT AS rating, coalesce(positives + negatives, 0) AS votes
FROM labeling LEFT JOIN tallies USING (term, language, result)
"""

CANDIDATE_FILES_CONCAT_SQL = f"""
WITH {RECORDS_CTES}
SELECT (dense_rank() OVER (ORDER BY file_name, search_id))::INT AS search_id, term, language, result, score
FROM waiting
"""

CANDIDATE_FILES_PROFILE_SQL = f"""
WITH {RECORDS_CTES}
SELECT file_name, count(*) FILTER (is_header) AS headers,
       count(*) FILTER (NOT is_header AND NOT is_well_formed) AS bad, count(*) FILTER (is_well_formed) AS good,
       count(DISTINCT search_id) FILTER (is_well_formed) AS searches,
       coalesce(max(length(term)) FILTER (is_well_formed), 0)::INT AS term_width,
       coalesce(max(length(language)) FILTER (is_well_formed), 0)::INT AS language_width,
       coalesce(max(length(result)) FILTER (is_well_formed), 0)::INT AS result_width
FROM records GROUP BY file_name
"""

JUDGMENTS_BACKFILL_SQL = (
    f"WITH {ENTITIES_CTES} SELECT * EXCLUDE (is_newest) FROM all_judgments"
)

TERM_STATS_INCREMENTAL_SQL = f"""
WITH {REQUESTS_CTES}
SELECT term, freq, languages, min(dt) AS first_seen, max(dt) AS last_seen
FROM terms JOIN searches USING (term) GROUP BY ALL
"""

LABELING_NEXT_BATCH_SQL = f"""
WITH {RECORDS_CTES}, {VOTES_CTES}, {REQUESTS_CTES},
weighed AS (
    SELECT id, item.term, language, result, coalesce(positives, 0) AS pro, coalesce(negatives, 0) AS contra,
           coalesce(freq, 0) AS traffic, (traffic + 1) / (abs(pro - contra) + 1) AS priority
    FROM (SELECT term, language, result, min(id) AS id FROM labeling GROUP BY ALL) item
    LEFT JOIN tallies USING (term, language, result) LEFT JOIN terms ON terms.term = {normalize_sql("item.term")}
    WHERE item.term || language || result IS NOT NULL AND abs(pro - contra) < 2
)
SELECT ceil(position / 1000)::INT AS batch, position, id, term, language, result,
       pro AS positives, contra AS negatives, traffic AS freq, priority
FROM (SELECT *, row_number() OVER (ORDER BY priority DESC, pro + contra, id) AS position FROM weighed)
"""

_LITERALS = ", ".join(
    rf"""coalesce(chr(39) || replace(replace(replace(replace(regexp_replace({name}, '[\\'']', '\\\0', 'g'),
        chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), chr(26), '\Z') || chr(39), 'NULL') AS {name}_sql"""
    for name in ("term", "language", "result")
)

LABELING_MYSQL_EXPORT_SQL = f"""
WITH {RECORDS_CTES},
widths AS (
    SELECT place, greatest(max(length(text)), 1) AS width
    FROM (SELECT unnest([1, 2, 3]) AS place, unnest([term, language, result]) AS text FROM labeling) GROUP BY place
),
types AS (
    SELECT place, CASE WHEN 19 + sum(4 * width + 2) OVER no_wider + 12 * (3 - count(*) OVER no_wider) > 65535
                       THEN 'LONGTEXT' ELSE 'VARCHAR(' || width || ')' END AS declared
    FROM widths WINDOW no_wider AS (ORDER BY width, place DESC)
)
SELECT id, search_id, {_LITERALS}, score, (SELECT string_agg(declared, ',' ORDER BY place) FROM types) AS text_types
FROM labeling
"""

EVALUATION_SET_RELEASE_SQL = f"""
WITH RECURSIVE {RENAMES}, {ENTITIES_CTES}, {VOTES_CTES},
offered AS (
    FROM (SELECT term AS typed, language, result, majority AS rating, 1 AS rank
          FROM tallies WHERE abs(positives - negatives) >= 2
          UNION SELECT searchTerm, language, result, rating, 2 FROM rated_results WHERE rating IN (1, -1)
          UNION SELECT searchTerm, language, result, rating, 3 FROM bare_judgments)
),
live AS (
    SELECT {normalize_sql("typed")} AS term, language, title, rating, rank FROM offered JOIN ends ON origin = result
    WHERE term <> '' AND language <> '' AND redirect_to IS NULL AND NOT deleted
),
strongest AS (
    SELECT *, count(DISTINCT rating) OVER item = 2 AS disputed FROM live
    WINDOW item AS (PARTITION BY term, language, title) QUALIFY rank = min(rank) OVER item
)
SELECT dense_rank() OVER (ORDER BY term, language) AS search_id, term, language, title AS result,
       min(rating)::INT AS rating, ['votes', 'table', 'claims'][rank] AS source, disputed
FROM strongest GROUP BY term, language, title, rank, disputed HAVING count(DISTINCT rating) = 1
"""

RATINGS_LANGUAGE_TRANSFER_SQL = f"""
WITH {ENTITIES_CTES},
links AS (FROM item_names WHERE language <> ''),
rated AS (
    SELECT *, {normalize_sql("searchTerm")} AS term FROM rated_results WHERE rating IN (1, -1) AND result IS NOT NULL
),
naming AS (
    SELECT id, result, rating, coalesce(searchTermExactMatchWikidataId, (
        SELECT CASE WHEN count(*) = 1 THEN min(links.id) END FROM links
        WHERE name = term AND links.language = rated.language)) AS entity
    FROM rated
),
proposed AS (
    SELECT name AS term, language, result, min(rating)::INT AS rating, count(DISTINCT naming.id) AS sources,
           min(naming.id) AS source_id
    FROM naming JOIN links ON links.id = entity GROUP BY ALL HAVING count(DISTINCT rating) = 1
)
FROM proposed ANTI JOIN rated USING (term, language, result)
"""

# The jobs below assign IDs in nondeterministic order, so these queries omit newly generated IDs.

EVALUATED_CALLS_SQL = f"""
WITH calls AS (
    SELECT DISTINCT {normalize_sql("searchTerm")} AS term, language, unnest([true, false]) AS synonyms
    FROM rated_results WHERE searchTerm IS NOT NULL AND language IS NOT NULL
),
search_responses AS (
    FROM calls LEFT JOIN main.search_responses USING (term, language, synonyms)
    QUALIFY row_number() OVER (PARTITION BY term, language, synonyms ORDER BY fetched_at DESC, response_id DESC) = 1
),
{RESPONSES_CTES}
SELECT term, language, synonyms, status, outcome, precision_at_12, recall, average_precision, ndcg_at_12
FROM outcomes LEFT JOIN ({SEARCH_QUALITY_METRICS_SQL}) USING (term, language, synonyms)
"""

_VALIDATION_SQL = """
SELECT * FROM offered
WHERE length(searchTerm) <= 255 AND coalesce(length(searchTermExactMatchWikidataId), 0) <= 255
  AND length(language) <= 255 AND length(result) <= 255
WINDOW same_key AS (PARTITION BY lower(searchTerm), lower(language), lower(result))
QUALIFY min(rating) OVER same_key = max(rating) OVER same_key
    AND row_number() OVER (same_key ORDER BY searchTerm, searchTermExactMatchWikidataId, language, result) = 1
"""

_UPSERT_SQL = """
SELECT stored.id, coalesce(stored.searchTerm, offer.searchTerm) AS searchTerm,
       coalesce(offer.searchTermExactMatchWikidataId, stored.searchTermExactMatchWikidataId)
           AS searchTermExactMatchWikidataId,
       coalesce(stored.language, offer.language) AS language, coalesce(stored.result, offer.result) AS result,
       coalesce(offer.rating, stored.rating)::INT AS rating,
       CASE WHEN stored.id IS NULL THEN 'inserted'
            WHEN offer.rating IS NULL THEN 'kept'
            WHEN offer.rating IS DISTINCT FROM stored.rating THEN 'updated'
            WHEN offer.searchTermExactMatchWikidataId IS NULL THEN 'kept'
            WHEN offer.searchTermExactMatchWikidataId = stored.searchTermExactMatchWikidataId THEN 'kept'
            ELSE 'updated' END AS action
FROM rated_results stored FULL JOIN offer
  ON lower(stored.searchTerm) = lower(offer.searchTerm) AND lower(stored.language) = lower(offer.language)
 AND lower(stored.result) = lower(offer.result)
"""

ACCEPTED_JUDGMENTS_SQL = (
    f"WITH {ENTITIES_CTES}, offered AS (FROM bare_judgments) {_VALIDATION_SQL}"
)

TABLE_AFTER_JUDGMENTS_SQL = f"WITH offer AS ({ACCEPTED_JUDGMENTS_SQL}) {_UPSERT_SQL}"

TABLE_AFTER_VOTES_SQL = f"""
WITH {VOTES_CTES},
offered AS (
    SELECT term AS searchTerm, NULL::VARCHAR AS searchTermExactMatchWikidataId, language,
           {unquote_sql("result")} AS result, majority AS rating
    FROM tallies WHERE abs(positives - negatives) >= 2
),
offer AS ({_VALIDATION_SQL})
{_UPSERT_SQL}
"""

"""The library's shared definitions as DuckDB common table expressions over the input tables.

The `*_sql` modules are reference implementations of the datasets. They use windows, recursion and
all-pairs joins, favouring clarity over scalability. Tests compare the Spark output against them.
"""

from qrelmill.functions.text import WHITESPACE

SPACE_CLASS = "[" + "".join(f"\\x{{{ord(space):x}}}" for space in WHITESPACE) + "]"


def normalize_sql(expr: str) -> str:
    """Return SQL that lowercases a string expression and trims surrounding whitespace."""
    return f"regexp_replace(lower({expr}), '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


def unquote_sql(expr: str) -> str:
    """Return SQL that strips one pair of enclosing double quotes from a string expression."""
    return f"""regexp_replace({expr}, '(?s)^"(.*)"$', '\\1')"""


REQUESTS_CTES = f"""
flat_log AS (
    SELECT request_id, "database", source, params['title'] AS title, params['search'] AS "search",
           params['uselang'] AS uselang, http.client_ip AS client_ip,
           http.request_headers['referer'] AS referer, geocoded_data['country'] AS country,
           len(hits)::INT AS hit_count, hits, params IS NOT NULL AS has_params,
           make_timestamp(epoch_us(dt)) AS dt,
           epoch_us(received_at) - epoch_us(dt) > 3600000000 AS late
    FROM search_log
),
form_requests AS (
    SELECT request_id, dt, late, {normalize_sql('"search"')} AS term, client_ip AS ip, uselang AS lang,
           country, hits, hit_count
    FROM flat_log
    WHERE "database" = 'commonswiki' AND source = 'web' AND hits IS NOT NULL AND uselang IS NOT NULL
      AND (contains(title, 'Special:Search') OR contains(title, 'Special:MediaSearch'))
      AND contains(referer, 'index.php')
),
searches AS (SELECT * FROM form_requests WHERE term IS NOT NULL),
requests AS (SELECT DISTINCT * FROM searches),
terms AS (
    SELECT term, count(*) AS searches, count(ip) AS freq,
           string_agg(DISTINCT lang, ',' ORDER BY lang) AS languages
    FROM searches GROUP BY term
),
allowed_terms AS (
    SELECT * FROM terms WHERE NOT EXISTS (SELECT 1 FROM blocked_words WHERE contains(term, word))
)"""

RESPONSES_CTES = """
bodies AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           coalesce(json_valid(body), false) AS is_json,
           json_extract(CASE WHEN is_json THEN body END, '$.__main__.result.hits.hits') AS found,
           CASE WHEN json_type(found) = 'ARRAY' THEN json_array_length(found)::INT END AS hit_count
    FROM search_responses
),
outcomes AS (
    SELECT *, CASE WHEN status IS NULL OR status BETWEEN 400 AND 599 THEN 'http_error'
                   WHEN NOT is_json THEN 'non_json'
                   WHEN hit_count IS NULL THEN 'missing_keys'
                   WHEN hit_count = 0 THEN 'no_results'
                   ELSE 'ok' END AS outcome
    FROM bodies
),
valid AS (SELECT * FROM outcomes WHERE outcome IN ('ok', 'no_results')),
latest_valid AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY term, language, synonyms ORDER BY fetched_at DESC, response_id DESC) = 1
),
service_answers AS (
    SELECT * FROM outcomes WHERE synonyms
    QUALIFY row_number() OVER (PARTITION BY term, language ORDER BY fetched_at DESC, response_id DESC) = 1
),
all_hits AS (
    SELECT response_id, pos::INT AS pos, term, language, synonyms,
           hit ->> '$._source.title' AS result, try_cast(hit ->> '$._score' AS DOUBLE) AS score
    FROM (SELECT response_id, term, language, synonyms,
                 unnest(json_extract(found, '$[*]')) AS hit, unnest(range(hit_count)) AS pos
          FROM valid)
),
top_hits AS (SELECT * FROM all_hits WHERE pos < 50)"""

ENTITIES_CTES = f"""
items AS (SELECT * FROM entities WHERE typ = 'item' AND snapshot = '2021-12-13'),
item_claims AS (
    SELECT id, pos::INT AS pos, claim.mainSnak.property AS property, claim.rank AS rank,
           claim.mainSnak.dataValue.value AS value, link_count
    FROM (SELECT id, len(siteLinks)::INT AS link_count, unnest(claims) AS claim,
                 unnest(range(len(claims))) AS pos, unnest([1]) AS at_least_one_row
          FROM items)
),
item_links AS (
    SELECT id, link.site AS site, string_split(link.site, 'wik')[1] AS language, link.title AS title
    FROM (SELECT id, unnest(siteLinks) AS link FROM items)
),
item_names AS (
    SELECT DISTINCT id, language, {normalize_sql("title")} AS name
    FROM item_links WHERE site <> 'commonswiki' AND name <> ''
),
image_links AS (
    SELECT snapshot, id, pos::INT AS pos, claim.mainSnak.property AS property, claim.rank AS rank,
           claim.mainSnak.dataValue.value AS value, link.site AS site, link.title AS title,
           CASE claim.rank WHEN 'preferred' THEN 1 ELSE -1 END AS rating, is_newest
    FROM (SELECT *, unnest(siteLinks) AS link
          FROM (SELECT *, unnest(claims) AS claim, unnest(range(len(claims))) AS pos
                FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot DESC) = 1 AS is_newest
                      FROM entities)))
    WHERE typ = 'item' AND claim.mainSnak.property = 'P18' AND claim.rank IN ('preferred', 'deprecated')
      AND link.site <> 'commonswiki'
),
all_judgments AS (
    SELECT snapshot, title AS searchTerm, id AS searchTermExactMatchWikidataId,
           string_split(site, 'wik')[1] AS language, value AS result, rating, is_newest
    FROM image_links
),
judgments AS (SELECT * EXCLUDE (snapshot, is_newest) FROM all_judgments WHERE snapshot = '2021-12-13'),
bare_judgments AS (SELECT * REPLACE ({unquote_sql("result")} AS result) FROM judgments),
judged_items AS (
    SELECT {normalize_sql("searchTerm")} AS term, language, result, min(rating) AS verdict
    FROM bare_judgments WHERE result IS NOT NULL GROUP BY ALL HAVING count(DISTINCT rating) = 1
)"""

VOTES_CTES = """
counted_votes AS (
    SELECT * REPLACE (make_timestamp(epoch_us(voted_at)) AS voted_at)
    FROM rater_votes
    WHERE term IS NOT NULL AND language IS NOT NULL AND result IS NOT NULL
    QUALIFY rating IN (1, -1) AND row_number() OVER (
        PARTITION BY term, language, result, rater_id ORDER BY voted_at DESC, vote_id DESC) = 1
),
tallies AS (
    SELECT term, language, result, count(*) FILTER (rating = 1) AS positives,
           count(*) FILTER (rating = -1) AS negatives, nullif(sign(sum(rating)), 0)::INT AS majority,
           max(voted_at) AS last_voted_at
    FROM counted_votes GROUP BY term, language, result
)"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_CSV_RECORD_PATTERN = "^" + ",".join([_CSV_FIELD_PATTERN] * 5) + "$"
_CSV_FIELD_EXPRS = ", ".join(
    f"""nullif(replace({unquote_sql(f"regexp_extract(csv_text, '{_CSV_RECORD_PATTERN}', {group})")}, '""', '"'), '') AS {name}"""
    for group, name in enumerate(
        ("id_text", "term", "language", "result", "score_text"), start=1
    )
)

RECORDS_CTES = rf"""
records AS (
    SELECT *, csv_text = 'search_id,term,language,result,score' AS is_header,
           try_cast(id_text AS INT) AS search_id, try_cast(score_text AS DOUBLE) AS score,
           coalesce(regexp_full_match(id_text, '[+-]?\d+') AND search_id IS NOT NULL AND (
               score_text IS NULL OR regexp_full_match(score_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           ), false) AS is_well_formed,
           is_well_formed AND (score_text IS NULL OR coalesce(isfinite(score), false)) AS is_good
    FROM (SELECT *, {_CSV_FIELD_EXPRS} FROM candidate_records)
),
waiting AS (
    SELECT file_name, record_id, search_id, term, language, result, score FROM records WHERE is_good
),
labeling AS (
    SELECT (row_number() OVER (ORDER BY file_name, record_id) - 1)::INT AS id,
           search_id, term, language, result, score
    FROM waiting
)"""

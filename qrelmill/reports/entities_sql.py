"""DuckDB reference queries used to test the entity reports."""

from qrelmill.operators.definitions_sql import ENTITIES_CTES, REQUESTS_CTES

ENTITY_CLAIMS_FLATTEN_SQL = f"WITH {ENTITIES_CTES} SELECT id AS entity_id, pos, property, rank, value FROM item_claims"

ENTITY_SITELINKS_FLATTEN_SQL = f"WITH {ENTITIES_CTES} SELECT id AS entity_id, site, language, title FROM item_links"

TERM_ENTITY_EXACT_MATCH_SQL = f"""
WITH {REQUESTS_CTES}, {ENTITIES_CTES}
SELECT term, lang, searches, count(id) AS matches, CASE WHEN count(id) = 1 THEN min(id) END AS entity_id
FROM (SELECT term, lang, count(*) AS searches FROM searches GROUP BY ALL)
LEFT JOIN item_names ON name = term AND language = lang
GROUP BY term, lang, searches
"""

TERM_SYNONYM_EXPANSION_SQL = f"""
WITH {REQUESTS_CTES}, {ENTITIES_CTES}
SELECT term, other.name AS synonym, count(DISTINCT own.id) AS entities, searches
FROM terms JOIN item_names own ON own.name = term JOIN item_names other ON other.id = own.id
WHERE other.name <> term GROUP BY term, other.name, searches
"""

SYNONYM_GROUPS_SQL = f"""
WITH RECURSIVE {ENTITIES_CTES},
joined AS (SELECT DISTINCT one.name, other.name AS partner FROM item_names one JOIN item_names other USING (id)),
reached AS (
    SELECT name, partner FROM joined
    UNION SELECT reached.name, joined.partner FROM reached JOIN joined ON joined.name = reached.partner
)
SELECT name, min(partner) AS group_name, count(*) AS group_size FROM reached GROUP BY name
"""

JUDGMENT_CLASS_COVERAGE_SQL = f"""
WITH RECURSIVE {ENTITIES_CTES},
pointers AS (
    SELECT id, property, target ->> '$' AS target
    FROM (SELECT *, json_extract(CASE WHEN json_valid(value) THEN value END, '$.id') AS target FROM item_claims)
    WHERE rank IS DISTINCT FROM 'deprecated' AND json_type(target) = 'VARCHAR'
),
membership AS (
    SELECT id, target AS class_id FROM pointers WHERE property = 'P31'
    UNION SELECT membership.id, target
          FROM membership JOIN pointers ON pointers.id = class_id AND property = 'P279'
)
SELECT class_id, count(DISTINCT id) AS members,
       count(DISTINCT id) FILTER (id IN (SELECT searchTermExactMatchWikidataId FROM judgments)) AS judged_members
FROM membership GROUP BY class_id
"""

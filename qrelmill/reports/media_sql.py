"""DuckDB reference queries used to test the media reports."""

from qrelmill.operators.definitions_sql import ENTITIES_CTES

JUDGMENTS_MEDIA_CHECK_SQL = f"""
WITH {ENTITIES_CTES}
SELECT result AS title, count(*) AS judgments, page_id,
       CASE WHEN page_id IS NULL THEN 'missing' WHEN redirect_to IS NOT NULL THEN 'renamed'
            WHEN deleted THEN 'deleted' ELSE 'live' END AS state
FROM bare_judgments LEFT JOIN media_files ON media_files.title = result
WHERE result IS NOT NULL GROUP BY 1, 3, 4
"""

RENAMES = """
walk AS (
    SELECT title AS origin, title, redirect_to, deleted, [page_id] AS visited FROM media_files
    UNION ALL
    SELECT origin, page.title, page.redirect_to, page.deleted, list_append(visited, page.page_id)
    FROM walk JOIN media_files page ON page.page_id = walk.redirect_to
    WHERE NOT list_contains(visited, page.page_id)
),
ends AS (FROM walk QUALIFY row_number() OVER (PARTITION BY origin ORDER BY visited[1], len(visited) DESC) = 1)"""

RATED_RESULTS_FOLLOW_RENAMES_SQL = f"""
WITH RECURSIVE {RENAMES}
SELECT id,
       CASE WHEN list_contains(visited, redirect_to) THEN 'loop'
            WHEN origin IS NULL OR redirect_to IS NOT NULL THEN 'missing'
            WHEN deleted THEN 'deleted' ELSE 'live' END AS state,
       CASE WHEN redirect_to IS NULL THEN title END AS current_title,
       CASE WHEN redirect_to IS NULL THEN (len(visited) - 1)::INT END AS hops
FROM rated_results LEFT JOIN ends ON origin = result
"""

"""DuckDB SQL reference implementations of the vote reports, used by the tests."""

from qrelmill.operators.definitions_sql import VOTES_CTES

RATER_AGREEMENT_SQL = f"""
WITH {VOTES_CTES}
SELECT language, count(*) AS items, sum(p + q)::BIGINT AS votes, count(*) FILTER (p * q = 0) AS unanimous,
       1 - (sum(p + q) - 1) * sum(p * q / (p + q - 1)) / nullif(sum(p) * sum(q), 0) AS alpha
FROM (SELECT language, positives AS p, negatives AS q FROM tallies) WHERE p + q >= 2 GROUP BY language
"""

SCORE_THRESHOLD_CURVE_SQL = f"""
WITH {VOTES_CTES},
used AS (SELECT score, rating FROM counted_votes WHERE isfinite(score))
SELECT threshold, count(*) FILTER (rating = 1) AS true_positives, count(*) FILTER (rating = -1) AS false_positives,
       true_positives / count(*) AS precision,
       true_positives / (SELECT nullif(count(*), 0) FROM used WHERE rating = 1) AS recall
FROM (SELECT DISTINCT score AS threshold FROM used) JOIN used ON score >= threshold GROUP BY threshold
"""

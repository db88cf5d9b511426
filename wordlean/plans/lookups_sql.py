"""DuckDB SQL reference implementations of the queries in ``lookups``."""

from wordlean.plans.common_sql import (
    NORMALIZED_REQUESTS,
    COUNTS_BY_LABEL,
    KNOWN_WORDS,
    POLAR_ROWS,
    POLAR_WORDS,
    POSITIVE_PCT,
    tokens,
)
from wordlean.plans.saved_counts_sql import LABEL_SHARES

LOOKUP_WORDS = f"""
SELECT request_id, word, total IS NOT NULL AS is_found, positive, negative,
       positive_pct, negative_pct
FROM {NORMALIZED_REQUESTS} LEFT JOIN ({LABEL_SHARES}) USING (word)"""

# DuckDB's levenshtein counts bytes, so join on the prefix and suffix around each edit instead.
LOOKUP_SUGGESTIONS = f"""
WITH known AS {KNOWN_WORDS}, missed AS (
    SELECT word, count(*) AS n_requests FROM {NORMALIZED_REQUESTS}
    WHERE word <> '' AND word NOT IN (SELECT word FROM known) GROUP BY word
), cuts AS (
    SELECT word, word[:place] AS head, word[place + gap + 1:] AS tail
    FROM (SELECT *, unnest([0, 1]) AS gap
          FROM (SELECT word, unnest(range(length(word) + 1)) AS place
                FROM (SELECT word FROM known UNION SELECT word FROM missed)))
), candidates AS (
    SELECT DISTINCT a.word, b.word AS candidate, total
    FROM (FROM cuts JOIN missed USING (word)) AS a
    JOIN (FROM cuts JOIN known USING (word)) AS b USING (head, tail)
)
SELECT word, n_requests, count(candidate) AS n_candidates,
       first(candidate ORDER BY total DESC, candidate) AS suggestion
FROM missed LEFT JOIN candidates USING (word) GROUP BY word, n_requests"""

LOOKUP_EXAMPLES = f"""
SELECT word, label,
       CAST(row_number() OVER (PARTITION BY word, label
                               ORDER BY posted_at DESC NULLS LAST, tweet_id DESC) AS INT)
       AS example_rank,
       tweet_id, text
FROM (SELECT DISTINCT word, label, posted_at, tweet_id, text FROM {POLAR_WORDS})
WHERE word IN (SELECT word FROM {NORMALIZED_REQUESTS}) QUALIFY example_rank <= 3"""

LOOKUP_PHRASES = f"""
WITH phrases AS (
    SELECT array_to_string({tokens("term")}, ' ') AS phrase,
           count(DISTINCT request_id) AS n_requests
    FROM lookup_requests WHERE len({tokens("term")}) >= 2 GROUP BY ALL
), spelt AS MATERIALIZED (
    SELECT label, ' ' || array_to_string(tokens, ' ') || ' ' AS spaced FROM {POLAR_ROWS}
)
SELECT phrase, n_requests, {COUNTS_BY_LABEL}
FROM phrases LEFT JOIN spelt ON contains(spaced, ' ' || phrase || ' ')
GROUP BY phrase, n_requests"""

LOOKUP_AS_OF = f"""
SELECT request_id, asked.word, {COUNTS_BY_LABEL}, {POSITIVE_PCT} AS positive_pct
FROM {NORMALIZED_REQUESTS} AS asked
LEFT JOIN {POLAR_WORDS} AS seen ON seen.word = asked.word AND received_at <= requested_at
GROUP BY request_id, asked.word"""

"""DuckDB SQL reference implementations of the queries in ``saved_counts``."""

from wordlean.plans.common_sql import (
    COUNTS_BY_LABEL,
    VALIDATED_COUNTS,
    CORPUS_WORDS,
    NORMALIZED_COUNTS,
    KNOWN_WORDS,
    POLAR_LABELS,
    POSITIVE_PCT,
    SAVED_INDEX,
)

_FRESH_INDEX = f"(SELECT word, {COUNTS_BY_LABEL} FROM {CORPUS_WORDS} GROUP BY word)"

VALIDATE_COUNTS = f"""
SELECT line_id, outcome, if(outcome = 'ok', sentiment, NULL) AS sentiment,
       if(outcome = 'ok', word, NULL) AS word, n
FROM {VALIDATED_COUNTS}"""

MERGE_COUNTS = f"""
SELECT label, word, CAST(sum(n) AS BIGINT) AS n, count(DISTINCT file_name) AS n_files
FROM {NORMALIZED_COUNTS} GROUP BY label, word"""

PIVOT_LABELS = f"SELECT * FROM {SAVED_INDEX}"

WORD_POLARITY = f"""
SELECT *, positive / total * 100 AS positive_pct, negative / total * 100 AS negative_pct
FROM {KNOWN_WORDS}"""

LABEL_SHARES = f"""
SELECT * REPLACE (printf('%.2f', positive_pct) AS positive_pct,
                  printf('%.2f', negative_pct) AS negative_pct)
FROM ({WORD_POLARITY})"""

UPSERT_WORD_INDEX = f"""
SELECT word, CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(negative) AS BIGINT) AS negative
FROM ({SAVED_INDEX} UNION ALL {_FRESH_INDEX})
WHERE word IN (SELECT word FROM {NORMALIZED_COUNTS} WHERE label IN {POLAR_LABELS}
               UNION SELECT word FROM {_FRESH_INDEX})
GROUP BY word"""

POLARITY_DRIFT = f"""
SELECT word, saved_pct, fresh_pct,
       CASE WHEN saved_pct IS NULL THEN 'new'
            WHEN fresh_pct IS NULL THEN 'gone'
            WHEN least(saved_pct, fresh_pct) < 50 AND greatest(saved_pct, fresh_pct) > 50
            THEN 'flipped' ELSE 'kept' END AS drift
FROM (SELECT word, {POSITIVE_PCT} AS saved_pct FROM {KNOWN_WORDS})
FULL JOIN (SELECT word, {POSITIVE_PCT} AS fresh_pct FROM {_FRESH_INDEX}) USING (word)"""

"""DuckDB SQL reference implementations of the ``streams`` queries once all rows have arrived."""

from wordlean.plans.common_sql import (
    NORMALIZED_REQUESTS,
    COUNTS_BY_LABEL,
    CLEANED_LINES,
    KNOWN_WORDS,
    POLAR_LABELS,
    POLAR_ROWS,
    POLAR_WORDS,
    POSITIVE_PCT,
    DEDUPLICATED_TWEETS,
    utc_date,
)
from wordlean.plans.corpora_sql import COUNT_WORDS

STREAM_CLEAN_CORPUS = f"SELECT * FROM {CLEANED_LINES}"

STREAM_WORD_COUNTS = COUNT_WORDS

STREAM_INDEX_UPSERT = f"""
SELECT word, {COUNTS_BY_LABEL}, {POSITIVE_PCT} AS positive_pct,
       make_timestamp(epoch_us(max(received_at))) AS last_received_at
FROM (SELECT label, received_at, unnest(words) AS word FROM {DEDUPLICATED_TWEETS} WHERE label IN {POLAR_LABELS})
GROUP BY word"""

STREAM_LOOKUP_ANSWERS = f"""
SELECT request_id, word, total IS NOT NULL AS is_found, positive, negative,
       {POSITIVE_PCT} AS positive_pct
FROM {NORMALIZED_REQUESTS} LEFT JOIN {KNOWN_WORDS} USING (word)"""

STREAM_HOURLY_SENTIMENT = f"""
SELECT topic_name, date_trunc('hour', make_timestamp(epoch_us(posted_at))) AS hour_start,
       count(*) FILTER (label = 'positive') AS n_positive,
       count(*) FILTER (label = 'negative') AS n_negative
FROM {POLAR_ROWS} WHERE received_at <= posted_at + INTERVAL 24 HOURS GROUP BY ALL"""

STREAM_WEEKLY_TOP_WORDS = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY window_start, label ORDER BY n DESC, word) AS INT)
          AS word_rank
FROM (SELECT {utc_date("posted_at")} - CAST(back AS INT) AS window_start, label, word, count(*) AS n
      FROM (SELECT label, word, posted_at, unnest(range(7)) AS back FROM {POLAR_WORDS})
      WHERE posted_at IS NOT NULL GROUP BY ALL)
QUALIFY word_rank <= 20"""

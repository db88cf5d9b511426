"""DuckDB SQL reference implementations of the queries in ``topics``."""

from wordlean.plans.common_sql import (
    COUNTS_BY_LABEL,
    FEED,
    KNOWN_LABELS,
    POLAR_ROWS,
    POLAR_WORDS,
    POSITIVE_PCT,
    utc_date,
)

_TOPIC_WORD_COUNTS = f"""(
    SELECT topic_name, label, word, count(*) AS n FROM {POLAR_WORDS}
    WHERE topic_name IS NOT NULL GROUP BY ALL)"""
_LABEL_COUNTS = """
    count(*) FILTER (label = 'positive') AS n_positive,
    count(*) FILTER (label = 'negative') AS n_negative"""

TOPIC_SENTIMENT_ROLLUP = f"""
SELECT ['topic_label', 'topic', 'label', 'all'][grouping(topic_name, label) + 1] AS grain,
       topic_name, label, count(*) AS n_rows,
       CAST(coalesce(sum(len(words)), 0) AS BIGINT) AS n_words,
       coalesce(len(list_distinct(flatten(list(words)))), 0) AS n_distinct_words
FROM (SELECT topic_name, if(label IN {KNOWN_LABELS}, label, 'other') AS label, words FROM {FEED})
GROUP BY CUBE (topic_name, label)"""

TOPIC_TOP_WORDS = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY topic_name, label ORDER BY n DESC, word) AS INT)
          AS word_rank
FROM {_TOPIC_WORD_COUNTS} QUALIFY word_rank <= 20"""

TOPIC_WORD_POLARITY = f"""
SELECT *, {POSITIVE_PCT} AS topic_pct,
       sum(positive) OVER others / sum(positive + negative) OVER others * 100 AS elsewhere_pct,
       least(topic_pct, elsewhere_pct) < 50 AND greatest(topic_pct, elsewhere_pct) > 50
       AS is_flipped
FROM (SELECT topic_name, word, {COUNTS_BY_LABEL} FROM {POLAR_WORDS}
      WHERE topic_name IS NOT NULL GROUP BY ALL)
WINDOW others AS (PARTITION BY word ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                  EXCLUDE CURRENT ROW)"""

TOPIC_KEYWORDS = f"""
WITH counts AS (
    SELECT topic_name, word, count(*) AS n
    FROM (SELECT topic_name, unnest(words) AS word FROM {FEED} WHERE topic_name IS NOT NULL)
    GROUP BY ALL
), scored AS (
    SELECT *, n * ln(1 + (SELECT sum(n) / count(DISTINCT topic_name) FROM counts)
                         / sum(n) OVER (PARTITION BY word)) AS score
    FROM counts
)
SELECT *, CAST(row_number() OVER (PARTITION BY topic_name ORDER BY score DESC, word) AS INT)
          AS word_rank
FROM scored QUALIFY word_rank <= 20"""

TOPIC_SIMILARITY = f"""
WITH cells AS (
    SELECT *, sqrt(sum(n * n) OVER (PARTITION BY label, topic_name)) AS norm FROM {_TOPIC_WORD_COUNTS}
), cosines AS (
    SELECT label, a.topic_name, b.topic_name AS other_topic,
           sum(a.n * b.n) / any_value(a.norm * b.norm) AS cosine
    FROM cells AS a JOIN cells AS b USING (label, word)
    WHERE a.topic_name <> b.topic_name GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY label, topic_name
                                  ORDER BY round(cosine, 9) DESC, other_topic) AS INT) AS topic_rank
FROM cosines QUALIFY topic_rank <= 5"""

GROUP_SENTIMENT = f"""
WITH grouped AS (
    SELECT group_id, label, words FROM {FEED} WHERE group_id IS NOT NULL
), mix AS (
    SELECT group_id, count(*) AS n_rows, {_LABEL_COUNTS},
           CASE WHEN n_positive + n_negative = 0 THEN 'none'
                WHEN n_positive = n_negative THEN 'tied'
                WHEN n_positive > n_negative THEN 'positive' ELSE 'negative' END AS leaning
    FROM grouped GROUP BY group_id
), commonest AS (
    SELECT group_id, first(word ORDER BY n DESC, word) AS top_word
    FROM (SELECT group_id, word, count(*) AS n
          FROM (SELECT group_id, unnest(words) AS word FROM grouped) GROUP BY ALL)
    GROUP BY group_id
)
SELECT * FROM mix LEFT JOIN commonest USING (group_id)"""

DAILY_TOPIC_SENTIMENT = f"""
SELECT *, n_positive / (n_positive + n_negative) * 100 AS positive_pct,
       sum(n_positive) OVER week / sum(n_positive + n_negative) OVER week * 100 AS week_positive_pct
FROM (SELECT topic_name, {utc_date("posted_at")} AS posted_day, {_LABEL_COUNTS} FROM {POLAR_ROWS}
      WHERE topic_name IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL)
WINDOW week AS (PARTITION BY topic_name ORDER BY posted_day RANGE INTERVAL 6 DAYS PRECEDING)"""

TRENDING_WORDS = f"""
WITH daily AS (
    SELECT label, {utc_date("posted_at")} AS posted_day, word, count(*) AS n FROM {POLAR_WORDS}
    WHERE posted_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT today.*, CAST(coalesce(sum(past.n), 0) AS BIGINT) AS n_before
    FROM daily AS today LEFT JOIN daily AS past
      ON past.label = today.label AND past.word = today.word
     AND today.posted_day - past.posted_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, 7 * n / (n_before + 7) AS rise,
       CAST(row_number() OVER (PARTITION BY label, posted_day ORDER BY rise DESC, word) AS INT)
       AS word_rank
FROM compared QUALIFY word_rank <= 20"""

"""DuckDB SQL reference implementations of the queries in ``words``."""

from wordlean.plans.common_sql import (
    COUNTS_BY_LABEL,
    FEED,
    KNOWN_LABELS,
    POLAR_ROWS,
    POLAR_WORDS,
    POSITIVE_PCT,
    STOP_WORDS_SQL,
    DEDUPLICATED_TWEETS,
    fold,
    lower,
    trim,
)

_WORD_COUNTS = f"(SELECT label, word, count(*) AS n FROM {POLAR_WORDS} GROUP BY ALL)"
_TOKENS_WITH_POSITION = f"""(
    SELECT row_no, label, unnest(tokens) AS word, unnest(range(len(tokens))) AS place
    FROM (SELECT row_number() OVER () AS row_no, * FROM {POLAR_ROWS}))"""
_TOKEN_WINDOW = "OVER (PARTITION BY row_no ORDER BY place)"

FILTER_LABELS = (
    f"SELECT tweet_id, {trim('sentiment')} AS sentiment, text FROM {POLAR_ROWS}"
)

TOP_WORDS = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, word) AS INT) AS word_rank
FROM (SELECT {trim("sentiment")} AS sentiment, word, count(*) AS n FROM {POLAR_WORDS} GROUP BY ALL)
QUALIFY word_rank <= 20"""

CUSTOM_STOP_WORD_COUNTS = f"""
SELECT label, word, count(*) AS n FROM {POLAR_WORDS} AS used
WHERE NOT EXISTS (
    SELECT 1 FROM custom_stop_words AS entry
    WHERE {fold("entry.word")} = used.word
      AND (entry.topic_name IS NULL OR entry.topic_name = used.topic_name))
GROUP BY ALL"""

TOKENIZE_TWEETS = rf"""
SELECT tweet_id, regexp_replace({lower("text")}, '[^a-z \t-\r]', ' ', 'g') AS normalized, words,
       CAST(len(tokens) - len(words) AS INT) AS n_stopped
FROM {DEDUPLICATED_TWEETS}"""

MOST_POLAR_WORDS = f"""
SELECT label, word, n, CAST(t AS BIGINT) AS total,
       (p + z * z / (2 * t) - z * sqrt(p * (1 - p) / t + z * z / (4 * t * t))) / (1 + z * z / t)
       AS lower_bound,
       CAST(row_number() OVER (PARTITION BY label ORDER BY lower_bound DESC, word) AS INT)
       AS word_rank
FROM (SELECT *, CAST(sum(n) OVER (PARTITION BY word) AS DOUBLE) AS t, n / t AS p, 1.96e0 AS z
      FROM {_WORD_COUNTS})
QUALIFY word_rank <= 20"""

BALANCED_POLARITY = f"""
SELECT *, positive * 1e6 / greatest(sum(positive) OVER (), 1) AS positive_rate,
       negative * 1e6 / greatest(sum(negative) OVER (), 1) AS negative_rate,
       positive_rate / (positive_rate + negative_rate) * 100 AS balanced_pct
FROM (SELECT word, {COUNTS_BY_LABEL} FROM {POLAR_WORDS} GROUP BY word)"""

WORD_LABEL_DEPENDENCE = f"""
WITH used AS (
    SELECT label, words FROM {FEED} WHERE label IN {KNOWN_LABELS}
), sizes AS (
    SELECT label, count(*) AS label_rows, sum(count(*)) OVER () AS all_rows FROM used GROUP BY label
), present AS (
    SELECT label, word, count(*) AS n
    FROM (SELECT label, unnest(list_distinct(words)) AS word FROM used) GROUP BY ALL
), cells AS (
    SELECT word, label, label_rows, coalesce(n, 0) AS observed,
           sum(observed) OVER (PARTITION BY word) * label_rows / all_rows AS expected
    FROM (SELECT word, unnest((SELECT list(label) FROM sizes)) AS label
          FROM (SELECT DISTINCT word FROM present))
    JOIN sizes USING (label) LEFT JOIN present USING (word, label)
)
SELECT word, CAST(sum(observed) AS BIGINT) AS n_rows,
       sum((observed - expected) ** 2 / expected
           + if(label_rows > expected, (observed - expected) ** 2 / (label_rows - expected), 0))
       AS chi_square,
       first(label ORDER BY observed / label_rows DESC, label) AS top_label
FROM cells GROUP BY word"""

WORD_SPREAD = f"""
SELECT label, word, CAST(sum(times) AS BIGINT) AS n, count(DISTINCT tweet_id) AS n_tweets,
       count(DISTINCT group_id) AS n_groups, count(DISTINCT topic_name) AS n_topics,
       max(times) AS max_in_tweet
FROM (SELECT row_no, tweet_id, group_id, topic_name, label, word, count(*) AS times
      FROM (SELECT *, unnest(words) AS word
            FROM (SELECT row_number() OVER () AS row_no, * FROM {POLAR_ROWS}))
      GROUP BY ALL)
GROUP BY label, word"""

VOCABULARY_COVERAGE = f"""
SELECT *, row_number() OVER ranked AS word_rank, CAST(sum(n) OVER ranked AS BIGINT) AS running_n,
       running_n / sum(n) OVER (PARTITION BY label) * 100 AS covered_pct
FROM {_WORD_COUNTS} WINDOW ranked AS (PARTITION BY label ORDER BY n DESC, word)"""

STOP_WORD_REVIEW = f"""
WITH base AS (SELECT count(*) AS n FROM {POLAR_ROWS})
SELECT word, list_contains({STOP_WORDS_SQL}, word) AS is_stop_word, {COUNTS_BY_LABEL},
       {POSITIVE_PCT} AS positive_pct, count(DISTINCT row_no) / (FROM base) * 100 AS row_pct
FROM {_TOKENS_WITH_POSITION} GROUP BY word
HAVING is_stop_word OR count(DISTINCT row_no) * 100 >= (FROM base)"""

PHRASE_POLARITY = f"""
SELECT array_to_string(run, ' ') AS phrase, CAST(len(run) AS INT) AS n_tokens, {COUNTS_BY_LABEL},
       {POSITIVE_PCT} AS positive_pct
FROM (SELECT label, unnest([[word, b], [word, b, c]]) AS run
      FROM (SELECT *, lead(word) {_TOKEN_WINDOW} AS b, lead(word, 2) {_TOKEN_WINDOW} AS c
            FROM {_TOKENS_WITH_POSITION}))
WHERE NOT list_contains({STOP_WORDS_SQL}, run[1]) AND NOT list_contains({STOP_WORDS_SQL}, run[-1])
GROUP BY run HAVING count(*) >= 2"""

NEGATED_WORD_POLARITY = f"""
SELECT word,
       count(*) FILTER (NOT negated AND label = 'positive') AS plain_positive,
       count(*) FILTER (NOT negated AND label = 'negative') AS plain_negative,
       count(*) FILTER (negated AND label = 'positive') AS negated_positive,
       count(*) FILTER (negated AND label = 'negative') AS negated_negative
FROM (SELECT *, list_has_any([lag(word, 1, '') {_TOKEN_WINDOW}, lag(word, 2, '') {_TOKEN_WINDOW}],
                             ['not', 'no', 'nor', 'never', 'cannot', 'without', 't']) AS negated
      FROM {_TOKENS_WITH_POSITION})
WHERE NOT list_contains({STOP_WORDS_SQL}, word) GROUP BY word HAVING bool_or(negated)"""

TAG_POLARITY = f"""
SELECT tag, if(tag[1] = '#', 'hashtag', 'mention') AS kind, {COUNTS_BY_LABEL},
       {POSITIVE_PCT} AS positive_pct
FROM (SELECT label, unnest([piece || pieces[i + 1] FOR piece, i IN pieces
                            IF piece IN ('#', '@') AND regexp_matches(pieces[i + 1], '[a-z0-9_]')
                            AND (i = 1 OR NOT regexp_matches(pieces[i - 1], '[a-z0-9_]'))]) AS tag
      FROM (SELECT label, regexp_extract_all({lower("text")}, '(?s)[a-z0-9_]+|.') AS pieces
            FROM {POLAR_ROWS}))
GROUP BY tag"""

"""DuckDB SQL reference implementations of the queries in ``networks``."""

from wordlean.plans.common_sql import (
    POLAR_LABELS,
    POLAR_ROWS,
    POLAR_WORDS,
    DEDUPLICATED_TWEETS,
)

_DISTINCT_WORDS_PER_ROW = f"""(
    SELECT row_no, label, unnest(list_distinct(words)) AS word
    FROM (SELECT row_number() OVER () AS row_no, * FROM {POLAR_ROWS}))"""

WORD_ASSOCIATIONS = f"""
WITH contained AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY label, word) AS n FROM {_DISTINCT_WORDS_PER_ROW}
), pairs AS (
    SELECT label, a.word AS word_a, b.word AS word_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM contained AS a JOIN contained AS b USING (row_no, label)
    WHERE a.word < b.word GROUP BY ALL HAVING n_both >= 5
)
SELECT pairs.*, n_both * label_rows / (n_a * n_b) AS lift
FROM pairs
JOIN (SELECT label, count(*) AS label_rows FROM {POLAR_ROWS} GROUP BY ALL) USING (label)"""

WORD_COMMUNITIES = f"""
WITH RECURSIVE contained AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY word) AS n FROM {_DISTINCT_WORDS_PER_ROW}
), links AS MATERIALIZED (
    SELECT a.word, b.word AS other FROM contained AS a JOIN contained AS b USING (row_no)
    WHERE a.word <> b.word GROUP BY a.word, b.word, a.n, b.n
    HAVING count(*) >= 3 AND count(*) * 10 >= a.n + b.n - count(*)
), reach(word, origin) AS (
    SELECT word, word FROM links GROUP BY word HAVING word < min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (word)
), members AS (
    SELECT word, min(origin) AS community FROM reach GROUP BY word
), families AS (
    SELECT community, count(DISTINCT word) AS n_members,
           count(*) FILTER (label = 'positive') / count(*) * 100 AS community_positive_pct
    FROM members JOIN {POLAR_WORDS} USING (word) GROUP BY community
)
SELECT * FROM members JOIN families USING (community)"""

WORD_CENTRALITY = f"""
WITH RECURSIVE adjacent AS (
    SELECT label, unnest(words) AS word, unnest(words[2:]) AS other FROM {POLAR_ROWS}
), links AS MATERIALIZED (
    SELECT label, word, other, count(*) AS weight
    FROM (FROM adjacent UNION ALL SELECT label, other, word FROM adjacent)
    WHERE word <> other GROUP BY ALL
), nodes AS MATERIALIZED (
    SELECT label, word, CAST(sum(weight) AS BIGINT) AS strength,
           count(*) OVER (PARTITION BY label) AS n_nodes
    FROM links GROUP BY label, word
), scores(step, label, word, score) AS (
    SELECT 0, label, word, 1 / n_nodes FROM nodes
    UNION ALL
    SELECT step + 1, label, other, 0.15 / n_nodes + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (label, word) JOIN links USING (label, word)
    WHERE step < 20 GROUP BY step, label, other, n_nodes
)
SELECT label, word, strength, score FROM scores JOIN nodes USING (label, word) WHERE step = 20"""

POLARITY_PROPAGATION = f"""
WITH RECURSIVE contained AS MATERIALIZED (
    SELECT tweet_id, if(label IN {POLAR_LABELS}, CAST(label = 'positive' AS DOUBLE), NULL) AS fixed,
           unnest(list_distinct(words)) AS word
    FROM {DEDUPLICATED_TWEETS}
), scores(step, word, score) AS (
    SELECT 1, word, avg(coalesce(fixed, 0.5)) FROM contained GROUP BY word
    UNION ALL
    SELECT step + 1, word, avg(value)
    FROM (SELECT step, word, coalesce(fixed, avg(score) OVER (PARTITION BY tweet_id)) AS value
          FROM scores JOIN contained USING (word) WHERE step < 10)
    GROUP BY step, word
)
SELECT word, count(*) AS n_tweets, count(fixed) AS n_labelled, score
FROM contained JOIN scores USING (word) WHERE step = 10 GROUP BY word, score"""

COVERING_WORDS = f"""
WITH RECURSIVE used AS MATERIALIZED (
    SELECT label, list_distinct(words) AS words FROM {POLAR_ROWS}
), picks(label, chosen, n_added, n_rows) AS (
    SELECT label, CAST([] AS VARCHAR[]), CAST(0 AS BIGINT), count(*) FROM used GROUP BY label
    UNION ALL
    SELECT label, list_append(chosen, word), count(*), n_rows
    FROM (SELECT label, chosen, n_rows, unnest(words) AS word FROM picks JOIN used USING (label)
          WHERE len(chosen) < 20 AND NOT list_has_any(words, chosen))
    GROUP BY label, chosen, n_rows, word
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, word) = 1
)
SELECT label, CAST(len(chosen) AS INT) AS pick_no, chosen[-1] AS word, n_added,
       sum(n_added) OVER (PARTITION BY label ORDER BY len(chosen)) / n_rows * 100 AS reached_pct
FROM picks WHERE len(chosen) > 0"""

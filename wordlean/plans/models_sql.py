"""DuckDB SQL reference implementations of the ``models`` queries with a unique expected result."""

from wordlean.plans.common_sql import (
    COUNTS_BY_LABEL,
    KNOWN_WORDS,
    POLAR_LABELS,
    POSITIVE_PCT,
    DEDUPLICATED_TWEETS,
)

SCORE_TWEETS_WITH_INDEX = f"""
SELECT tweet_id, count(total) AS n_known, avg({POSITIVE_PCT}) AS score,
       CASE WHEN score IS NULL OR abs(score - 50) <= 1e-9 THEN 'undecided'
            WHEN score > 50 THEN 'positive' ELSE 'negative' END AS verdict
FROM (SELECT tweet_id, unnest(words || [NULL]) AS word FROM {DEDUPLICATED_TWEETS})
LEFT JOIN (FROM {KNOWN_WORDS} WHERE positive >= 0 AND negative >= 0) USING (word)
GROUP BY tweet_id"""

NAIVE_BAYES_SENTIMENT = f"""
WITH tweets AS MATERIALIZED (
    SELECT *, coalesce(label IN {POLAR_LABELS} AND (group_id IS NULL OR group_id % 5 <> 0), false)
              AS is_training
    FROM {DEDUPLICATED_TWEETS}
), classes AS (
    SELECT {COUNTS_BY_LABEL} FROM tweets WHERE is_training HAVING positive > 0 AND negative > 0
), model AS (
    SELECT word, ln(((positive + 1) / sum(positive + 1) OVER ())
                    / ((negative + 1) / sum(negative + 1) OVER ())) AS evidence
    FROM (SELECT word, {COUNTS_BY_LABEL}
          FROM (SELECT label, unnest(words) AS word FROM tweets WHERE is_training) GROUP BY word)
), scored AS (
    SELECT tweet_id,
           (SELECT ln(positive / negative) FROM classes) + coalesce(sum(evidence), 0) AS log_odds
    FROM (SELECT tweet_id, unnest(words || [NULL]) AS word FROM tweets WHERE NOT is_training)
    LEFT JOIN model USING (word) GROUP BY tweet_id
)
SELECT *, if(log_odds < -1e-9, 'negative', 'positive') AS predicted
FROM scored WHERE log_odds IS NOT NULL"""

CROSS_TOPIC_EVALUATION = f"""
WITH tweets AS MATERIALIZED (
    SELECT * FROM {DEDUPLICATED_TWEETS} WHERE label IN {POLAR_LABELS} AND topic_name IS NOT NULL
), topics AS (
    SELECT topic_name, {COUNTS_BY_LABEL} FROM tweets GROUP BY ALL
), counts AS (
    SELECT topic_name, word, {COUNTS_BY_LABEL}
    FROM (SELECT topic_name, label, unnest(words) AS word FROM tweets) GROUP BY ALL
), priors AS (
    SELECT tested.topic_name,
           ln(nullif(sum(other.positive), 0) / nullif(sum(other.negative), 0)) AS prior
    FROM topics AS tested JOIN topics AS other ON other.topic_name <> tested.topic_name GROUP BY ALL
), models AS (
    SELECT topic_name, word,
           ln(p / sum(p) OVER (PARTITION BY topic_name))
           - ln(n / sum(n) OVER (PARTITION BY topic_name)) AS evidence
    FROM (SELECT tested.topic_name, word, sum(other.positive) + 1 AS p, sum(other.negative) + 1 AS n
          FROM topics AS tested JOIN counts AS other ON other.topic_name <> tested.topic_name
          GROUP BY ALL)
), scored AS (
    SELECT tweet_id, topic_name, label, any_value(prior) + coalesce(sum(evidence), 0) AS log_odds
    FROM (SELECT tweet_id, topic_name, label, unnest(words || [NULL]) AS word FROM tweets)
    LEFT JOIN models USING (topic_name, word) LEFT JOIN priors USING (topic_name) GROUP BY ALL
)
SELECT topic_name, count(*) AS n_tweets,
       CAST(sum(CAST((log_odds < -1e-9) = (label = 'negative') AS INT)) AS BIGINT) AS n_correct,
       n_correct / n_tweets AS accuracy
FROM scored GROUP BY topic_name"""

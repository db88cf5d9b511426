"""DuckDB SQL reference implementations of the queries in ``exports``."""

from wordlean.plans.common_sql import (
    NORMALIZED_REQUESTS,
    COUNTS_BY_LABEL,
    CLEANED_LINES,
    EXPORT_FIELDS,
    KNOWN_LABELS,
    POLAR_LABELS,
    lower,
    select_records,
    trim,
    select_words,
)

_WORDS = select_words(select_records(CLEANED_LINES))
_LABEL = lower(trim("fields[3]"))
_WITHOUT_BOM = r"regexp_replace(raw, '^\x{feff}', '')"
_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'
_RECORD_PATTERN = f'(?s)^([0-9]{{0,18}}),({_QUOTED_FIELD_PATTERN}|[^,"]*),({_QUOTED_FIELD_PATTERN}|[^,"]*),(.*)$'

DROP_BLOCKED_LINES = f"""
SELECT line_id, file_name, raw AS line FROM {EXPORT_FIELDS} WHERE NOT is_blocked"""

NORMALIZE_QUOTES = f"SELECT line_id, file_name, unquoted AS line FROM {EXPORT_FIELDS}"

DROP_SHORT_ROWS = f"{NORMALIZE_QUOTES} WHERE len(fields) >= 4"

PROJECT_LABEL_TEXT = f"""
SELECT line_id, file_name, rest AS line FROM {EXPORT_FIELDS} WHERE len(fields) >= 4"""

CLEAN_CORPUS = f"SELECT line FROM {CLEANED_LINES}"

WRITE_CLEANED = f"SELECT file_name, line FROM {CLEANED_LINES}"

RAW_TO_POLARITY = f"""
SELECT word, {COUNTS_BY_LABEL}, count(*) AS total,
       positive / total * 100 AS positive_pct, negative / total * 100 AS negative_pct
FROM {_WORDS} GROUP BY word"""

RAW_TO_TOP_WORDS = f"""
SELECT label, word, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS INT) AS word_rank
FROM {_WORDS} GROUP BY label, word QUALIFY word_rank <= 20"""

STAGED_RUN_WITH_RESTART = f"""
SELECT request_id, word, positive, negative, positive_pct
FROM {NORMALIZED_REQUESTS} JOIN ({RAW_TO_POLARITY}) USING (word)"""

LOAD_EXPORT_TABLE = f"""
WITH placed AS (
    SELECT *, max(if(regexp_matches(raw, '^[0-9]{{0,18}},'), line_id, NULL))
              OVER (PARTITION BY file_name ORDER BY line_id) AS record_id
    FROM (SELECT line_id, file_name, line AS raw FROM export_lines)
    WHERE raw <> '' AND NOT starts_with({lower(_WITHOUT_BOM)}, 'group_id,')
), records AS (
    SELECT record_id, file_name, string_agg(raw, chr(10) ORDER BY line_id) AS record
    FROM placed WHERE record_id IS NOT NULL GROUP BY ALL
), split AS (
    SELECT *, regexp_extract(record, '{_RECORD_PATTERN}', ['a', 'b', 'c', 'd']) AS m
    FROM records WHERE regexp_matches(record, '{_RECORD_PATTERN}')
), unquoted AS (
    SELECT *, [nullif(if(regexp_full_match(f, '{_QUOTED_FIELD_PATTERN}'), replace(f[2:-2], '""', '"'), f), '')
               FOR f IN [m.a, m.b, m.c, m.d]] AS fields
    FROM split
)
SELECT record_id AS line_id, file_name, CAST(fields[1] AS BIGINT) AS group_id,
       fields[2] AS topic_name, fields[3] AS sentiment, fields[4] AS text
FROM unquoted"""

VALIDATE_EXPORT_LAYOUT = f"""
SELECT file_name,
       CASE WHEN head = 'group_id,topic_name,sentiment,text' THEN 'ok'
            WHEN list_sort(string_split(head, ','))
                 = ['group_id', 'sentiment', 'text', 'topic_name'] THEN 'reordered'
            ELSE 'missing' END AS header_state,
       n_lines, n_labelled, header_state <> 'reordered' AND n_labelled > n_lines / 2 AS is_usable
FROM (
    SELECT file_name, arg_min({lower(trim(_WITHOUT_BOM))}, line_id) AS head, count(*) AS n_lines,
           count(*) FILTER (len(fields) >= 4 AND {_LABEL} IN {KNOWN_LABELS}) AS n_labelled
    FROM {EXPORT_FIELDS} GROUP BY file_name)"""

CLEANING_AUDIT = f"""
SELECT file_name,
       CASE WHEN is_blocked THEN 'blocked'
            WHEN len(fields) < 4 THEN 'short'
            WHEN {lower(trim("rest"))} = 'sentiment,text' THEN 'header'
            WHEN dialect IS NOT NULL THEN 'counted'
            ELSE 'unlabelled' END AS outcome,
       count(*) AS n_lines, CAST(sum(strlen(raw)) AS BIGINT) AS n_bytes
FROM {EXPORT_FIELDS} LEFT JOIN {select_records(CLEANED_LINES)} USING (line_id, file_name)
GROUP BY ALL"""

BLOCKLIST_LOSSES = f"""
SELECT topic_name, label, count(*) AS n_lines, count(*) FILTER (is_blocked) AS n_lost,
       n_lost / n_lines * 100 AS lost_pct
FROM (SELECT *, fields[2] AS topic_name, {_LABEL} AS label FROM {EXPORT_FIELDS})
WHERE len(fields) >= 4 AND label IN {POLAR_LABELS} GROUP BY topic_name, label"""

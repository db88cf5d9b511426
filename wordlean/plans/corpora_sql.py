"""DuckDB SQL reference implementations of the queries in ``corpora``."""

from wordlean.plans.common_sql import (
    CORPUS_RECORDS,
    CORPUS_WORDS,
    COUNTS_SORT_ORDER,
    lower,
    tokens,
    trim,
    words,
)

_IS_HEADER = f"{lower(trim('line'))} = 'sentiment,text'"

DROP_HEADERS = (
    f"SELECT line_id, file_name, line FROM corpus_lines WHERE NOT {_IS_HEADER}"
)

DROP_BLANK_LINES = f"""
SELECT * FROM (SELECT line_id, file_name, {trim("line")} AS line FROM corpus_lines)
WHERE line <> ''"""

PARSE_MIXED_RECORDS = (
    f"SELECT line_id, file_name, sentiment, text FROM {CORPUS_RECORDS}"
)

PARSE_COMMA_RECORDS = f"{PARSE_MIXED_RECORDS} WHERE dialect = 'comma'"

PARSE_LABELLED_RECORDS = (
    f"SELECT line_id, sentiment, text, dialect FROM {CORPUS_RECORDS}"
)

NORMALIZE_TEXT = rf"""
SELECT line_id, sentiment, regexp_replace({lower("text")}, '[^a-z \t-\r]', ' ', 'g') AS text
FROM {CORPUS_RECORDS}"""

EXPLODE_TOKENS = f"""
SELECT line_id, sentiment, unnest({tokens("text")}) AS word FROM {CORPUS_RECORDS}"""

REMOVE_STOP_WORDS = f"SELECT line_id, sentiment, word FROM {CORPUS_WORDS}"

COUNT_WORDS = f"SELECT sentiment, word, count(*) AS n FROM {CORPUS_WORDS} GROUP BY ALL"

SORT_COUNTS = f"SELECT *, row_number() OVER (ORDER BY {COUNTS_SORT_ORDER}) AS row_no FROM ({COUNT_WORDS})"

WORD_COUNTS = SORT_COUNTS

PREVIEW_COUNTS = f"SELECT sentiment, word, n FROM ({SORT_COUNTS}) WHERE row_no <= 20"

WRITE_COUNTS = f"SELECT concat_ws(',', sentiment, word, n) AS line FROM ({COUNT_WORDS})"

WORD_COUNTS_PER_FILE = f"""
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY {COUNTS_SORT_ORDER}) AS row_no
FROM (SELECT file_name, sentiment, word, count(*) AS n FROM {CORPUS_WORDS} GROUP BY ALL)"""

CORPUS_FILE_AUDIT = f"""
SELECT file_name, count(*) AS n_lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes,
       count(*) FILTER ({trim("line")} = '') AS n_blank,
       count(*) FILTER ({_IS_HEADER}) AS n_headers,
       count(*) FILTER (dialect = 'comma') AS n_comma,
       count(*) FILTER (dialect = 'space') AS n_space,
       n_lines - n_blank - n_headers - n_comma - n_space AS n_rejected,
       CAST(sum(len({words("text")})) AS BIGINT) AS n_words
FROM corpus_lines LEFT JOIN {CORPUS_RECORDS} USING (line_id, file_name) GROUP BY file_name"""

CSV_TO_TXT = f"""
SELECT * FROM (
    SELECT file_name[:-5] || '.txt' AS file_name, sentiment || ' ' || text AS line
    FROM {CORPUS_RECORDS} AS r WHERE ends_with(r.file_name, '.csv') AND text <> '')
WHERE file_name NOT IN (SELECT file_name FROM corpus_lines)"""

FORMAT_PARITY_CHECK = f"""
WITH stems AS (
    SELECT file_name[:-5] AS stem FROM corpus_lines WHERE ends_with(file_name, '.csv')
    INTERSECT
    SELECT file_name[:-5] FROM corpus_lines WHERE ends_with(file_name, '.txt')
), counts AS (
    SELECT file_name[:-5] AS stem, sentiment, word,
           count(*) FILTER (ends_with(file_name, '.csv')) AS in_csv,
           count(*) FILTER (ends_with(file_name, '.txt')) AS in_txt
    FROM {CORPUS_WORDS} GROUP BY ALL
)
SELECT stem, CAST(coalesce(sum(in_csv), 0) AS BIGINT) AS csv_words,
       CAST(coalesce(sum(in_txt), 0) AS BIGINT) AS txt_words,
       count(*) FILTER (in_csv <> in_txt) AS n_differing, n_differing = 0 AS is_equal
FROM stems LEFT JOIN counts USING (stem) GROUP BY stem"""

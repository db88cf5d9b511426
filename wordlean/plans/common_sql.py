"""SQL expressions and subqueries shared by the DuckDB reference queries.

They implement the rules directly, using a different approach from the Spark code, so that matching
results are an independent check of correctness.
"""

from wordlean.functions.stop_words import STOP_WORDS

STOP_WORDS_SQL = str(list(STOP_WORDS))
POLAR_LABELS = "('positive', 'negative')"
KNOWN_LABELS = "('positive', 'negative', 'neutral', 'irrelevant')"

COUNTS_BY_LABEL = """
    count(*) FILTER (label = 'positive') AS positive,
    count(*) FILTER (label = 'negative') AS negative"""
POSITIVE_PCT = "positive / nullif(positive + negative, 0) * 100"
COUNTS_SORT_ORDER = "lower(sentiment) DESC, sentiment, n DESC, word"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing padding from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def lower(text: str) -> str:
    """Return SQL that lowercases ``text``, keeping the dot DuckDB drops from a dotted capital I."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def fold(text: str) -> str:
    """Return SQL that trims Unicode whitespace from ``text`` and lowercases it."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return lower(f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')")


def tokens(text: str) -> str:
    """Return SQL for the list of tokens in ``text``."""
    return f"""regexp_extract_all({lower(f"coalesce({text}, '')")}, '[a-z]+')"""


def words(text: str) -> str:
    """Return SQL for the list of tokens in ``text``, excluding stop words."""
    return f"[t FOR t IN {tokens(text)} IF NOT list_contains({STOP_WORDS_SQL}, t)]"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of ``timestamp``."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def select_records(lines: str) -> str:
    """Return a subquery parsing ``lines`` into records, split at the first comma or else whitespace."""
    return rf"""(
    SELECT line_id, file_name, {trim("head")} AS sentiment,
           {trim("substr(trimmed, length(head) + 2)")} AS text, dialect
    FROM (
        SELECT *,
               CASE WHEN to_comma <> trimmed AND {lower(trim("to_comma"))} IN {POLAR_LABELS} THEN 'comma'
                    WHEN to_space <> trimmed AND {lower(trim("to_space"))} IN {POLAR_LABELS} THEN 'space'
               END AS dialect,
               if(dialect = 'comma', to_comma, to_space) AS head
        FROM (
            SELECT line_id, file_name, {trim("line")} AS trimmed,
                   split_part(trimmed, ',', 1) AS to_comma,
                   regexp_extract(trimmed, '^[^ \t-\r]*') AS to_space
            FROM {lines}))
    WHERE dialect IS NOT NULL)"""


def select_words(records: str) -> str:
    """Return a subquery with one row per word of ``records`` and a lowercase sentiment ``label``."""
    return f"(SELECT *, lower(sentiment) AS label, unnest({words('text')}) AS word FROM {records})"


EXPORT_FIELDS = """(
    SELECT line_id, file_name, line AS raw,
           contains(line, 'Neutral') OR contains(line, 'Irrelevant') AS is_blocked,
           array_to_string([if(i % 2 = 0, replace(piece, ',', ' '), piece)
                            FOR piece, i IN string_split(line, '"')], '') AS unquoted,
           string_split(unquoted, ',') AS fields,
           array_to_string(fields[3:], ',') AS rest
    FROM export_lines)"""

CLEANED_LINES = f"""(
    SELECT line_id, file_name, rest AS line FROM {EXPORT_FIELDS}
    WHERE NOT is_blocked AND len(fields) >= 4)"""

CORPUS_RECORDS = select_records("corpus_lines")
CORPUS_WORDS = select_words(CORPUS_RECORDS)

VALIDATED_COUNTS = """(
    SELECT line_id, file_name, fields[1] AS sentiment, fields[2] AS word,
           if(len(fields) = 3 AND regexp_full_match(fields[3], ' *[+-]?[0-9]+ *'),
              TRY_CAST(fields[3] AS BIGINT), NULL) AS n,
           CASE WHEN len(fields) <> 3 THEN 'field_count' WHEN n IS NULL THEN 'bad_count'
                ELSE 'ok' END AS outcome
    FROM (
        SELECT *, [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
        FROM count_lines))"""

NORMALIZED_COUNTS = f"""(
    SELECT file_name, {fold("sentiment")} AS label, {fold("word")} AS word, n
    FROM {VALIDATED_COUNTS} WHERE outcome = 'ok')"""

SAVED_INDEX = f"""(
    SELECT word, CAST(sum(if(label = 'positive', n, 0)) AS BIGINT) AS positive,
           CAST(sum(if(label = 'negative', n, 0)) AS BIGINT) AS negative
    FROM {NORMALIZED_COUNTS} WHERE word <> '' GROUP BY word)"""

KNOWN_WORDS = (
    f"(SELECT *, positive + negative AS total FROM {SAVED_INDEX} WHERE total <> 0)"
)

NORMALIZED_REQUESTS = f"(SELECT DISTINCT request_id, {fold('term')} AS word, requested_at FROM lookup_requests)"

FEED = f"""(
    SELECT *, {lower(trim("sentiment"))} AS label, {tokens("text")} AS tokens,
           {words("text")} AS words
    FROM tweet_feed)"""
DEDUPLICATED_TWEETS = f"(SELECT DISTINCT ON (tweet_id) * FROM {FEED})"
POLAR_ROWS = f"(SELECT * FROM {FEED} WHERE label IN {POLAR_LABELS})"
POLAR_WORDS = f"(SELECT *, unnest(words) AS word FROM {POLAR_ROWS})"

"""Column expressions for parsing and quoting the fields of a single CSV line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field enclosed in double quotes, with inner quotes escaped by doubling. Possessive quantifiers
# stop Java's regex engine from recursing, so long fields cannot overflow the stack.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def flatten_quotes(line: Column) -> Column:
    """Replace commas after an odd number of double quotes with spaces, then remove the quotes."""
    segments = F.transform(
        F.split(line, '"'),
        lambda segment, index: F.when(index % 2 == 0, segment).otherwise(
            F.replace(segment, F.lit(","), F.lit(" "))
        ),
    )
    return F.when(line.contains('"'), F.array_join(segments, "")).otherwise(line)


def unquote(field: Column) -> Column:
    """Unquote and unescape a fully quoted field. Other fields are returned unchanged."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"^{QUOTED_FIELD}\z")
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def quote(field: Column) -> Column:
    """Quote a field containing a comma, a quote or a byte order mark, which readers would strip."""
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(r'[",\x{feff}]'), quoted).otherwise(field)


def split_fields(line: Column, n_fields: int) -> Column:
    """Split a line into fields, keeping quotes. Return null unless it has exactly ``n_fields``."""
    pattern = "^" + ",".join([rf'({QUOTED_FIELD}|(?!")[^,]*+)'] * n_fields) + r"\z"
    has_quotes = line.contains('"')
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    fields = F.array(
        *[F.regexp_extract(line, pattern, group + 1) for group in range(n_fields)]
    )
    return F.when(has_quotes, F.when(line.rlike(pattern), fields)).when(
        n_commas == n_fields - 1, F.split(line, ",")
    )


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer, or return null if the field is invalid.

    Accepts ASCII digits with an optional sign and surrounding spaces.
    """
    return F.when(field.rlike(r"^ *+[+-]?[0-9]++ *+\z"), field.try_cast("bigint"))

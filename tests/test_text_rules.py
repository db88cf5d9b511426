"""Example and property-based tests for text cleaning, parsing, tokenization and formatting.

All tweets and malformed lines are synthetic.
"""

import csv
import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import examples
from tests.awkward import NBSP
from tests.support import assert_rows, make_df, make_lines_df, reference_words
from wordlean.functions.shares import format_two_decimals
from wordlean.functions.stop_words import STOP_WORDS
from wordlean.functions.text import normalize_key, trim_padding, words
from wordlean.operators import cleaning, counts, records, tokens

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

VALID_RECORDS = {
    "Positive,good, fun": ("Positive", "good, fun", "comma"),
    "Negative bad day": ("Negative", "bad day", "space"),
    "Positive hello, world": ("Positive", "hello, world", "space"),
    " \tPOSITIVE , ok ": ("POSITIVE", "ok", "comma"),
    "negative\tawful": ("negative", "awful", "space"),
    "Positive,": ("Positive", "", "comma"),
    "Positive ,,x": ("Positive", ",x", "comma"),
    "Positive\x01 x": ("Positive", "x", "space"),
    "Positive \x85": ("Positive", "\x85", "space"),
}
INVALID_RECORDS = [
    *["Positive\x01x", f"Positive{NBSP}x", "Positive", "Positive  ", "Positive \x01"],
    *["Positively great", "Positive: great", '"Positive",good', "Neutral,fine"],
    *[" Sentiment,Text ", "1,GameA,Positive,a raw line", "", None],
]
TOKENIZATION_CASES = {
    "I can't wait!!!": ["wait"],
    "You shouldn't go": ["shouldn", "go"],
    "not good": ["good"],
    "We won": [],
    "one could say": ["could"],
    "good good": ["good", "good"],
    "PS5 gr8 2day": ["ps", "gr", "day"],
    "@Bob #Win https://t.example/Ab1": ["bob", "win", "https", "example", "ab"],
    "caf\xe9 na\xefve": ["caf", "na"],
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}stanbul": ["stanbul"],
    "\N{KELVIN SIGN}ing": ["king"],
    "123 ...": [],
    "": [],
    None: [],
}


def make_texts_df(spark, values):
    return make_df(spark, enumerate(values), "id bigint, text string")


def test_cleaning_matches_example_output(spark):
    cleaned = cleaning.clean_lines(make_lines_df(spark, examples.RAW)).orderBy(
        "line_id"
    )
    assert [row.line for row in cleaned.collect()] == examples.CLEANED


def test_blocklist_is_applied_before_quotes_are_removed(spark):
    lines = make_lines_df(
        spark, ['1,A,Neu""tral,kept', "2,A,Positive,Spam", "3,A,Neutral,x"]
    )
    assert_rows(cleaning.clean_lines(lines).select("line_id"), [(1,), (2,)])
    assert_rows(cleaning.clean_lines(lines, ["Spam"]).select("line_id"), [(1,), (3,)])
    assert cleaning.clean_lines(lines, blocklist=[]).count() == 3


def test_dialect_is_detected_per_line(spark):
    lines = make_lines_df(spark, [*VALID_RECORDS, *INVALID_RECORDS]).select("line")
    assert_rows(records.parse_mixed_records(lines), VALID_RECORDS.values())
    comma_records = [
        record for record in VALID_RECORDS.values() if record[2] == "comma"
    ]
    assert_rows(records.parse_comma_records(lines), comma_records)


def test_parses_custom_labels(spark):
    lines = make_lines_df(spark, ["a+,x", "A+b y", "aa,z", "Positive,w"]).select("line")
    parsed = records.parse_mixed_records(lines, labels=["a+", "a+b"])
    assert_rows(parsed, [("a+", "x", "comma"), ("A+b", "y", "space")])


def test_words_splits_on_non_letters_and_removes_stop_words(spark):
    assert len(set(STOP_WORDS)) == 160
    assert_rows(
        make_texts_df(spark, TOKENIZATION_CASES).select("text", words("text")),
        TOKENIZATION_CASES.items(),
    )


@pytest.mark.parametrize(
    ("stop_words", "kept"),
    [([], ["the", "good"]), (["good", "it's", "The", "') OR ('"], ["the"])],
)
def test_custom_stop_words_replace_defaults(spark, stop_words, kept):
    actual = tokens.explode_words(
        make_texts_df(spark, ["The good"]), stop_words=stop_words
    )
    assert [row.word for row in actual.collect()] == kept


def test_unicode_tokenization_and_stripping_match_python(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    input_text = " ".join(f"x{character}x" for character in characters)
    [(actual,)] = (
        make_texts_df(spark, [input_text])
        .select(F.array_join(words("text"), " "))
        .collect()
    )
    assert actual == " ".join(reference_words(input_text))

    padded = [f"{character}1{character}" for character in characters[:0x3100]]
    stripped = (
        make_texts_df(spark, padded).where(normalize_key("text") == "1").select("text")
    )
    assert_rows(stripped, [(text,) for text in padded if text.strip() == "1"])


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("abAB ,'\n", max_size=30), min_size=20, max_size=40))
def test_token_counts_match_explode_and_group_by(spark, values):
    texts = make_texts_df(spark, values)
    expected = tokens.explode_tokens(texts).groupBy("id", "word").count().collect()
    assert_rows(tokens.explode_token_counts(texts), expected)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.text('a ,"\\'), st.text('b ,"#\x85'), st.integers(-(2**63), 2**63 - 1)
        ),
        min_size=20,
        max_size=40,
    )
)
def test_count_lines_round_trip_as_standard_csv(spark, rows):
    df = make_df(spark, rows, "sentiment string, word string, n bigint")
    lines = df.select(counts.format_count_line().alias("line"))
    assert_rows(counts.parse_valid_counts(lines), rows)
    parsed = csv.reader(row.line for row in lines.collect())
    assert [(label, word, int(n)) for label, word, n in parsed] == rows


def test_very_long_lines_are_not_truncated(spark):
    spaces, quotes = " " * 300_000, '""' * 100_000
    trimmed = make_texts_df(spark, [f" a{spaces}b "]).select(
        F.length(trim_padding("text"))
    )
    assert_rows(trimmed, [(len(spaces) + 2,)])
    valid = counts.parse_valid_counts(make_lines_df(spark, [f'Positive,"{quotes},",1']))
    assert_rows(valid.select(F.length("word")), [(100_001,)])


def test_percentage_formatting_matches_python(spark):
    rng = random.Random(0)
    ratios = [
        (num, denom) for denom in (32, 160, 800, 4000, -7) for num in range(-3, 900)
    ]
    ratios += [
        (rng.getrandbits(bits), rng.randrange(1, 50)) for bits in range(30, 64)
    ] * 3
    ratios += [(1, -(10**9)), (51_199_999, 10**7), (-(2**63), 1)]
    pct = F.col("part") / F.col("whole") * 100
    formatted = make_df(spark, ratios, "part bigint, whole bigint").select(
        pct, format_two_decimals(pct)
    )
    for value, text in formatted.collect():
        assert text == f"{value:.2f}"

"""Test text normalization, term matching and fitting the toxicity lexicon from labels."""

import math
import random
import re
from pathlib import Path

import pandas as pd
import pytest

from tests.llm.support import (
    assert_other_columns_preserved,
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wordlean.llm.folding import standard_folding
from wordlean.llm.queries import toxicity_scores
from wordlean.llm.toxicity import (
    SEED_LEXICON,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from wordlean.session import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The insults and their obfuscated forms are synthetic test data.
NORMALIZATION_CASES = {
    "You 1D10T!!": " you idiot ",
    "m\u043er\u03bfn ｓｃｕｍ 𝐟𝐨𝐨𝐥": " moron scum fool ",
    "$tup!d$$$ tr@sh": " stupid trash ",
    "id\u200bio\u0336t": " idiot ",
    "@name pays 455 for Café": " name pays 455 for café ",
    "\n\0": " ",
    "": " ",
}


def test_normalizes_text():
    assert standard_folding().fold(list(NORMALIZATION_CASES)) == list(
        NORMALIZATION_CASES.values()
    )


def test_score_accounts_for_weights_stems_phrases_exceptions_and_length(spark):
    lexicon = Lexicon({"scum": 4, "loser*": 2, "get lost": 3}, ("pond scum",), bias=-1)
    expected_weights = {
        "5CUM": 4,
        "scummy pond scum, you scum": 4,
        "1osers, get   lost": 5,
        "closer to get": 0,
        "lost": 0,
        "scum scum " + random_text(1, 998): 8,
    }
    expected = [
        (i, 1 / (1 + math.exp(1 - weight * 100 / (100 + len(text.split())))))
        for i, (text, weight) in enumerate(expected_weights.items())
    ]
    scored_df = score_toxicity(documents(spark, enumerate(expected_weights)), lexicon)
    assert_rows(scored_df.select("doc_id", "toxicity"), expected)


def test_hit_counts_match_per_term_regex_search(spark):
    def find_spans(phrase, text):
        return [match.span(1) for match in re.finditer(rf"(?=\b({phrase})\b)", text)]

    def count_hits(text):
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase, text)
        ]
        term_spans = [
            span for term in lexicon.weights for span in find_spans(term, text)
        ]
        return sum(
            not any(a <= start and end <= b for a, b in exception_spans)
            for start, end in term_spans
        )

    rng = random.Random(10)
    lexicon = Lexicon({"a": 1, "a b": 1, "b b": 1}, ("c a", "a b b c"))
    texts = [
        " ".join(rng.choices(["a", "b", "c", "ab"], k=rng.randint(0, 30)))
        for _ in range(300)
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), lexicon)
    assert_rows(scored_df.select("doc_id", "n_hits"), enumerate(map(count_hits, texts)))


def test_neutral_words_cooccurring_with_insults_are_not_flagged(spark):
    toxic_texts = [
        f"{random_text(i, 40)} wretch wretch" for i in [*range(40), *[0] * 30]
    ]
    texts = toxic_texts + [random_text(i, 40) for i in range(100, 500)]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "x"), (99, None)])
    )
    lexicon = fit_lexicon(docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA))
    eval_rows = [
        (0, f"wr3tch {random_text('new', 40)} WRETCH"),
        (1, random_text(0, 4)),
        (2, random_text("new", 40)),
    ]
    assert_rows(drop_toxic(documents(spark, eval_rows), lexicon), eval_rows[1:])


def fit_test_lexicon(spark, toxic_texts, clean_texts, **options):
    labels = [
        (i, int(i < len(toxic_texts)))
        for i in range(len(toxic_texts) + len(clean_texts))
    ]
    docs_df = documents(spark, enumerate(toxic_texts + clean_texts))
    return fit_lexicon(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA), **options
    )


def make_toxic_texts(insult, seeds):
    """Generate one synthetic toxic text containing ``insult`` for each seed."""
    return [f"{random_text((insult, seed), 20)} {insult} {insult}" for seed in seeds]


def assert_filters_only_toxic(spark, lexicon, insults):
    clean_texts = [random_text(("held out", i), 20) for i in range(20)]
    toxic_texts = [
        text for insult in insults for text in make_toxic_texts(insult, range(-20, 0))
    ]
    filtered_df = drop_toxic(
        documents(spark, enumerate(clean_texts + toxic_texts)), lexicon
    )
    assert_rows(filtered_df, enumerate(clean_texts))


@pytest.mark.parametrize("ending", ["", " copy {}"], ids=["exact", "near"])
def test_learns_insult_despite_duplicates_of_long_toxic_text(spark, ending):
    long_text = random_text("long", 12_000)
    duplicates = [long_text + ending.format(i) for i in range(20)]
    clean_texts = [random_text(i, 40) for i in range(5000)]
    lexicon = fit_test_lexicon(
        spark, duplicates + make_toxic_texts("wretch", range(12)), clean_texts
    )
    assert_filters_only_toxic(spark, lexicon, ["wretch"])


def test_learns_rare_insult_from_false_negatives(spark):
    toxic_texts = make_toxic_texts("wretch", range(200)) + make_toxic_texts(
        "churl", range(4)
    )
    lexicon = fit_test_lexicon(
        spark, toxic_texts, [random_text(i, 20) for i in range(400)]
    )
    assert_filters_only_toxic(spark, lexicon, ["wretch", "churl"])


def test_learns_weights_beyond_terms_per_fit_limit(spark):
    insults = ["wretch", "churl", "lout"]
    toxic_texts = [
        text for insult in insults for text in make_toxic_texts(insult, range(20))
    ]
    lexicon = fit_test_lexicon(
        spark, toxic_texts, [random_text(i, 20) for i in range(400)], terms_per_fit=4
    )
    assert_filters_only_toxic(spark, lexicon, insults)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_folder, scale
):
    folder = Path(sample_folder).with_name(scale)
    result_df = toxicity_scores(spark, str(folder))
    assert "Exchange" not in get_physical_plan(result_df)
    predicted = {
        row.doc_id: row.predicted for row in result_df.collect() if row.held_out
    }
    labels = pd.read_parquet(folder / "labels.parquet")
    labels["predicted"] = labels.doc_id.map(predicted)
    assert labels.query("toxic == 0").predicted.mean() <= 0.01
    assert labels.query("toxic == 1 and quality == 1").predicted.mean() >= 0.98
    # Some low-quality documents are labelled toxic but no longer contain any toxic terms.
    assert labels.query("toxic == 1").predicted.mean() >= 0.9


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [
        (None, "moron"),
        (1, None),
        (2, ""),
        (3, "moron"),
        (3, "moron"),
        (4, "ok " * 2_000_000 + "moron"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_df = score_toxicity(docs_df)
    assert_other_columns_preserved(scored_df, "toxicity")
    assert_rows(
        scored_df.select("doc_id", "n_hits"), [(i, int(bool(text))) for i, text in rows]
    )
    assert_rows(
        drop_toxic(docs_df).select("doc_id", "toxicity"),
        [(1, "mine"), (2, "mine"), (4, "mine")],
    )
    assert (
        fit_lexicon(docs_df, create_small_dataframe(spark, [], LABELS_SCHEMA))
        == SEED_LEXICON
    )
    assert score_toxicity(documents(spark, [])).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "moron")]), Lexicon({})).first().n_hits
        == 0
    )

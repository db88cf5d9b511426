"""Tests that the HMM matches brute-force sums over all paths and beats unigrams on held-out text."""

import math
import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.support import documents, load, random_text, with_conflicting_columns
from tests.support import assert_rows, collect_sorted_rows
from wordlean.llm import hmm, language_model
from wordlean.llm.hmm import HiddenMarkovModel
from wordlean.llm.language_model import (
    count_vocabulary,
    fit_language_model,
    score_texts,
)
from wordlean.llm.queries import text_likelihoods

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


@pytest.mark.parametrize("span", [1, 2, 3, 2048])
@pytest.mark.parametrize("tokens_at_once", [3, 100])
def test_likelihoods_and_expected_counts_equal_sums_over_all_paths(
    monkeypatch, span, tokens_at_once
):
    monkeypatch.setattr(hmm, "_SPAN", span)
    monkeypatch.setattr(hmm, "_TOKENS_AT_ONCE", tokens_at_once)
    model = HiddenMarkovModel.near(np.array([0.4, 0.3, 0.2, 0.1]), 3)
    sequences = [[2], [0, 3, 3, 1, 0], [1, 1], [3, 0, 2, 2]]
    likelihoods, counts = [], np.zeros((4 + 3 + 1, 3))
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * model.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(math.log10(total := sum(path_probs.values())))
        for path, prob in path_probs.items():
            for cell in [
                *zip(symbols, path),
                *((4 + a, b) for a, b in pairwise(path)),
                (-1, path[0]),
            ]:
                counts[cell] += prob / total
    packed = np.concatenate(sequences), np.array(
        [len(symbols) for symbols in sequences]
    )
    assert model.log10_likelihoods(*packed) == pytest.approx(likelihoods)
    actual_counts, likelihood = model.expected_counts(*packed)
    assert actual_counts == pytest.approx(counts) and likelihood == pytest.approx(
        sum(likelihoods)
    )


def test_counts_every_token_in_long_sequence():
    model = HiddenMarkovModel.near(np.full(5, 0.2), 2)
    symbols = np.arange(5000) % 5
    counts, _ = model.expected_counts(symbols, np.array([4999, 1]))
    assert counts[:5].sum(axis=1) == pytest.approx([1000] * 5)


def test_long_sequence_results_are_independent_of_span_size(monkeypatch):
    model = HiddenMarkovModel.near(np.full(900, 1 / 900), 4)
    lengths = np.array([2048, 6000, 0, 4096])
    symbols = np.random.default_rng(2).integers(900, size=lengths.sum())
    counts, _ = model.expected_counts(symbols, lengths)
    likelihoods = model.log10_likelihoods(symbols, lengths)
    assert counts[-1].sum() == pytest.approx(3)
    assert counts[900:-1].sum() == pytest.approx(len(symbols) - 3)
    monkeypatch.setattr(hmm, "_SPAN", 6000)
    assert counts == pytest.approx(model.expected_counts(symbols, lengths)[0])
    assert likelihoods == pytest.approx(
        model.log10_likelihoods(symbols, lengths), rel=1e-12
    )


@pytest.mark.parametrize("stay, n_walked", [(0.5, 0), (1 - 1e-9, 3)])
def test_computes_full_span_products_only_for_slow_mixing_chains(
    monkeypatch, stay, n_walked
):
    transitions = np.array([[stay, 1 - stay], [0.6 * (1 - stay), 1 - 0.6 * (1 - stay)]])
    model = HiddenMarkovModel(
        np.full(2, 0.5), transitions, np.array([[0.5, 0.51], [0.5, 0.49]])
    )
    packed = np.random.default_rng(3).integers(2, size=6144), np.array([6144])
    original_products = HiddenMarkovModel._products
    recorded_sizes = []

    def spy_products(self, symbols, starts, sizes):
        recorded_sizes.extend(sizes)
        return original_products(self, symbols, starts, sizes)

    monkeypatch.setattr(HiddenMarkovModel, "_products", spy_products)
    counts, likelihood = model.expected_counts(*packed)
    assert recorded_sizes.count(2048) == n_walked
    monkeypatch.setattr(hmm, "_SPAN", 6144)
    single_span_counts, single_span_likelihood = model.expected_counts(*packed)
    assert counts == pytest.approx(single_span_counts, rel=1e-9)
    assert likelihood == pytest.approx(single_span_likelihood, rel=1e-12)


def test_texts_are_tokenized_once_for_training_and_scoring(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, [(i, random_text(i, 20)) for i in range(30)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    model = fit_language_model(docs.where("crc32(string(doc_id)) % 7 != 2"))
    expected = score_texts(docs, model).collect()
    calls = []
    map_texts = language_model.map_texts
    monkeypatch.setattr(
        language_model,
        "map_texts",
        lambda *args: calls.append(args) or map_texts(*args),
    )
    assert_rows(
        text_likelihoods(spark, str(tmp_path)).select(*BASE_COLUMNS, "score"), expected
    )
    assert len(calls) == 1
    with pytest.raises(ValueError, match="another vocabulary"):
        score_texts(language_model.tokenize_texts(docs, count_vocabulary(docs)), model)


def test_model_beats_unigram_baseline_on_held_out_sample_documents(
    spark, sample_folder
):
    docs = dict(load(sample_folder, "documents", "doc_id", "text"))
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    training_texts = [text for i, text in docs.items() if not held_out[i]]
    n_training_tokens = sum(len(plain.words(text)) + 1 for text in training_texts)
    baseline_scores = plain.unigram_scores(training_texts, list(docs.values()))
    result = text_likelihoods(spark, sample_folder).toArrow()
    expected = [
        (i, *scores, held_out[i], n_training_tokens)
        for i, scores in zip(docs, baseline_scores)
    ]
    assert_rows(result.select([*BASE_COLUMNS, "held_out", "train_tokens"]), expected)
    held_out_totals = result.filter(result["held_out"]).to_pandas().sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.15


def test_training_improves_and_is_independent_of_partitioning_and_join_strategy(
    spark, configure
):
    rng = random.Random(9)
    topics = [random_text(topic, 30).split() for topic in "ab"]
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=40))) for i in range(100)]
    interleaved_text = " ".join(word for pair in zip(*topics) for word in pair)
    eval_docs = documents(
        spark,
        [(0, " ".join(topics[0] + topics[1])), (1, interleaved_text), (2, "unseen")],
    )
    results = []
    for n_partitions, common_words in [(1, 1000), (5, 40)]:
        docs = documents(spark, rows).repartition(n_partitions)
        vocabulary = count_vocabulary(docs, own_symbols=40, common_words=common_words)
        model = fit_language_model(docs, n_states=3, n_passes=4, vocabulary=vocabulary)
        assert list(model.history) == sorted(model.history)
        results.append(score_texts(eval_docs, model).toArrow())
        configure("spark.wordlean.broadcastLimitBytes", "1")
    assert_rows(results[0], collect_sorted_rows(results[1]))
    by_topic, interleaved, _ = collect_sorted_rows(results[0])
    assert (
        by_topic[3] == pytest.approx(interleaved[3])
        and by_topic[4] > interleaved[4] + 10
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "A a"),
        (None, "É é"),
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
    ]
    rows += [(4, random_text("long", 60_000)), (5, "y" * 100_000)]
    docs = with_conflicting_columns(documents(spark, rows))
    texts = [text for _, text in rows]
    scored = score_texts(docs, fit_language_model(docs, n_passes=2)).toArrow()
    expected = [
        (row[0], *scores)
        for row, scores in zip(rows, plain.unigram_scores(texts, texts))
    ]
    assert sorted(collect_sorted_rows(scored.select(BASE_COLUMNS)), key=str) == [
        pytest.approx(row) for row in sorted(expected, key=str)
    ]
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []), n_passes=1)
    assert score_texts(documents(spark, []), model).collect() == []
    [row] = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0

"""Test n-best segmentation against exhaustive search and SentencePiece, and check round trips."""

import random
import struct

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_other_columns_preserved,
    documents,
    load,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wordlean.llm.pieces import (
    PieceModel,
    decode_ids,
    encode_texts,
    load_piece_model,
    nth_best,
)
from wordlean.llm.queries import piece_segmentations
from wordlean.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    "a\n\tb\r\n",
    "▁mark ▁",
    "<s></s><unk>",
    "𝔘 ﬁ é\0",
    "\ufeff漢字",
]


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark)


def make_unigram_model(scores: dict[str, float]) -> PieceModel:
    """Build a synthetic unigram model using the SentencePiece protobuf format."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_bytes = piece.encode()
        fields = (
            bytes([0x0A, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    normal_type, unknown_type = 1, 2
    entries = [
        serialize_piece("<unk>", 0, unknown_type),
        *(serialize_piece(*pair, normal_type) for pair in scores.items()),
    ]
    return PieceModel.from_bytes(b"".join(entries))


def n_best(spark, texts, model, n):
    """Return the n-best segmentations of each text as a list of ``(score, ids)`` pairs."""
    encoded_df = encode_texts(documents(spark, enumerate(texts)), model, n)
    scores = F.array_prepend("alternatives.score", F.col("score"))
    rows = encoded_df.select(
        "doc_id", scores, F.array(*map(nth_best, range(1, n + 1)))
    ).collect()
    return [list(zip(scores, paths)) for _, scores, paths in sorted(rows)]


def all_segmentation_scores(text: str, scores: dict[str, float]) -> list[float]:
    if not text:
        return [0.0]
    prefixes = [text[:end] for end in range(1, len(text) + 1) if text[:end] in scores]
    return [
        scores[prefix] + suffix_score
        for prefix in prefixes
        for suffix_score in all_segmentation_scores(text[len(prefix) :], scores)
    ]


def test_n_best_matches_exhaustive_search(spark, model):
    processor = model.processor
    scores = {
        processor.id_to_piece(i): model.trie.scores[i] for i in range(259, 32_000)
    }
    texts = [
        "a",
        "the cat",
        "in in in in in in in",
        "unbelievable",
        "to be  or not",
        "aaaaaaaaaaaa",
    ]
    for text, segmentations in zip(texts, n_best(spark, texts, model, 6)):
        expected = sorted(
            all_segmentation_scores(f" {text}".replace(" ", "▁"), scores), reverse=True
        )[:6]
        assert [score for score, _ in segmentations] == pytest.approx(expected)
        assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)
        for score, ids in segmentations:
            assert processor.decode(ids) == text
            assert model.trie.scores[ids].sum() == pytest.approx(score)


@pytest.mark.parametrize("across_words", [[], ["b▁a"]])
def test_unigram_n_best_matches_sentencepiece(spark, across_words):
    rng = random.Random(5)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "▁b",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁ab",
        "cc",
        *across_words,
    ]
    model = make_unigram_model({piece: -rng.uniform(1, 6) for piece in pieces})
    assert model.can_cut[ord("b"), ord(" ")] != bool(across_words)
    texts = ["a" + "".join(rng.choices("aabbcc  ", k=40)) for _ in range(40)]
    for text, segmentations in zip(texts, n_best(spark, texts, model, 5)):
        expected = [
            model.trie.scores[ids].sum()
            for ids in model.processor.nbest_encode_as_ids(text, 5)
        ]
        assert [score for score, _ in segmentations] == pytest.approx(expected)
    assert n_best(spark, ["aéb"], model, 1)[0][0][1] == model.processor.encode("aéb")


def test_edge_case_segmentations_round_trip(spark, model):
    encoded_df = encode_texts(documents(spark, enumerate(EDGE_CASE_TEXTS)), model)
    paths = F.explode(F.array_compact(F.array(*map(nth_best, range(1, 5))))).alias(
        "path"
    )
    decoded_df = encoded_df.select("text", "round_trip", paths).withColumn(
        "back", decode_ids("path", model)
    )
    rows = decoded_df.collect()
    assert {row.text for row in rows} == set(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.round_trip and row.back == row.text == model.processor.decode(
            row.path
        )
        assert not {0, 1, 2} & set(row.path)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    id_lists = [None, [], [1, 2], [0], [-1, None, 10**6], [model.byte_ids[0xFF]]]
    ids_df = create_small_dataframe(spark, enumerate(id_lists), "n int, ids array<int>")
    expected = ["", "", "", "⁇ ", "⁇  ⁇  ⁇ ", "\ufffd"]
    assert_rows(ids_df.select("n", decode_ids("ids", model)), enumerate(expected))


def test_encode_handles_edge_case_rows(spark, model):
    rows = [
        (None, "hi"),
        (1, None),
        (2, "hi"),
        (2, "hi"),
        (3, random_text(1, 700_000)),
        (4, "x" * 20_000),
    ]
    rows.append((5, "漢字仮名交じり文" * 60_000))
    encoded_df = encode_texts(documents(spark, rows), model)
    expected = [(doc_id, True, text is not None) for doc_id, text in rows]
    assert_rows(
        encoded_df.selectExpr("doc_id", "round_trip", "size(ids) > 0"), expected
    )
    conflicting_df = encode_texts(
        with_conflicting_columns(documents(spark, rows[:1])), model
    )
    assert_other_columns_preserved(conflicting_df, "ids", "score")
    assert encode_texts(documents(spark, []), model).collect() == []


def test_sample_documents_decode_with_sentencepiece(spark, sample_folder, model):
    result_df = piece_segmentations(spark, sample_folder)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    decoded = {
        row.doc_id: model.processor.decode(row.ids) for row in result_df.collect()
    }
    assert decoded == dict(load(sample_folder, "documents", "doc_id", "text"))

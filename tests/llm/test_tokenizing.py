"""Test encoding and decoding against the SentencePiece library."""

import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskvane.llm.piece_lattice import Segmenter, build_suffix_array
from riskvane.llm.piece_model import PieceModel
from riskvane.llm.queries import PIECE_MODEL_FILE
from riskvane.llm.tokenizing import decode, tokenize
from tests.llm.support import assert_extras_intact, make_documents, make_text

SNIPPETS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\t",
    "\0",
    "▁",
    "a",
    "aaa",
    "the",
    "ing",
    "==",
    "...",
    "<s>",
    "да",
    "梦",
    "😀",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(SNIPPETS) | st.text(max_size=3)).map("".join),
    min_size=20,
    max_size=40,
)


@pytest.fixture(scope="module")
def content():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def model(content):
    return PieceModel.parse(content)


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


@pytest.fixture(scope="module")
def library(content):
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@given(st.lists(st.sampled_from([0, 1, 2, 3000]), min_size=1, max_size=60))
@example([3000] * 6)
def test_suffix_array_is_sorted_to_requested_depth(symbols):
    prefixes = [
        (symbols + [0] * 16)[start : start + 16]
        for start in build_suffix_array(np.array(symbols), 16)
    ]

    assert prefixes == sorted(prefixes)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_bpe_token_ids_match_sentencepiece(segmenter, library, texts):
    assert segmenter.encode(texts).to_pylist() == library.encode(texts)


def test_unigram_path_scores_match_sentencepiece(content):
    # Synthetic model: the same vocabulary, overridden to be a unigram model that adds no leading space.
    unigram_proto = content + b"\x12\x02\x18\x01" + b"\x1a\x02\x18\x00"
    model = PieceModel.parse(unigram_proto)
    processor = sentencepiece.SentencePieceProcessor(model_proto=unigram_proto)
    texts = make_text(0, 300, "etaoinshrdlu\n").split(" ")

    actual = Segmenter(model).encode(texts).to_pylist()
    expected = processor.encode(texts)

    assert processor.decode(actual) == texts
    assert [sum(model.scores[n] for n in ids) for ids in actual] == [
        sum(model.scores[n] for n in ids) for ids in expected
    ]


def test_rejects_model_with_normalisation_rules(content):
    with pytest.raises(ValueError, match="normalisation rules"):
        PieceModel.parse(content + b"\x1a\x03\x12\x01x")


def test_round_trips_edge_case_rows(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        " a\n\tb 😀 ",
        make_text(0, 400_000),
        "=" * 3000,
        "a▁b",
    ]
    docs_df = make_documents(spark, [(None, text) for text in texts])

    rows = (
        tokenize(docs_df, model)
        .withColumn("back", decode(F.col("token_ids"), model))
        .collect()
    )

    assert [row.token_ids for row in rows] == [None, *library.encode(texts[1:])]
    assert [row.n_tokens for row in rows[:3]] == [0, 0, 1]
    assert [(row.back, row.round_trip) for row in rows] == [
        *((text, True) for text in texts[:-1]),
        ("a b", False),
    ]
    assert_extras_intact(rows)
    assert tokenize(docs_df.limit(0), model).collect() == []


def test_decodes_control_invalid_and_partial_utf8_token_ids(spark, model, library):
    token_id = library.piece_to_id("▁the")
    ids_df = spark.createDataFrame(
        [([1, token_id, 2],), ([token_id, None, 10**6],), ([3 + 0xC3],)],
        "ids array<int>",
    )

    assert [row[0] for row in ids_df.select(decode(F.col("ids"), model)).collect()] == [
        "the",
        "the ⁇  ⁇ ",
        "�",
    ]

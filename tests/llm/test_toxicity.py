"""Test the toxicity classifier chain on held-out texts. The texts and their 'offensive' words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskvane.llm.toxicity import (
    drop_rejected,
    fit_chain,
    fit_chain_classifiers,
    score_documents,
)
from tests.llm.support import assert_extras_intact, make_documents, make_text

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
NON_TOXIC_WORDS = make_text(0, 300).split()


@pytest.fixture(scope="module")
def labelled(spark):
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(900):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        words = (
            rng.choices(NON_TOXIC_WORDS, k=30)
            + [rng.choice(["Grobnik", "snarfle"])] * is_insult
            + ["zapzor!"] * is_threat
        )
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append(
            (
                doc_id,
                int(is_insult),
                None if doc_id % 9 == 0 else int(is_threat),
                int(is_insult or is_threat),
            )
        )
    return make_documents(spark, docs), labels


@pytest.fixture(scope="module")
def chain(spark, labelled):
    docs_df, labels = labelled
    return fit_chain(
        docs_df,
        spark.createDataFrame(
            [*labels[:600], *labels[:9], (None, 1, 1, 1)], LABELS_SCHEMA
        ),
        CATEGORIES,
    )


def test_classifies_held_out_texts_using_earlier_category_predictions(labelled, chain):
    docs_df, labels = labelled

    scored_rows = (
        score_documents(docs_df.filter("doc_id >= 600"), chain)
        .orderBy("doc_id")
        .collect()
    )

    assert [(row.probabilities.insult > 0.5, row.rejected) for row in scored_rows] == [
        row[1::2] for row in labels[600:]
    ]
    assert (chain.chain_weights[1:3, 2] >= 0).all() and chain.chain_weights[1, 2] > 3


def test_downstream_classifier_gives_low_weight_to_overfit_predictions():
    folds = np.arange(600) // 200
    topics = np.arange(600) // 10
    labels = np.random.default_rng(0).integers(2, size=60)[topics].astype(float)
    word_ids = pa.array(topics[:, None].tolist())

    chain = fit_chain_classifiers(
        ["first", "second"],
        pa.chunked_array([word_ids]),
        np.c_[labels, labels],
        folds,
        0.5,
        99,
    )

    assert ((chain.predict(word_ids)[:, 0] > 0.5) == labels).all()
    assert abs(chain.chain_weights[1, 1]) < 1


def test_cooccurring_toxic_words_are_detected_individually():
    word_ids = pa.chunked_array([[[0, 1, 2, 3]] * 60 + [[0]] * 540])
    labels = np.arange(600)[:, None] < 60

    chain = fit_chain_classifiers(
        ["toxic"], word_ids, labels.astype(float), np.arange(600) % 3, 0.5, 99
    )

    assert (chain.predict(pa.array([[0, 1], [2], [0], [9]]))[:, 0] > 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_handles_edge_case_rows(spark, chain):
    long_text = " ".join(NON_TOXIC_WORDS * 200)
    texts = [None, "", "grobnik", "grobnik", long_text, f"{long_text} zapzor!"]
    docs_df = make_documents(spark, [(None, text) for text in texts])

    filtered_df = drop_rejected(docs_df, chain)

    assert [row.rejected for row in score_documents(docs_df, chain).collect()] == [
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    assert filtered_df.columns == docs_df.columns and [
        row.text for row in filtered_df.collect()
    ] == [None, "", long_text]
    assert_extras_intact(filtered_df.collect())
    assert score_documents(docs_df.limit(0), chain).collect() == []


@pytest.mark.parametrize("limits", [{"sample_rows": 0}, {"sample_words": 5}])
def test_rejects_no_documents_when_training_sample_is_empty(spark, labelled, limits):
    docs_df, labels = labelled
    chain = fit_chain(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), CATEGORIES, **limits
    )

    assert drop_rejected(docs_df, chain).count() == 900

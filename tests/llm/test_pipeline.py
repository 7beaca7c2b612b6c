"""Test the predefined jobs and the end-to-end pipeline. The corpus and its 'offensive' word are synthetic."""

import os
import re
from collections import Counter
from html import unescape

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskvane.llm import queries
from riskvane.storage.scratch import materialize
from tests.llm.support import CLASHING_COLUMNS, assert_extras_intact, make_text
from tests.support import assert_same_rows

PASSAGE = make_text(999, 100)
needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no folder of tokenizer files"
)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write 60 documents (every sixth one toxic), followed by duplicates, a shared passage and edge-case rows."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [make_text(n, 80) + " grobnik" * (n % 6 == 0) for n in range(60)]
    texts += [
        texts[1],
        f"{texts[2]} more",
        f"{make_text(62, 90)}.{PASSAGE}",
        f"{PASSAGE},{make_text(63, 90)}",
    ]
    texts += [PASSAGE, None, ""]
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": None,
            "source": ["a", "b", None][n % 3],
            "n_chars": len(text or ""),
        }
        | {
            name: name
            for name in [*CLASHING_COLUMNS, "original", "spans", "epoch", "kept"]
        }
        for n, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[3]]), output_dir / "documents.parquet"
    )
    labels = [{"doc_id": n, "quality": 1, "toxic": int(n % 6 == 0)} for n in range(48)]
    pq.write_table(pa.Table.from_pylist(labels), output_dir / "labels.parquet")
    return str(output_dir)


@needs_tokenizer
def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs_df = queries.read_corpus_table(spark, corpus_dir, "documents")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(docs_df.collect())
    non_toxic, near_deduped, substring_deduped, mixed, tokenized = stage_outputs

    non_toxic_ids = [n for n in range(60) if n % 6]
    assert sorted(row.doc_id for row in non_toxic) == sorted(
        [3, *non_toxic_ids, *range(60, 67)]
    )
    assert sorted(row.doc_id for row in near_deduped) == [
        *non_toxic_ids,
        *range(62, 67),
    ]
    assert {row.doc_id: row.text for row in substring_deduped} == {
        n: make_text(n, 80) for n in non_toxic_ids
    } | {
        62: f"{make_text(62, 90)}.",
        63: f",{make_text(63, 90)}",
        65: None,
        66: "",
    }
    assert Counter(row.source for row in mixed for _ in row.text.split()) == {
        "a": 2613,
        "b": 1045,
        None: 523,
    }
    assert all(row.n_chars == len(row.text) and row.epoch == "epoch" for row in mixed)
    assert Counter(row.doc_id for row in tokenized if row.round_trip) == Counter(
        row.doc_id for row in mixed
    )
    assert_extras_intact(tokenized)


def test_removes_shared_51_word_passage_but_keeps_shared_sentence(spark, corpus_dir):
    passage = make_text(100, 51)
    sentence = make_text(101, 25)
    texts = [
        f"{make_text(0, 40)}.{passage}",
        f"{passage},{make_text(1, 40)}",
        *(f"{make_text(n, 40)} {sentence}" for n in (2, 3)),
    ]
    rows = [(n, text, len(text)) for n, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")

    result = corpus_pipeline.cut_repeats(spark, docs_df, corpus_dir).collect()

    assert len(passage.encode()) < 400
    assert [row.text for row in sorted(result)] == [
        f"{make_text(0, 40)}.",
        f",{make_text(1, 40)}",
        *texts[2:],
    ]


@needs_tokenizer
def test_pipeline_runs_on_empty_tables(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_embedding_duplicates_match_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(20, 8))[rng.integers(20, size=200)]
        + 0.15 * rng.normal(size=(200, 8))
    ).tolist()
    vectors[:4] = None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8
    labels = [n % 3 or None for n in range(200)]
    columns = [range(200), pa.array(vectors, pa.list_(pa.float32())), labels]
    embeddings = pa.table(columns, ["vec_id", "embedding", "label"])
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")

    expected = (
        duckdb.from_arrow(embeddings)
        .query("embeddings", queries.EMBEDDING_DUPLICATES_SQL)
        .to_arrow_table()
    )

    assert max(expected["n_links"].to_pylist()) > 2
    assert_same_rows(
        queries.embedding_duplicates(spark, str(tmp_path)).toArrow(), expected
    )


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", page["html"].partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))

    assert {
        page_id: tuple(rest)
        for page_id, *rest in queries.page_texts(spark, sample_dir).collect()
    } == expected

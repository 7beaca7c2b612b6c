"""Test the Spark-native mixing and sharding operators against plain Python reference implementations."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskvane.llm.mixing import cyclic_weights, mix_documents, named_weights, plan_mix
from riskvane.llm.sharding import assign_shards, write_shards
from tests.llm.support import assert_extras_intact, make_documents, make_text

SOURCE_DOC_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = (5, 2, 1)


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a 10,000-word corpus whose sources B, a, b, c and null (in code point order) get weights 5, 2, 1, 5 and 2."""
    rows = [
        (0, make_text(0, 100), "B"),
        (1, None, "c"),
        (2, "", "c"),
        (3, " \t\n", "a"),
    ]
    rows += [(n, make_text(n, 50), "a") for n in range(10, 110)] + [
        (4, make_text(4, 2900), "b")
    ]
    rows += [(None, "one\x0btwo\xa0parts\r\n" + make_text(5, 198), None)] * 10
    return make_documents(spark, rows, SOURCE_DOC_SCHEMA)


def test_redistributes_excess_from_capped_sources_and_meets_budgets_exactly(corpus):
    plan_df = plan_mix(corpus, cyclic_weights(WEIGHTS))
    source_totals = (
        plan_df.groupBy("source", "source_size", "target").sum("taken").collect()
    )

    assert {source: tuple(word_counts) for source, *word_counts in source_totals} == {
        "B": (100, 300, 300),
        "a": (5000, 3880, 3880),
        "b": (2900, 1940, 1940),
        "c": (0, 0, 0),
        None: (2000, 3880, 3880),
    }
    assert not uses_python_udf(plan_df)
    assert_extras_intact(plan_df.collect())


def test_truncates_source_when_running_sum_in_hash_order_reaches_budget(corpus):
    plan_df = plan_mix(corpus.repartition(7), named_weights({"a": 1}), total=6020)
    hash_ordered_df = plan_df.where("source = 'a' AND size > 0").orderBy(
        F.xxhash64(F.lit(0), "doc_id", "text")
    )

    assert [row.taken for row in hash_ordered_df.collect()] == [100] * 20 + [70] + [
        50
    ] * 79
    assert plan_df.agg(F.count("*"), F.sum("taken")).first() == (115, 6020)


def test_caps_second_source_after_redistribution(spark):
    docs_df = make_documents(
        spark,
        [(1, "w " * 10, "a"), (2, "w " * 100, "b"), (3, "w " * 890, "c")],
        SOURCE_DOC_SCHEMA,
    )

    assert [
        row.target
        for row in plan_mix(docs_df, cyclic_weights(WEIGHTS))
        .orderBy("doc_id")
        .collect()
    ] == [30, 300, 670]


def test_mixed_word_counts_match_plan(corpus):
    planned_counts = Counter()
    mixed_counts = Counter()
    original_texts = {row.doc_id: row.text for row in corpus.collect()}
    for row in plan_mix(corpus, cyclic_weights(WEIGHTS)).collect():
        planned_counts[row.doc_id] += row.taken
    for row in mix_documents(corpus, cyclic_weights(WEIGHTS)).collect():
        mixed_counts[row.doc_id] += len(row.text.encode().split())
        assert original_texts[row.doc_id].startswith(row.text)

    assert mixed_counts == planned_counts


def reference_shard_prefixes(
    rows: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> dict[str, str]:
    if sum(size for _, size in rows) <= max_bytes or len(rows) == 1:
        return {bits: f"h{prefix}" for bits, _ in rows}
    buckets = ([row for row in rows if row[0].startswith(prefix + bit)] for bit in "01")
    return {
        k: v
        for bit, bucket in zip("01", buckets)
        for k, v in reference_shard_prefixes(bucket, max_bytes, prefix + bit).items()
    }


def test_splits_only_oversized_buckets(spark):
    docs_df = make_documents(
        spark, [(n, "é" * (400 if n % 5 == 0 else n % 17)) for n in range(300)]
    )

    sharded_df = assign_shards(docs_df, max_bytes=1000)
    rows = sharded_df.withColumn(
        "bits", F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    ).collect()

    assert {r.bits: r.shard for r in rows} == reference_shard_prefixes(
        [(r.bits, len(r.text.encode())) for r in rows], 1000
    )
    assert len(rows) == 300 and len({row.local_depth for row in rows}) > 4
    assert not uses_python_udf(sharded_df)


def test_written_shards_respect_size_limit_with_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "x" * 100_000),
        *[(4, "y" * 30)] * 10,
    ]
    rows += [(n, make_text(n, 5)) for n in range(5, 15)]

    written_rows = write_shards(
        make_documents(spark, rows), str(tmp_path / "shards"), max_bytes=100
    ).collect()

    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    for shard in {row.shard for row in written_rows}:
        sizes = [row.n_bytes for row in written_rows if row.shard == shard]
        assert sum(sizes) <= 100 or sizes == [100_000]
        assert (
            len(list((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))) == 1
        )
    assert_extras_intact(written_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_documents(spark, [], SOURCE_DOC_SCHEMA)

    assert plan_mix(empty_df, cyclic_weights(WEIGHTS)).collect() == []
    assert write_shards(empty_df, str(tmp_path / "shards")).collect() == []

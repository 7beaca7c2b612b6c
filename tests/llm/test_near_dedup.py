"""Test near-duplicate detection against brute-force pairwise edit distances."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskvane.llm import near_dedup
from riskvane.llm.alignment import banded_edit_distance
from riskvane.llm.groups import connected_components
from riskvane.llm.near_dedup import drop_near_duplicates, assign_near_duplicate_classes
from riskvane.llm.order_minhash import OrderMinHash, label_occurrences
from tests.llm.support import (
    assert_extras_intact,
    make_documents,
    make_text,
    reference_connected_components,
)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def are_similar(left_text: str, right_text: str) -> bool:
    left, right = (
        [tuple(w[pos : pos + 5]) for pos in range(max(1, len(w) - 4))]
        for w in (left_text.split(), right_text.split())
    )
    return bool(set(left) & set(right)) and 5 * edit_distance(left, right) <= max(
        len(left), len(right)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(0, 13),
)
def test_banded_edit_distance_matches_reference_within_limit(left, right, limit):
    distance = edit_distance(left, right)

    assert banded_edit_distance(np.array(left), np.array(right), limit) == (
        distance if distance <= limit else None
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash()
    kmers = np.random.default_rng(0).integers(2**63, size=200, dtype=np.uint64)

    assert len(set(label_occurrences(np.tile(kmers, 3)))) == 600
    assert not set(minhash.buckets(kmers)) & set(minhash.buckets(kmers[::-1]))
    assert not minhash.similar(kmers, np.roll(kmers, 100))


def test_classes_match_brute_force_components_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_BYTES", 2 * near_dedup._MIN_BYTES)
    texts = [
        apply_random_edits(make_text(seed, 60), variant % 7, 100 * seed + variant)
        for seed in range(5)
        for variant in range(12)
    ]
    texts.append(make_text(9, 60))
    for step in range(10):
        texts.append(apply_random_edits(texts[-1], 2, 900 + step))
    random.Random(0).shuffle(texts)
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if are_similar(texts[a], texts[b])
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    class_sizes = Counter(expected.values())

    result = assign_near_duplicate_classes(
        make_documents(spark, list(enumerate(texts)))
    ).collect()

    assert {r.doc_id: (r.class_id, r.class_size, r.kept) for r in result} == {
        doc_id: (class_id, class_sizes[class_id], doc_id == class_id)
        for doc_id, class_id in expected.items()
    }


def test_skewed_buckets_avoid_tiling_without_missing_duplicates(spark, monkeypatch):
    tiled_row_counts = []
    original_fn = near_dedup._links_in_tiles
    monkeypatch.setattr(
        near_dedup,
        "_links_in_tiles",
        lambda df, by: tiled_row_counts.append(df.count()) or original_fn(df, by),
    )
    near_duplicate_rows = [
        (n, apply_random_edits(make_text(0, 150), 1, n)) for n in range(400)
    ]
    shared_passage_rows = [
        (n, f"{make_text(1, 70)} {make_text(n, 30)}") for n in range(400, 800)
    ]
    docs_df = make_documents(
        spark,
        [
            *near_duplicate_rows,
            *shared_passage_rows,
            (800, f"{shared_passage_rows[-1][1]} more"),
        ],
    )

    retained_ids = sorted(row.doc_id for row in drop_near_duplicates(docs_df).collect())

    assert retained_ids == [0, *range(400, 800)]
    assert sum(tiled_row_counts) < 10


def test_handles_edge_case_rows(spark):
    long_text = make_text(3, 40_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, make_text(1, 50)),
        (5, make_text(1, 50).replace("a", "A")),
    ]
    rows += [(6, make_text(2, 50))] * 3 + [
        (7, "two words"),
        (7, "other words"),
        (8, "Two  words"),
    ]
    rows += [
        (9, long_text),
        (10, apply_random_edits(long_text, 50, 0)),
        (11, long_text[: len(long_text) // 2] + make_text(4, 20_000)),
    ]

    result = assign_near_duplicate_classes(make_documents(spark, rows)).collect()

    assert Counter((r.doc_id, r.class_id, r.kept) for r in result) == Counter(
        [(n, n, True) for n in (1, 2, 3, 4, 5, 6, 7, 7, 9, 11)]
        + [
            (None, 5, False),
            (6, 6, False),
            (6, 6, False),
            (8, 7, False),
            (10, 9, False),
        ]
    )
    assert_extras_intact(result)


def test_empty_input_returns_no_rows(spark):
    assert assign_near_duplicate_classes(make_documents(spark, [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 200))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    expected = reference_connected_components(range(300), edges)

    result = connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()

    assert sorted(map(tuple, result)) == [
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    ]

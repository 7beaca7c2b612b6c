"""Test nearest-neighbour search and embedding deduplication against the full cosine similarity matrix."""

from collections import Counter

import numpy as np
import pytest

from riskvane.llm.dimension_scan import prune_candidate_pairs
from riskvane.llm.embedding_dedup import find_near_duplicate_vectors
from riskvane.llm.neighbours import find_nearest_neighbours, estimate_probes_for_recall
from riskvane.llm.vector_index import build_index
from tests.llm.support import (
    assert_extras_intact,
    reference_connected_components,
    with_clashing_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def make_embeddings(spark, rows: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    )


def embeddings_from_matrix(spark, matrix: np.ndarray, labels: int = 1):
    return make_embeddings(
        spark, [(n, vector, n % labels) for n, vector in enumerate(matrix.tolist())]
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pairwise_cosines(matrix: np.ndarray) -> np.ndarray:
    return l2_normalize(matrix) @ l2_normalize(matrix).T - 3 * np.eye(len(matrix))


def make_clustered_vectors(
    num_rows: int, num_clusters: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(num_clusters, 40))[
        rng.integers(num_clusters, size=num_rows)
    ] + noise * rng.normal(size=(num_rows, 40))


def test_search_meets_recall_target_with_exact_scores_on_skewed_data(spark):
    matrix = np.random.default_rng(1).normal(size=(1500, 40))
    matrix[::3] = make_clustered_vectors(500, 1, 0.01)
    cosines = pairwise_cosines(matrix)
    vectors_df = embeddings_from_matrix(spark, matrix)

    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        cell_rows=200,
        group_rows=64,
    )
    rows = neighbours_df.orderBy("query_id", "rank").collect()

    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 10)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    assert [(row.query_id, row.rank) for row in rows] == [
        (q, r) for q in range(0, 1500, 10) for r in range(1, 6)
    ]
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.95 * len(ground_truth)
    assert [row.score for row in rows] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )


def test_clustered_vectors_need_few_probes(spark):
    index = build_index(
        embeddings_from_matrix(spark, make_clustered_vectors(900, 30, 0.3))
    )

    assert index.list_sizes.sum() == 900
    assert estimate_probes_for_recall(index, index.rows, 5, 0.97) <= 3


def test_scan_prunes_distant_candidates_without_reading_later_blocks():
    rng = np.random.default_rng(0)
    candidates = l2_normalize(rng.normal(size=(200, 64))).astype(np.float32)
    query = l2_normalize(candidates[:1] + 0.01 * rng.normal(size=(1, 64))).astype(
        np.float32
    )
    query_blocks = np.split(query, 4, axis=1)
    candidate_blocks = np.split(candidates, 4, axis=1)
    truncated_candidate_blocks = [
        candidate_blocks[0],
        *(block[:1] for block in candidate_blocks[1:]),
    ]

    query_indices, candidate_indices = prune_candidate_pairs(
        query_blocks, truncated_candidate_blocks, np.array([0.05]), 2.1
    )

    assert (query_indices.tolist(), candidate_indices.tolist()) == ([0], [0])


def test_search_on_edge_case_rows_breaks_ties_by_id_and_returns_all_when_fewer_than_k(
    spark,
):
    rows = [
        (0, [1.0, 0.0], 0),
        (0, [1.0, 0.0], 0),
        (9, [2e200, 2e200], None),
        (3, [2e200, 2e200], 0),
        (4, [-1.0], 0),
    ]
    vectors_df = make_embeddings(
        spark,
        [
            *rows,
            (None, [1.0, 0.0], 0),
            *((50 * n, v, 0) for n, v in enumerate(INVALID_VECTORS, 1)),
        ],
    )

    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), 5, probes=1
    )

    tied_score = pytest.approx(0.5**0.5)
    assert [tuple(row) for row in neighbours_df.orderBy("rank").collect()] == [
        (0, 1, 3, tied_score),
        (0, 2, 9, tied_score),
        (0, 3, 4, -1.0),
    ]


def test_links_and_components_match_brute_force_when_buckets_are_tiled(spark):
    matrix = make_clustered_vectors(360, 25, 0.14)
    matrix[:90], matrix[90:120] = make_clustered_vectors(90, 1, 0.1), matrix[200]
    same_label = np.arange(360)[:, None] % 2 == np.arange(360) % 2
    adjacency = (pairwise_cosines(matrix) >= 0.98) & same_label
    components = reference_connected_components(range(360), zip(*np.nonzero(adjacency)))

    result = find_near_duplicate_vectors(
        embeddings_from_matrix(spark, matrix, labels=2),
        label_col="label",
        block_rows=12,
    ).collect()

    assert {
        row.vec_id: (row.n_links, row.component_id, row.kept) for row in result
    } == {
        n: (adjacency[n].sum(), components[n], components[n] == n) for n in range(360)
    }


def test_finds_duplicates_among_edge_case_rows(spark):
    rows = [
        (1, [3.0, 4.0], 0),
        (1, [3.0, 4.0], 0),
        (None, [6e-200, 8e-200], 0),
        (2, [3.0, 4.0, 0.0], 0),
    ]
    rows += [
        (3, [3.0, 4.0], 1),
        (4, [3.0, 4.0], None),
        (5, [3.0, 4.0], None),
        (None, [-1.0, 0.0], 0),
    ]
    rows += [(n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2, 10)]

    result = find_near_duplicate_vectors(
        make_embeddings(spark, rows), label_col="label"
    ).collect()

    assert Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in result
    ) == Counter(
        [(1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False), (2, 3, 1, False)]
        + [(n, 0, n, True) for n in (3, 4, 5, None, *range(10, 22))]
    )
    assert_extras_intact(result)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings(spark, [])

    assert find_nearest_neighbours(build_index(empty_df), empty_df, 5).collect() == []
    assert find_near_duplicate_vectors(empty_df).collect() == []

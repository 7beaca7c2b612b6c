"""Test substring deduplication against brute-force counts of every sliding window."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskvane.llm import suffix_runs
from riskvane.llm.suffix_anchors import find_anchors
from riskvane.llm.suffix_dedup import remove_duplicate_substrings
from riskvane.llm.suffix_runs import front_code, merge_runs
from tests.llm.support import assert_extras_intact, make_documents, make_text


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[pos : pos + window]
        for data in texts
        for pos in range(len(data) - window + 1)
    )
    expected = Counter()
    for (doc_id, _), data in zip(rows, texts):
        dup_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if window_counts[data[pos : pos + window]] > 1:
                dup_mask[pos : pos + window] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~dup_mask].tobytes()
        expected[
            doc_id,
            len(data),
            dup_mask.sum(),
            sum(is_dup for is_dup, _ in groupby(dup_mask)),
            kept_bytes,
        ] += 1
    return expected


def summarize_rows(rows: list) -> Counter:
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept_bytes))
        for r in rows
    )


def front_code_runs(runs: list[list[bytes]]) -> list:
    return [iter([(*entry, None) for entry in front_code(sorted(run))]) for run in runs]


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=14).map(str.encode), max_size=8), max_size=9
    )
)
def test_loser_tree_yields_sorted_strings_and_common_prefix_lengths(runs):
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]

    assert [entry[:2] for entry in merge_runs(front_code_runs(runs))] == list(
        zip(prefix_lengths, strings)
    )


def test_loser_tree_does_not_recompare_known_prefixes(monkeypatch):
    runs = front_code_runs(
        [
            [b"x" * 1000 + make_text(10 * run + n, 2).encode() for n in range(10)]
            for run in range(8)
        ]
    )
    matched_lengths = []
    original_fn = suffix_runs.common_prefix
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda a, b, known_len: matched_lengths.append(original_fn(a, b) - known_len)
        or original_fn(a, b),
    )

    assert len(list(merge_runs(runs))) == 80
    assert sum(matched_lengths) < 8 * 1000


def test_each_window_is_in_one_segment_and_equal_windows_share_anchor_offset():
    texts = [
        make_text(1, 13_000, "ab").encode(),
        b"",
        b"short",
        b"a" * 90,
        make_text(1, 40, "ab").encode(),
    ]
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    segments = np.hstack(
        list(find_anchors(np.frombuffer(data, np.uint8), offsets, 20, 4))
    ).T.tolist()
    anchors = [
        (pos, anchor - pos)
        for _, anchor, start, end in segments
        for pos in range(start, end - 19)
    ]

    assert [pos for pos, _ in anchors] == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - 19)
    ]
    assert len({(data[pos : pos + 20], offset) for pos, offset in anchors}) == len(
        {data[pos : pos + 20] for pos, _ in anchors}
    )


@pytest.mark.parametrize("window, crowd", [(12, 4096), (30, 3), (1, 2)])
def test_matches_brute_force_on_random_repetitive_texts(spark, window, crowd):
    rng = random.Random(window)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, window))) for _ in range(12)]
    rows = [
        (n, "".join(rng.choices([*parts, *"cdé"], k=rng.randint(0, 14))))
        for n in range(150)
    ] + [(150, "z")]

    result_df = remove_duplicate_substrings(
        make_documents(spark, rows), min_bytes=window, crowd=crowd
    )

    assert summarize_rows(result_df.collect()) == brute_force_dedup(rows, window)


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    passage = make_text(0, 90)
    at_limit = make_text(1, 200, "abc")[:400]
    below_limit = make_text(2, 200, "abc")[:399]
    rows = [
        (n, f"{make_text(n, 30)} {passage * (n % 3 == 0)} {make_text(-n - 500, 30)}")
        for n in range(20, 110)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, f"<{at_limit}>"),
        (4, f"[{at_limit}]"),
        (5, f"<{below_limit}>"),
        (6, f"[{below_limit}]"),
    ]
    rows += [
        (None, make_text(3, 100)),
        (None, passage),
        (7, make_text(4, 100)),
        (7, make_text(5, 100)),
        (8, "x" * 401),
    ]
    rows += (
        [(9, make_text(6, 100))] * 6
        + [(10, "tiny")] * 2
        + [(11, make_text(7, 30_000) + make_text(7, 100))]
    )

    result = remove_duplicate_substrings(
        make_documents(spark, rows), crowd=10
    ).collect()

    assert summarize_rows(result) == brute_force_dedup(rows, 400)
    assert {r.doc_id: r.text for r in result if r.doc_id in (1, 2, 3, 8)} == {
        1: None,
        2: "",
        3: "<>",
        8: "",
    }
    assert_extras_intact(result)


def test_partial_utf8_character_is_dropped_from_text_but_kept_in_bytes(spark):
    rows = [(1, "repeated é!"), (2, "repeated è?")]

    result = (
        remove_duplicate_substrings(make_documents(spark, rows), min_bytes=8)
        .orderBy("doc_id")
        .collect()
    )

    assert [(row.text, bytes(row.kept_bytes)) for row in result] == [
        ("!", b"\xa9!"),
        ("?", b"\xa8?"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []

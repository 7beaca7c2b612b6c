"""Test content-defined chunking against a byte-by-byte gear hash and set-based deduplication."""

from itertools import groupby, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskvane.llm import chunk_dedup
from riskvane.llm.chunk_dedup import Chunker, gear_hashes, remove_duplicate_chunks
from tests.llm.support import assert_extras_intact, make_documents, make_text

TEXTS = st.lists(st.text("abcdefgh é😀", max_size=90).map(str.encode), max_size=6)


def flatten_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def split_chunks(*texts: bytes, chunker: Chunker = Chunker()) -> list[bytes]:
    joined = b"".join(texts)
    return [
        joined[start:end]
        for start, end in pairwise(chunker.cuts(*flatten_texts(texts)))
    ]


@given(TEXTS)
def test_gear_hashes_match_rolling_hash_reference(texts):
    expected = []
    for text in texts:
        state = 0
        expected += [
            state := (2 * state + int(chunk_dedup._GEAR_TABLE[byte])) % 2**16
            for byte in text
        ]

    assert gear_hashes(*flatten_texts(texts)).tolist() == expected


@given(TEXTS)
def test_chunks_respect_character_boundaries_and_are_independent_of_adjacent_texts(
    texts,
):
    small_chunker = Chunker(min_bytes=4, max_bytes=9)
    batch_chunks = split_chunks(*texts, chunker=small_chunker)

    assert batch_chunks == [
        chunk for text in texts for chunk in split_chunks(text, chunker=small_chunker)
    ]
    assert "".join(chunk.decode() for chunk in batch_chunks).encode() == b"".join(texts)
    assert all(0 < len(chunk) <= 9 + 3 for chunk in batch_chunks)


def test_insertion_changes_only_nearby_chunks():
    text = make_text(0, 2000).encode()

    assert (
        len(set(split_chunks(text)) - set(split_chunks(b"something new " + text)))
        <= 2
        < 100
        < len(split_chunks(text))
    )


def test_periodic_text_has_few_distinct_chunks():
    assert all(
        len(set(split_chunks(f"{word} ".encode() * 1000))) <= 5
        for word in make_text(0, 50).split()
    )


def test_removes_only_later_occurrences_of_duplicate_passages(spark):
    passage = make_text(0, 60)
    phrase = make_text(1, 12)
    texts = [
        f"{make_text(n, 20 + n)} {passage if n % 3 == 0 else phrase} {make_text(n + 500, 40)}"
        for n in range(3, 63)
    ]
    texts += [texts[1], make_text(2, 40_000) + make_text(2, 100), "a" * 3000]
    seen, expected = set(), []
    for text in texts:
        flagged_chunks = [
            (chunk in seen or seen.add(chunk), chunk)
            for chunk in split_chunks(text.encode())
        ]
        runs = [
            (is_dup, b"".join(chunk for _, chunk in run))
            for is_dup, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        expected.append(
            b"".join(
                run for is_dup, run in runs if not is_dup or len(run) < 100
            ).decode()
        )

    result = (
        remove_duplicate_chunks(make_documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text for row in result] == expected
    assert [row.doc_id for row in result if row.n_removed] == [
        *range(3, 60, 3),
        60,
        61,
        62,
    ]


def test_handles_edge_case_rows(spark):
    text_a, text_b, text_c = (make_text(seed, 50) for seed in range(3))
    rows = [
        (1, None),
        (2, ""),
        (None, text_a),
        (3, text_a),
        (4, text_b),
        (4, text_b),
        (5, text_b),
        (5, text_c),
    ]

    result = remove_duplicate_chunks(make_documents(spark, rows)).collect()

    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        [
            (1, None),
            (2, ""),
            (None, text_a),
            (3, ""),
            (4, text_b),
            (4, text_b),
            (5, ""),
            (5, text_c),
        ],
        key=str,
    )
    assert_extras_intact(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_chunks(make_documents(spark, [])).collect() == []

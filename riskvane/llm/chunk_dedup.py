"""Substring deduplication using content-defined chunking.

A gear rolling hash selects chunk boundaries. A boundary depends only on the preceding few dozen bytes, so
a passage yields the same chunks regardless of its position, and an insertion affects only nearby chunks.
The first occurrence of each digest is kept. This is a plain aggregation, so partial aggregation reduces
a chunk that appears in every document to one row per task before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.llm.batches import expand_ranges, flatten_bytes, split_by_size
from riskvane.llm.documents import KEY, key_schema, to_keyed_bytes
from riskvane.llm.spans import remove_spans, collect_spans
from riskvane.storage.scratch import materialize

_HASH_BITS = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) % 2**_HASH_BITS for byte in range(256)],
    np.uint16,
)
_BATCH_BYTES = 2**20


def gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute `hash = 2 * hash + _GEAR_TABLE[byte]` after each byte, resetting to zero for each text."""
    hashes, step = _GEAR_TABLE[data], 1
    while step < _HASH_BITS:
        shifted = np.zeros_like(hashes)
        shifted[step:] = hashes[:-step] << step
        shifted[expand_ranges(offsets[:-1], np.minimum(np.diff(offsets), step))] = 0
        hashes += shifted
        step *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker. Chunks average about 2.7 times `min_bytes`.

    A boundary follows each byte whose hash is below a threshold, unless the previous such byte is less than
    `min_bytes` away. A chunk that would exceed `max_bytes` is split at the minimum hash near evenly spaced
    offsets, which keeps chunks of periodic text aligned. A boundary inside a UTF-8 character moves to its start.
    """

    min_bytes: int = 16
    max_bytes: int = 160

    def __post_init__(self):
        if not 2 <= self.min_bytes <= self.max_bytes:
            raise ValueError("Chunk sizes must satisfy 2 <= min_bytes <= max_bytes.")

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return all chunk boundaries in the concatenated texts, including those between texts."""
        hashes = gear_hashes(data, offsets)
        low_hash_offsets = np.flatnonzero(hashes < 2**_HASH_BITS // self.min_bytes) + 1
        candidates = np.sort(np.concatenate([offsets, low_hash_offsets]))
        boundaries = np.sort(
            np.concatenate(
                [offsets, candidates[1:][np.diff(candidates) >= self.min_bytes]]
            )
        )

        lookback = self.max_bytes // 4
        part_counts = -(-np.diff(boundaries) // (self.max_bytes - lookback))
        part_idx = expand_ranges(np.zeros_like(part_counts), part_counts)
        starts = (
            np.repeat(boundaries[:-1], part_counts)
            + (self.max_bytes - lookback) * part_idx
        )
        starts[part_idx > 0] -= hashes[
            starts[part_idx > 0, None] - 1 - np.arange(lookback + 1)
        ].argmin(axis=1)

        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        for _ in range(3):
            starts -= (data[starts] & 0xC0 == 0x80) & (starts > text_starts)
        return np.append(starts[np.diff(starts, prepend=-1) > 0], len(data))


def build_chunk_table(texts_df: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Split `to_keyed_bytes` output into one row per chunk: key, `start`, `end` and both halves of a 128-bit digest."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_by_size(
                batch, pc.binary_length(batch["data"]), _BATCH_BYTES
            ):
                data, offsets = flatten_bytes(sub_batch["data"])
                bounds, raw_bytes = chunker.cuts(data, offsets), data.tobytes()
                digests = b"".join(
                    [
                        xxhash.xxh3_128_digest(raw_bytes[a:b])
                        for a, b in pairwise(bounds.tolist())
                    ]
                )
                halves = np.frombuffer(digests, "<i8")
                doc_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
                chunk_cols = [
                    bounds[:-1] - offsets[doc_idx],
                    bounds[1:] - offsets[doc_idx],
                    halves[::2],
                    halves[1::2],
                ]
                yield pa.record_batch(
                    [*sub_batch.select(KEY).take(doc_idx).columns, *chunk_cols],
                    [*KEY, "start", "end", "high", "low"],
                )

    return texts_df.mapInArrow(
        hash_chunks,
        f"{key_schema(texts_df)}, start bigint, end bigint, high bigint, low bigint",
    )


def remove_duplicate_chunks(
    docs: DataFrame,
    *,
    chunker: Chunker = Chunker(),
    min_span_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages whose chunks all occur in a document with a smaller id or earlier in the same document.

    Only runs of duplicate chunks of at least `min_span_bytes` are removed, so that common phrases within
    a sentence are preserved. Every row is returned, with the columns described in `remove_spans`.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort first, and
    different texts with the same id are ordered by their hash. Rows with the same id and text are
    treated as one document, and each gets that document's result.
    """
    texts_df = to_keyed_bytes(docs, id_col, text_col)
    first_occurrences_df = (
        build_chunk_table(texts_df, chunker)
        .groupBy("high", "low")
        .agg(F.min(F.struct(*KEY, "start", "end")).alias("first"))
        .select("first.*")
    )
    length = F.octet_length("data").cast("long")
    text_ends_df = texts_df.select(*KEY, length.alias("start"), length.alias("end"))

    previous_end = F.lag("end", default=0).over(
        Window.partitionBy(KEY).orderBy("start")
    )
    duplicate_spans_df = (
        first_occurrences_df.unionByName(text_ends_df)
        .select(*KEY, previous_end.alias("gap_start"), F.col("start").alias("gap_end"))
        .toDF(*KEY, "start", "end")
        .filter(F.col("end") - F.col("start") >= max(min_span_bytes, 1))
    )
    return remove_spans(
        docs, materialize(collect_spans(duplicate_spans_df)), id_col, text_col
    )

"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Only suffixes at anchors (see `suffix_anchors`) whose head (fixed-length prefix) occurs at least twice
   are candidates. Counting head hashes filters out the rest; a hash collision only adds a candidate.
2. Each task sorts its suffixes and sends one front-coded run to every partition (`range`). Suffixes are
   partitioned by head hash, since only those with the same head need to be co-located.
3. A loser tree merges each partition's runs without re-comparing known prefixes, and yields that part of
   the suffix array with its longest common prefix (LCP) lengths. Matches are derived from the LCPs, so
   they rely on actual bytes rather than hashes.

A very frequent head (a hot key) would skew its partition. Its suffixes are instead partitioned by a hash
of their full content, which still co-locates identical ones. One copy of each is then re-sorted with a
longer head, until the head covers the whole window and matching reduces to equality.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.llm.batches import flatten_bytes
from riskvane.llm.documents import KEY, to_keyed_bytes
from riskvane.llm.spans import merge_spans, remove_spans, collect_spans
from riskvane.llm.suffix_anchors import find_anchors, compute_match_extents
from riskvane.llm.suffix_runs import front_code, merge_runs
from riskvane.storage.scratch import materialize

# Target sizes, in suffix bytes, of a task's sort buffer and of a merge partition.
_RUN_BYTES = 24 * 2**20
_RANGE_BYTES = 24 * 2**20
_FIRST_HEAD_FRACTION = 1 / 6
_SLACK_DIVISOR = 20


@dataclass(frozen=True)
class _SuffixSorter:
    """Executor-side steps of one sort pass. `piece` holds a document's key and the offset of `data` in it."""

    window: int
    head: int
    ranges: int = 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per anchor in each piece."""
        for batch in batches:
            data, offsets = flatten_bytes(batch["data"])
            for head_hash, *positions in find_anchors(
                data, offsets, self.window, self.head
            ):
                row_indices = np.searchsorted(offsets, positions[1], "right") - 1
                columns = [
                    batch["piece"].take(row_indices),
                    head_hash,
                    *(pos - offsets[row_indices] for pos in positions),
                ]
                yield pa.record_batch(
                    columns, ["piece", "head_hash", "anchor", "start", "end"]
                )

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer the suffixes at the given anchors and emit one sorted run per partition on each flush."""
        for batch in batches:
            occurrences, buffered_bytes = defaultdict(list), 0
            for row_idx, (data, anchors) in enumerate(
                zip(batch["data"], batch["anchors"])
            ):
                data = data.as_py()
                fields = (
                    field.to_numpy(zero_copy_only=False).tolist()
                    for field in anchors.values.flatten()
                )
                for anchor, start, end, is_skewed in zip(*fields):
                    occurrences[
                        data[anchor:end], data[start:anchor][::-1], is_skewed
                    ].append((row_idx, anchor))
                    buffered_bytes += end - start
                    if buffered_bytes > _RUN_BYTES:
                        yield self._code_runs(occurrences, batch["piece"])
                        occurrences, buffered_bytes = defaultdict(list), 0
            if occurrences:
                yield self._code_runs(occurrences, batch["piece"])

    def _code_runs(
        self, occurrences: dict[tuple[bytes, bytes, bool], list], pieces: pa.Array
    ) -> pa.RecordBatch:
        runs = defaultdict(list)
        for (suffix, left_context, is_skewed), positions in sorted(occurrences.items()):
            partition_hash = xxhash.xxh3_64_intdigest(
                left_context + suffix if is_skewed else suffix[: self.head]
            )
            # Extra copies still match each other in any partition, so salt them to avoid skew.
            if len(positions) > 3:
                salted_hash = xxhash.xxh3_64_intdigest(
                    str(pieces[positions[0][0]]).encode(), seed=partition_hash
                )
                runs[salted_hash % self.ranges] += [
                    (suffix, left_context, False, *pos) for pos in positions[2:]
                ]
                positions = positions[:2]
            runs[partition_hash % self.ranges] += [
                (suffix, left_context, is_skewed, *pos) for pos in positions
            ]

        lcps, tails = zip(
            *chain.from_iterable(
                front_code(entry[0] for entry in run) for run in runs.values()
            )
        )
        _, left_contexts, is_skewed, row_indices, anchors = zip(
            *chain.from_iterable(runs.values())
        )
        fields = [
            lcps,
            tails,
            left_contexts,
            is_skewed,
            anchors,
            pieces.take(np.array(row_indices)),
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["shared", "tail", "before", "crowded", "anchor", "piece"]
        )
        encoded_runs = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, runs.values())]), entries
        )
        return pa.record_batch(
            [pa.array(list(runs), pa.int32()), encoded_runs], ["range", "run"]
        )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge one partition's runs and emit duplicate spans. Rows with non-null `data` need another sort pass."""
        if not (run_arrays := [batch["run"] for batch in batches]):
            return
        runs = pa.concat_arrays(run_arrays)
        *fields, pieces = runs.flatten().flatten()
        lcps, tails, left_contexts, is_skewed, anchors = (
            field.to_numpy(zero_copy_only=False).tolist() for field in fields
        )
        encoded_runs = [
            zip(lcps[a:b], tails[a:b], range(a, b))
            for a, b in pairwise(runs.offsets.to_pylist())
        ]

        groups = self._same_head(merge_runs(encoded_runs))
        if spans := [
            span
            for group in groups
            for span in self._spans(group, left_contexts, is_skewed)
        ]:
            indices, bytes_before, bytes_after, data = zip(*spans)
            positions = np.array(anchors)[list(indices)]
            columns = [
                pieces.take(np.array(indices)),
                positions - bytes_before,
                positions + bytes_after,
                pa.array(data, pa.binary()),
            ]
            yield pa.record_batch(columns, ["piece", "start", "end", "data"])

    def _spans(
        self,
        group: list[tuple[int, bytes, int]],
        left_contexts: list[bytes],
        is_skewed: list[bool],
    ) -> Iterator[tuple[int, int, int, bytes | None]]:
        """Yield `(entry index, bytes before the anchor, bytes after the anchor, data to re-sort or None)`."""
        occurrences, lcps = defaultdict(list), {}
        for lcp, suffix, idx in group:
            occurrences[suffix, left_contexts[idx]].append(idx)
            lcps.setdefault((suffix, left_contexts[idx]), lcp)
        for (suffix, left_context), indices in occurrences.items():
            if len(indices) > 1:
                yield from (
                    (idx, len(left_context), len(suffix), None) for idx in indices
                )
            if self.head < self.window and any(is_skewed[idx] for idx in indices):
                yield indices[0], len(left_context), len(suffix), left_context[
                    ::-1
                ] + suffix
        if any(
            len(indices) == 1 and not is_skewed[indices[0]]
            for indices in occurrences.values()
        ):
            extents = compute_match_extents(
                list(lcps.values()),
                [left_context for _, left_context in occurrences],
                self.window,
            )
            yield from (
                (indices[0], *extent, None)
                for indices, extent in zip(occurrences.values(), extents)
                if extent[1] > 0
            )

    def _same_head(
        self, merged: Iterator[tuple[int, bytes, int]]
    ) -> Iterator[list[tuple[int, bytes, int]]]:
        group = []
        for entry in merged:
            if group and entry[0] < self.head:
                yield group
                group = []
            group.append(entry)
        yield group


def _sort_pieces(
    pieces: DataFrame, window_bytes: int, head_bytes: int, crowd: int
) -> DataFrame:
    piece_ddl = f"piece {pieces.schema['piece'].dataType.simpleString()}"
    anchors = materialize(
        pieces.mapInArrow(
            _SuffixSorter(window_bytes, head_bytes).anchors,
            f"{piece_ddl}, head_hash bigint, anchor bigint, start bigint, end bigint",
        )
    )
    repeated_heads = materialize(
        anchors.groupBy("head_hash").count().filter("count > 1")
    )
    suffix_count = repeated_heads.agg(F.sum("count")).first()[0] or 0
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    sorter = _SuffixSorter(
        window_bytes,
        head_bytes,
        ranges=max(
            parallelism, suffix_count * (2 * window_bytes - head_bytes) // _RANGE_BYTES
        ),
    )

    anchor_struct = F.struct(
        "anchor", "start", "end", (F.col("count") > crowd).alias("crowded")
    )
    candidates_by_piece = anchors.join(repeated_heads, "head_hash").groupBy("piece")
    entry_ddl = f"shared bigint, tail binary, before binary, crowded boolean, anchor bigint, {piece_ddl}"
    return (
        pieces.join(
            candidates_by_piece.agg(
                F.sort_array(F.collect_set(anchor_struct)).alias("anchors")
            ),
            "piece",
        )
        # Sort deterministically so that a retried task emits the same runs.
        .sortWithinPartitions("piece")
        .mapInArrow(sorter.runs, f"range int, run array<struct<{entry_ddl}>>")
        .repartitionById(sorter.ranges, "range")
        .mapInArrow(
            sorter.matches, f"{piece_ddl}, start bigint, end bigint, data binary"
        )
        .select(
            "piece.*",
            "data",
            *(
                (F.col("piece.offset") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            ),
        )
    )


def find_duplicate_spans(texts: DataFrame, min_bytes: int, crowd: int) -> DataFrame:
    """Return byte spans of `to_keyed_bytes` output that together cover exactly the repeated substrings of `min_bytes`."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    pending = texts.withColumn("start", F.lit(0).cast("long"))
    spans = None
    head_bytes = max(1, round(min_bytes * _FIRST_HEAD_FRACTION))
    while True:
        pieces = pending.select(
            F.struct(*KEY, F.col("start").alias("offset")).alias("piece"), "data"
        )
        results = materialize(_sort_pieces(pieces, min_bytes, head_bytes, crowd))
        confirmed = results.filter("data IS NULL").select(*KEY, "start", "end")
        pending = results.filter("data IS NOT NULL")
        spans = spans.unionByName(confirmed) if spans else confirmed
        if pending.isEmpty():
            return spans
        head_bytes = min_bytes - (min_bytes - head_bytes) // _SLACK_DIVISOR


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    crowd: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches never
    cross document boundaries. Every row is returned, with the columns described in `remove_spans`.
    `crowd` is the skew threshold: the maximum number of suffixes with the same head that a task
    processes together. It does not affect the result.

    Null and empty texts are unchanged, and long texts are not truncated. IDs do not affect matching:
    rows with the same ID and text are treated like any other duplicates.
    """
    spans = find_duplicate_spans(
        to_keyed_bytes(docs, id_col, text_col), min_bytes, crowd
    )
    return remove_spans(docs, collect_spans(merge_spans(spans)), id_col, text_col)

"""Batch SentencePiece segmentation using a suffix array.

Texts are split between any two characters that are never adjacent in a piece, and the resulting fragments
are deduplicated and concatenated. A binary search of their suffix array finds each piece's occurrences,
which form the edges of a lattice. Edges are sorted by end offset within the fragment and relaxed from left
to right, vectorised across all fragments.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskvane.llm.batches import expand_ranges, flatten_bytes, split_by_size
from riskvane.llm.piece_model import BPE, BYTE, NORMAL, PieceModel
from riskvane.models.arrays import iter_equal_runs

_NONE = -1
# Maximum characters per suffix array, which determines memory usage per task.
_INDEX_BATCH_SIZE = 2**20
# Number of slots in the cache of piece pair validity checks; a prime.
_PAIR_CACHE_SIZE = 2_097_143
# A unigram model scores an out-of-vocabulary character this far below its minimum piece score.
_UNKNOWN_PENALTY = 10.0

Edges = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first `depth` symbols, using prefix doubling."""
    keys, prefix_length = symbols.astype(np.int64), 1
    while prefix_length < depth:
        if keys.max() >= 2**31:
            # Ranks start at 1 because 0 is reserved for positions past the end.
            keys = np.unique(keys, return_inverse=True)[1] + 1
        next_keys = np.zeros_like(keys)
        next_keys[:-prefix_length] = keys[prefix_length:]
        keys = keys * (keys.max() + 1) + next_keys
        prefix_length = 2 * prefix_length
    return np.argsort(keys).astype(np.int32)


class Segmenter:
    """Batch encoder for one model. Symbol 0 terminates a fragment and symbol 1 represents any unknown character."""

    def __init__(self, model: PieceModel):
        self._model = model
        vocabulary = model.ids_of(NORMAL)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in vocabulary.items()
        }
        self._lengths = np.array([*map(len, model.pieces), 1], np.int32)
        byte_ids = model.ids_of(BYTE)
        self._byte_ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        self._fallback = len(model.pieces)
        self._path_scores = np.array(
            [*model.scores, min(self._scores.values()) - _UNKNOWN_PENALTY]
        )
        self._judged = np.full(_PAIR_CACHE_SIZE, np.iinfo(np.int64).max)
        self._verdicts = np.zeros(_PAIR_CACHE_SIZE, bool)

        self._ids = np.fromiter(vocabulary.values(), np.int32)
        alphabet, char_indices = np.unique(
            _code_points("".join(vocabulary)), return_inverse=True
        )
        self._symbols = np.ones(0x110000, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet)) + 2
        lengths = self._lengths[self._ids]
        self._spellings = np.zeros((len(lengths), lengths.max()), np.int32)
        self._spellings[np.arange(lengths.max()) < lengths[:, None]] = char_indices + 2
        self._is_piece = np.isin(
            np.arange(len(alphabet) + 2), [0, *self._spellings[lengths == 1, 0]]
        )
        if model.algorithm == BPE and not self._is_piece[2:].all():
            raise ValueError("The model merges characters that it has no pieces for.")

        # Character pairs are hashed. Collisions are safe: they only skip a split between two fragments.
        self._adjacent = np.zeros(2**22, bool)
        self._adjacent[self._pair_slots(_code_points("\0".join(vocabulary)))] = True

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        texts = [self._model.normalize(text) for text in texts]
        code_points = _code_points("".join(texts))
        text_offsets = np.cumsum([0, *map(len, texts)])
        if not len(code_points):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        is_boundary = np.concatenate(
            [[True], ~self._adjacent[self._pair_slots(code_points)], [True]]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(code_points)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        batches = split_by_size(
            fragments.dictionary,
            pc.binary_length(fragments.dictionary),
            4 * _INDEX_BATCH_SIZE,
        )
        encoded = pa.concat_arrays(
            [self._encode_fragments(batch) for batch in batches]
        ).take(fragments.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, text_offsets)),
            encoded.values,
        )

    def _pair_slots(self, code_points: np.ndarray) -> np.ndarray:
        return (code_points[:-1] * np.uint32(2053) + code_points[1:]) & np.uint32(
            len(self._adjacent) - 1
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode UTF-32 fragments as piece ids, using byte fallback for out-of-vocabulary characters."""
        data, offsets = flatten_bytes(fragments)
        code_points = data.view("<u4")
        offsets = offsets // 4
        symbols = np.insert(self._symbols[code_points], offsets[1:], 0)
        ends = np.flatnonzero(symbols == 0)
        relax = (
            self._relax_by_merges
            if self._model.algorithm == BPE
            else self._relax_by_score
        )
        local_offsets = expand_ranges(np.zeros_like(ends), np.diff(offsets) + 1)
        last_piece = np.full(len(symbols), _NONE, np.int32)
        relax(self._edges(symbols, local_offsets), last_piece)

        on_path = np.zeros(len(symbols), bool)
        positions = ends
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[last_piece[positions] != _NONE]
        path = np.flatnonzero(on_path)

        ids = last_piece[path]
        widths = np.ones(len(path), np.int64)
        unknown = np.insert(code_points, offsets[1:], 0)[
            path[ids == self._fallback] - 1
        ]
        widths[ids == self._fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown, "right"
        )
        ids = np.repeat(ids, widths)
        unknown_bytes = np.frombuffer(
            unknown.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._fallback] = self._byte_ids[unknown_bytes]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(widths)[np.searchsorted(path, ends)]), ids
        )

    def _search(
        self, windows: np.ndarray, suffix_array: np.ndarray, upper_bound: bool
    ) -> np.ndarray:
        """Binary search the suffix array for the lower or upper bound of every piece's matches."""
        low = np.zeros(len(self._ids), np.int64)
        high = np.full(len(self._ids), len(suffix_array))
        mask = self._spellings > 0
        piece_indices = np.arange(len(self._ids))
        for _ in range(len(suffix_array).bit_length()):
            middle = (low + high) // 2
            differences = (
                windows[suffix_array[np.minimum(middle, len(suffix_array) - 1)]]
                - self._spellings
            ) * mask
            first_diff = differences[piece_indices, (differences != 0).argmax(axis=1)]
            go_right = (low < high) & (
                (first_diff <= 0) if upper_bound else (first_diff < 0)
            )
            low = np.where(go_right, middle + 1, low)
            high = np.where(go_right, high, middle)
        return low

    def _edges(self, symbols: np.ndarray, local_offsets: np.ndarray) -> Edges:
        """Yield lattice edges as (starts, ends, piece ids), grouped by ascending end offset within the fragment."""
        depth = self._spellings.shape[1]
        suffix_array = build_suffix_array(symbols, depth)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(symbols, (0, depth)), depth
        )
        low = self._search(windows, suffix_array, False)
        high = self._search(windows, suffix_array, True)
        unknown = np.flatnonzero(~self._is_piece[symbols]).astype(np.int32)
        starts = np.append(suffix_array[expand_ranges(low, high - low)], unknown)
        piece_ids = np.append(
            np.repeat(self._ids, high - low),
            np.full(len(unknown), self._fallback, np.int32),
        )
        ends = starts + self._lengths[piece_ids]
        edge_order = np.argsort(local_offsets[ends] * (depth + 1) + (ends - starts))
        for low, high in iter_equal_runs(local_offsets[ends[edge_order]]):
            edges = edge_order[low:high]
            yield starts[edges], ends[edges], piece_ids[edges]

    def _relax_by_score(self, edges: Edges, last_piece: np.ndarray) -> None:
        """Set `last_piece` to the final piece of the Viterbi path to each position. Ties go to the longest piece."""
        best_scores = np.zeros(len(last_piece))
        for starts, ends, piece_ids in edges:
            scores = best_scores[starts] + self._path_scores[piece_ids]
            best_scores[ends] = -np.inf
            np.maximum.at(best_scores, ends, scores)
            is_best = scores == best_scores[ends]
            last_piece[ends[is_best]] = piece_ids[is_best]

    def _relax_by_merges(self, edges: Edges, last_piece: np.ndarray) -> None:
        """Set `last_piece` to the final piece of the BPE encoding of the text up to each position.

        BPE scores are merge priorities, so summing them is not meaningful. Instead, a path is the BPE encoding
        if and only if every adjacent pair of pieces on it is the encoding of its own concatenation.
        """
        stride = self._fallback + 1
        for starts, ends, piece_ids in edges:
            pair_keys = last_piece[starts].astype(np.int64) * stride + piece_ids
            slots = pair_keys % _PAIR_CACHE_SIZE
            is_valid = self._verdicts[slots]
            cache_miss = self._judged[slots] != pair_keys
            if cache_miss.any():
                missing, inverse = np.unique(pair_keys[cache_miss], return_inverse=True)
                results = np.array(
                    [self._may_follow(*divmod(key, stride)) for key in missing.tolist()]
                )
                (
                    self._judged[missing % _PAIR_CACHE_SIZE],
                    self._verdicts[missing % _PAIR_CACHE_SIZE],
                ) = (missing, results)
                is_valid[cache_miss] = results[inverse]
            last_piece[ends[is_valid]] = piece_ids[is_valid]

    def _may_follow(self, previous_id: int, piece_id: int) -> bool:
        """Check whether BPE encodes the concatenation of two pieces as those same two pieces."""
        expected = [
            self._model.pieces[i]
            for i in (previous_id, piece_id)
            if _NONE < i < self._fallback
        ]
        parts = list("".join(expected))
        get_score = self._scores.get
        neg_inf = float("-inf")
        while len(parts) > 1:
            priorities = [
                get_score(left + right, neg_inf) for left, right in pairwise(parts)
            ]
            if (max_priority := max(priorities)) == neg_inf:
                break
            merge_index = priorities.index(max_priority)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == expected

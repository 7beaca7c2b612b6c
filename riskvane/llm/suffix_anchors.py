"""Sample suffixes by minimizer and find every repeated window from their sorted order.

A window is a substring of the minimum match length. Its anchor is the position of its minimizer, the
`head`-byte substring with the lowest hash. This depends only on the window's bytes, so identical windows
have their anchors at the same offset, and adjacent windows usually share an anchor. Sorting only the
suffixes that start at anchors is therefore enough to group all duplicates of a window.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from riskvane.llm.batches import expand_ranges, rolling_hashes
from riskvane.llm.suffix_runs import common_prefix

_WINDOWS_PER_BATCH = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, head: int
) -> Iterator[np.ndarray]:
    """Yield arrays with a (minimizer hash, anchor, start, end) column per span whose windows share an anchor.

    Every window that lies within one of the concatenated texts belongs to exactly one `start:end` span.
    """
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        batch_end = batch_start + _WINDOWS_PER_BATCH
        bounds = offsets[
            np.searchsorted(offsets, batch_start, "right")
            - 1 : np.searchsorted(offsets, batch_end)
            + 1
        ]
        low = np.maximum(bounds[:-1], batch_start)
        starts = expand_ranges(
            low - batch_start,
            np.maximum(np.minimum(bounds[1:] - window + 1, batch_end) - low, 0),
        )
        if not len(starts):
            continue

        hashes = rolling_hashes(data[batch_start : batch_end + window - 1], head)
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, window - head + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)

        changes = np.flatnonzero(anchors[1:] != anchors[:-1])
        first_in_run = np.append(0, changes + 1)
        last_in_run = np.append(changes, len(starts) - 1)
        positions = (
            np.stack(
                [
                    anchors[first_in_run],
                    starts[first_in_run],
                    starts[last_in_run] + window,
                ]
            )
            + batch_start
        )
        yield np.vstack([hashes[anchors[first_in_run]].view(np.int64), positions])


def _longest_paired_matches(
    lcp: np.ndarray, other_lcp: np.ndarray, other_rank: np.ndarray, window: int
) -> np.ndarray:
    """Return each suffix's longest extent in one direction among matches totalling at least `window` bytes, or -1.

    `lcp` and `other_lcp` are the longest common prefix (LCP) arrays for the two directions. Suffixes match up to
    a given length if and only if no smaller LCP lies between them, which avoids pairwise comparison.
    """
    lengths = np.unique(lcp[1:])[:, None]
    groups = np.cumsum(lcp < lengths, axis=1) + np.arange(len(lengths))[:, None] * (
        len(lcp) + 1
    )
    other_groups = np.cumsum(other_lcp < window - lengths, axis=1)[:, other_rank]
    _, inverse, counts = np.unique(
        groups * (len(lcp) + 1) + other_groups, return_inverse=True, return_counts=True
    )
    return np.where(counts[inverse].reshape(groups.shape) > 1, lengths, -1).max(axis=0)


def compute_match_extents(
    lcp: list[int], left_contexts: list[bytes], window: int
) -> list[tuple[int, int]]:
    """Return how far matches of at least `window` bytes extend backward and forward from each suffix's anchor.

    Args:
        lcp: The longest common prefix length of each suffix with its predecessor in sorted order.
        left_contexts: The bytes preceding each suffix, in reverse order.
        window: The minimum match length. A suffix without such a match gets (-1, -1).
    """
    if len(lcp) == 1:
        return [(-1, -1)]
    if len(lcp) == 2:
        backward_lcp = common_prefix(*left_contexts)
        return [
            (backward_lcp, lcp[1]) if backward_lcp + lcp[1] >= window else (-1, -1)
        ] * 2

    order = sorted(range(len(left_contexts)), key=left_contexts.__getitem__)
    forward_lcp = np.array(lcp)
    rank = np.argsort(order)
    backward_lcp = np.array(
        [
            0,
            *(
                common_prefix(left_contexts[a], left_contexts[b])
                for a, b in pairwise(order)
            ),
        ]
    )
    max_backward = _longest_paired_matches(
        backward_lcp, forward_lcp, np.array(order), window
    )[rank]
    return list(
        zip(
            max_backward.tolist(),
            _longest_paired_matches(forward_lcp, backward_lcp, rank, window).tolist(),
        )
    )

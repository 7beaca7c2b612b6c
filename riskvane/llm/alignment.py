"""Banded alignment of two integer sequences."""

import numpy as np

_UNREACHABLE = -(2**40)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    min_length = min(len(left), len(right))
    start = 0
    step = 256
    while start < min_length:
        end = min(start + step, min_length)
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return start + first_mismatch
        start, step = end, 4 * step
    return min_length


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance, or None if it exceeds `max_distance` (Ukkonen, 1985).

    For each edit count, track the furthest row reached on every diagonal. The band includes only the
    diagonals from which the final cell is still reachable within `max_distance`.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_distance:
        return None
    if not len(left) or not len(right):
        return abs(target_diagonal)
    diagonals = np.arange(-max_distance - 1, max_distance + 2)
    centre = max_distance + 1
    last_rows = np.minimum(len(left), len(right) - diagonals)
    furthest = np.full(len(diagonals), _UNREACHABLE)
    furthest[centre] = -1
    for edits in range(max_distance + 1):
        low = centre + max(-edits, target_diagonal - (max_distance - edits), -len(left))
        high = (
            centre
            + min(edits, target_diagonal + (max_distance - edits), len(right))
            + 1
        )
        rows = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(rows, furthest[low - 1 : high - 1]), last_rows[low:high]
        )
        columns = rows + diagonals[low:high]
        for i in (
            (left.take(rows, mode="clip") == right.take(columns, mode="clip"))
            .nonzero()[0]
            .tolist()
        ):
            rows[i] += _common_prefix_length(left[rows[i] :], right[columns[i] :])
        furthest[low:high] = rows
        if furthest[centre + target_diagonal] == len(left):
            return edits
    return None

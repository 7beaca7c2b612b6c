"""Front coding of sorted byte strings, and a loser-tree merge using longest common prefix (LCP) lengths.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", IPDPS 2020.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Payload = TypeVar("Payload")

_INITIAL_COMPARE_BYTES = 8


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings. The first `known` bytes are assumed equal and skipped."""
    min_length = min(len(left), len(right))
    for end in (min(known + _INITIAL_COMPARE_BYTES, min_length), min_length):
        left_chunk = left[known:end]
        right_chunk = right[known:end]
        if left_chunk != right_chunk:
            return (
                end
                - (
                    (
                        int.from_bytes(left_chunk) ^ int.from_bytes(right_chunk)
                    ).bit_length()
                    + 7
                )
                // 8
            )
        known = end
    return min_length


def front_code(strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield `(LCP with the previous string, remaining bytes)` for each string."""
    previous = b""
    for string in strings:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes, Payload]]],
) -> Iterator[tuple[int, bytes, Payload]]:
    """Merge sorted, front-coded runs, yielding `(LCP with the previous string, string, payload)`.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. Along
    the path of the last emitted string, all LCPs are relative to that string, as is the front coding of
    its successor. Of two such candidates, the one with the longer LCP sorts first. Bytes are compared
    only when the LCPs are equal, starting after the common prefix.
    """
    num_runs, exhausted = len(runs), -1
    heads = [b""] * num_runs
    payloads = [None] * num_runs
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs

    def advance_run(run: int) -> None:
        lcp, tail, payloads[run] = next(runs[run], (exhausted, b"", None))
        heads[run] = heads[run][:lcp] + tail
        node = (num_runs + run) // 2
        while node and (other_run := losers[node]) is not None:
            if loser_lcps[node] > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    loser_lcps[node],
                )
            elif loser_lcps[node] == lcp != exhausted:
                mismatch_pos = loser_lcps[node] = common_prefix(
                    heads[run], heads[other_run], lcp
                )
                if (
                    heads[other_run][mismatch_pos : mismatch_pos + 1]
                    < heads[run][mismatch_pos : mismatch_pos + 1]
                ):
                    losers[node], run = run, other_run
            node //= 2
        losers[node], loser_lcps[node] = run, lcp

    for run in range(num_runs):
        advance_run(run)
    while num_runs and loser_lcps[0] != exhausted:
        winner = losers[0]
        yield loser_lcps[0], heads[winner], payloads[winner]
        advance_run(winner)

"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word k-mers."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from riskvane.llm.alignment import banded_edit_distance
from riskvane.llm.batches import mix_bits, rolling_hashes

_RANKS_PER_BATCH = 2**20
_COLUMNS_PER_BATCH = 2048


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeated k-mers are counted separately."""
    order = np.argsort(kmers, kind="stable")
    sorted_kmers = kmers[order]
    labelled = kmers.copy()
    if (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        ranks = np.arange(len(kmers)) - np.searchsorted(sorted_kmers, sorted_kmers)
        labelled[order] = np.where(
            ranks > 0,
            mix_bits(mix_bits(sorted_kmers + ranks.view(np.uint64))),
            sorted_kmers,
        )
    return labelled


def count_shared_kmers(
    sequences: list[np.ndarray], left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Count the labelled k-mers shared by each (left, right) pair of sequences using matrix multiplication."""
    sequence_ids = np.repeat(np.arange(len(sequences)), list(map(len, sequences)))
    labelled = np.concatenate([label_occurrences(sequence) for sequence in sequences])
    _, kmer_ids, counts = np.unique(labelled, return_inverse=True, return_counts=True)
    is_shared = counts[kmer_ids] > 1
    sequence_ids = sequence_ids[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[kmer_ids[is_shared]]
    shared_counts = np.zeros((len(left_indices), len(right_indices)))
    for batch_id in np.unique(columns // _COLUMNS_PER_BATCH):
        in_batch = columns // _COLUMNS_PER_BATCH == batch_id
        incidence = np.zeros((len(sequences), _COLUMNS_PER_BATCH), np.float32)
        incidence[sequence_ids[in_batch], columns[in_batch] % _COLUMNS_PER_BATCH] = 1
        shared_counts += incidence[left_indices] @ incidence[right_indices].T
    return shared_counts


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detection using Order MinHash locality-sensitive hashing (LSH).

    A text is represented as a sequence of k-mers of `words` lower-cased words; a shorter text forms a single
    k-mer. Similarity is one minus the edit distance between two sequences, normalised by the longer length.

    Each of the `tables` hash functions selects the `samples` lowest occurrence-labelled k-mers, which form
    the bucket key in text order. With the defaults, texts at the threshold share a bucket with probability
    99.9%, and the false negative rate at similarity 0.9 is one in 10^8.
    """

    words: int = 5
    threshold: float = 0.8
    samples: int = 4
    tables: int = 32
    seed: int = 0

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            2**64, size=(self.tables, 1), dtype=np.uint64
        ) | np.uint64(1)

    def word_hashes(self, data: bytes) -> np.ndarray:
        """Hash each lower-cased word of a UTF-8 text."""
        words = data.decode(errors="replace").lower().split()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def kmers(self, word_hashes: np.ndarray) -> np.ndarray:
        """Convert word hashes to a sequence of k-mer hashes."""
        return rolling_hashes(word_hashes, min(self.words, len(word_hashes)))

    def buckets(self, kmers: np.ndarray) -> np.ndarray:
        """Return the text's bucket key for each hash table."""
        labelled = label_occurrences(kmers)
        n_samples = min(self.samples, len(kmers))
        step = max(1, _RANKS_PER_BATCH // len(kmers))
        min_positions = [
            np.sort(
                (labelled * self._multipliers[start : start + step]).argpartition(
                    n_samples - 1
                )[:, :n_samples]
            )
            for start in range(0, self.tables, step)
        ]
        buckets = self._multipliers[:, 0]
        for sample in labelled[np.concatenate(min_positions)].T:
            buckets = mix_bits(buckets + sample)
        return buckets.view(np.int64)

    def allowed_edits(self, length: int) -> int:
        """Return the maximum edit distance that meets the similarity threshold at this sequence length."""
        return int((1 - self.threshold) * length + 1e-9)

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two k-mer sequences meet the threshold, skipping alignment if they share too few k-mers."""
        max_length = max(len(left), len(right))
        max_edits = self.allowed_edits(max_length)
        shared = np.intersect1d(
            label_occurrences(left), label_occurrences(right), assume_unique=True
        )
        return (
            max_length - len(shared) <= max_edits
            and banded_edit_distance(left, right, max_edits) is not None
        )

    def connect(
        self,
        sequences: list[np.ndarray],
        class_ids: np.ndarray,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield similar (left, right) index pairs that form a spanning forest over the classes in `class_ids`."""
        lengths = np.array(list(map(len, sequences)))
        class_ids = class_ids.copy()
        min_shared = (
            self.threshold
            * np.maximum.outer(lengths[left_indices], lengths[right_indices])
            - 1e-6
        )
        for i, mask in zip(
            left_indices,
            count_shared_kmers(sequences, left_indices, right_indices) >= min_shared,
        ):
            for j in right_indices[mask & (class_ids[right_indices] != class_ids[i])]:
                if class_ids[j] != class_ids[i] and self.similar(
                    sequences[i], sequences[j]
                ):
                    class_ids[class_ids == class_ids[j]] = class_ids[i]
                    yield i, j

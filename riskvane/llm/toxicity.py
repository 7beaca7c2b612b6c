"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic regression on the words in a text and the predicted probabilities of the
preceding categories. Later models are trained on out-of-fold probabilities, so their weights reflect
how well the earlier models generalize to unseen text. Word features use binary presence rather than
relative frequency, so an insult is not diluted in a long document.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.llm import sparse_logistic
from riskvane.llm.documents import utf8_bytes
from riskvane.llm.sparse_logistic import Postings, sigmoid
from riskvane.storage.scratch import materialize

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]")
_STEM_LENGTH = 4
_ROWS_PER_BATCH = 256


def _hash_tokens(text: bytes) -> np.ndarray:
    tokens = set(_TOKEN_PATTERN.findall(text.decode(errors="replace").lower()))
    tokens |= {
        f"{token[:_STEM_LENGTH]}-" for token in tokens if len(token) > _STEM_LENGTH
    }
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
    ).view(np.int64)


def _hash_tokens_batch(texts: pa.Array) -> pa.Array:
    """Hash the distinct lowercased words, word prefixes and symbols in each UTF-8 text."""
    return pa.array(
        [_hash_tokens(text.as_py()) for text in texts], pa.list_(pa.int64())
    )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. Each weight matrix has one column per category.

    Attributes:
        categories: Category names, in prediction order.
        words: Hashes of the words in the model's vocabulary.
        word_weights: Coefficients, with one row per word.
        chain_weights: A row of intercepts, followed by one row of coefficients per category probability.
    """

    categories: tuple[str, ...]
    words: np.ndarray
    word_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, word_sets: pa.ListArray) -> np.ndarray:
        """Predict the probability of each category for each set of word hashes."""
        vocab_indices = pc.index_in(
            word_sets.flatten(), pa.array(self.words, pa.int64())
        )
        row_indices = (
            pc.list_parent_indices(word_sets)
            .filter(vocab_indices.is_valid())
            .to_numpy()
        )
        margins = np.tile(self.chain_weights[0], (len(word_sets), 1))
        np.add.at(
            margins,
            row_indices,
            self.word_weights[vocab_indices.drop_null().to_numpy()],
        )
        probs = np.zeros_like(margins)
        for i in range(len(self.categories)):
            probs[:, i] = sigmoid(
                margins[:, i] + (probs * self.chain_weights[1:, i]).sum(axis=1)
            )
        return probs

    def probabilities(self, text: Column) -> Column:
        """Return a struct column of per-category probabilities. Null text is scored as empty text."""

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            chunks = (
                texts.slice(offset, _ROWS_PER_BATCH)
                for offset in range(0, len(texts), _ROWS_PER_BATCH)
            )
            probs = np.concatenate(
                [self.predict(_hash_tokens_batch(chunk)) for chunk in chunks]
            )
            return pa.StructArray.from_arrays(list(probs.T), self.categories)

        fields_ddl = ", ".join(f"`{category}` double" for category in self.categories)
        return F.arrow_udf(predict_probabilities, f"struct<{fields_ddl}>")(
            utf8_bytes(text)
        )


def _build_postings(word_sets: pa.ChunkedArray) -> tuple[np.ndarray, Postings]:
    hashes = pc.list_flatten(word_sets).to_numpy()
    order = np.argsort(hashes)
    row_indices = np.repeat(
        np.arange(len(word_sets), dtype=np.int32),
        pc.list_value_length(word_sets).to_numpy(),
    )[order]
    hashes = hashes[order]
    start_offsets = np.flatnonzero(
        np.append(len(hashes) > 0, hashes[1:] != hashes[:-1])
    )
    return hashes[start_offsets], Postings(
        row_indices, np.append(start_offsets, len(hashes))
    )


def fit_chain_classifiers(
    categories: Sequence[str],
    word_sets: pa.ChunkedArray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
    max_words: int,
) -> ClassifierChain:
    """Fit a classifier chain from per-row word hashes, labels (NaN if missing) and fold IDs."""
    vocabulary, postings = _build_postings(word_sets)
    word_weights = np.zeros((len(vocabulary), len(categories)))
    chain_weights = np.zeros((len(categories) + 1, len(categories)))
    chain_features = np.ones((len(labels), 1))
    for i, label in enumerate(labels.T):
        has_label = ~np.isnan(label)
        features, weights = sparse_logistic.fit(
            postings, chain_features, label, has_label, penalty, max_words
        )
        chain_weights[: i + 1, i], word_weights[features, i] = (
            weights[: i + 1],
            weights[i + 1 :],
        )
        if not has_label.any():
            chain_weights[0, i] = -np.inf
        if i + 1 == len(categories):
            break
        out_of_fold_probs = np.zeros(len(labels))
        for held_out in (fold_ids == fold for fold in np.unique(fold_ids[has_label])):
            features, weights = sparse_logistic.fit(
                postings,
                chain_features,
                label,
                has_label & ~held_out,
                penalty,
                max_words,
            )
            out_of_fold_probs[held_out] = sigmoid(
                postings.design(chain_features, features)[held_out] @ weights
            )
        chain_features = np.column_stack([chain_features, out_of_fold_probs])
    has_weight = word_weights.any(axis=1)
    # Quantize the weights to multiples of 2**-24 so that floating-point sums do not depend on order.
    quantized_weights = np.rint(word_weights[has_weight] * 2**24) / 2**24
    return ClassifierChain(
        tuple(categories), vocabulary[has_weight], quantized_weights, chain_weights
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    sample_rows: int = 25_000,
    sample_words: int = 6_000_000,
    folds: int = 3,
    penalty: float = 0.5,
    max_words: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ClassifierChain:
    """Fit a chain on a sample of the labelled documents. `labels` has the ID and a 0/1 column per category.

    Sampling is hash-based. The sample has at most `sample_rows` untruncated texts, or fewer if their
    distinct word counts sum to more than about `sample_words`. Each model uses up to `max_words` words.

    Duplicate texts are merged into one example with their mean label to prevent leakage between folds.
    A null label excludes the example for that category only, and rows with a null ID are unlabelled.
    A category with no labels gets probability 0.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_means = [F.avg(name).alias(name) for name in label_cols]
    labelled = labels.select(
        id_col, *(F.col(name).cast("double") for name in categories)
    ).toDF("id", *label_cols)
    sampled_labels = (
        labelled.groupBy("id")
        .agg(*label_means)
        .orderBy(F.xxhash64("id"))
        .limit(sample_rows)
    )

    texts = docs.select(
        F.col(id_col).alias("id"), utf8_bytes(F.col(text_col)).alias("data")
    ).join(F.broadcast(sampled_labels), "id")
    word_hashes = F.arrow_udf(_hash_tokens_batch, "array<bigint>")("data").alias(
        "words"
    )
    examples = materialize(
        texts.select(
            F.shiftrightunsigned(F.xxhash64("data"), 1).alias("draw"),
            word_hashes,
            *label_cols,
        )
    )

    word_counts = (
        examples.selectExpr("draw", "size(words) AS size")
        .distinct()
        .orderBy("draw")
        .limit(sample_rows)
        .toArrow()
    )
    sampled_hashes = word_counts["draw"].to_numpy()[
        np.cumsum(word_counts["size"].to_numpy(), dtype=np.int64) <= sample_words
    ]
    sampled_examples = examples.filter(
        F.col("draw") <= int(sampled_hashes.max(initial=-1))
    )
    sample = (
        sampled_examples.groupBy("draw")
        .agg(F.first("words").alias("words"), *label_means)
        .toArrow()
        .sort_by("draw")
    )
    label_matrix = np.column_stack([sample[name].to_numpy() for name in label_cols])
    return fit_chain_classifiers(
        categories,
        sample["words"],
        label_matrix,
        sample["draw"].to_numpy() % folds,
        penalty,
        max_words,
    )


def score_documents(
    docs: DataFrame,
    chain: ClassifierChain,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add per-category `probabilities` and `rejected` (whether the last category scores at least `threshold`).

    Every row, including duplicates, is scored on its full text. Null and empty texts are scored as
    having no words and are never rejected.
    """
    scored = docs.withColumn("probabilities", chain.probabilities(F.col(text_col)))
    return scored.withColumn(
        "rejected",
        _is_rejected(F.col("probabilities"), F.col(text_col), chain, threshold),
    )


def drop_rejected(
    docs: DataFrame,
    chain: ClassifierChain,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that `score_documents` would reject, preserving the input schema."""
    return docs.filter(
        ~_is_rejected(
            chain.probabilities(F.col(text_col)), F.col(text_col), chain, threshold
        )
    )


def _is_rejected(
    probabilities: Column, text: Column, chain: ClassifierChain, threshold: float
) -> Column:
    return (probabilities[chain.categories[-1]] >= threshold) & (
        F.octet_length(utf8_bytes(text)) > 0
    )

"""Corpus pipeline from raw documents to token ids: filter, deduplicate documents and substrings, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskvane.llm.mixing import cyclic_weights, mix_documents
from riskvane.llm.near_dedup import drop_near_duplicates
from riskvane.llm.queries import (
    SOURCE_WEIGHTS,
    fit_moderation_chain,
    load_piece_model,
    read_corpus_table,
)
from riskvane.llm.suffix_dedup import remove_duplicate_substrings
from riskvane.llm.tokenizing import tokenize
from riskvane.llm.toxicity import drop_rejected
from riskvane.storage.scratch import materialize_result

# Nearly every passage of more than 50 words is at least this long.
PASSAGE_BYTES = 250


def _select_working_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct so its output cannot overwrite any field."""
    return docs.select(*columns, F.struct("*").alias("original"))


def _apply_edited_text(edited_df: DataFrame) -> DataFrame:
    """Restore the original columns with the edited text, recomputing `n_chars` where the text changed."""
    original = F.col("original")
    n_chars = F.when(F.col("text") != original.text, F.length("text")).otherwise(
        original.n_chars
    )
    overrides = {"text": F.col("text"), "n_chars": n_chars}
    column_names = edited_df.schema["original"].dataType.names
    return edited_df.select(
        [overrides.get(name, original[name]).alias(name) for name in column_names]
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain rejects. Null and empty texts are kept."""
    return drop_rejected(docs, fit_moderation_chain(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates. Null and blank texts are kept."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages and drop documents left empty. Texts that were already null or empty are kept."""
    deduped_df = remove_duplicate_substrings(
        _select_working_columns(docs, "doc_id", "text"), min_bytes=PASSAGE_BYTES
    )
    return _apply_edited_text(deduped_df.filter("n_removed = 0 OR n_removed < n_bytes"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Texts without words are dropped."""
    mixed_df = mix_documents(
        _select_working_columns(docs, "doc_id", "text", "source"),
        cyclic_weights(SOURCE_WEIGHTS),
    )
    return _apply_edited_text(mixed_df)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, and flag whether they decode to the original."""
    # Use small batches, since earlier stages have already grown the executor heaps to their limit.
    return tokenize(docs, load_piece_model(), batch_bytes=2**20).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
    return docs

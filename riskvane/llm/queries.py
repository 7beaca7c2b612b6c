"""Predefined corpus jobs. Each takes a SparkSession and a directory of tables stored as `<name>.parquet`."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskvane.llm.chunk_dedup import remove_duplicate_chunks
from riskvane.llm.embedding_dedup import find_near_duplicate_vectors
from riskvane.llm.html_text import extract_main_text
from riskvane.llm.mixing import cyclic_weights, plan_mix
from riskvane.llm.near_dedup import assign_near_duplicate_classes
from riskvane.llm.neighbours import find_nearest_neighbours
from riskvane.llm.piece_model import PieceModel
from riskvane.llm.sharding import write_shards
from riskvane.llm.suffix_dedup import remove_duplicate_substrings
from riskvane.llm.tokenizing import tokenize
from riskvane.llm.toxicity import ClassifierChain, fit_chain, score_documents
from riskvane.llm.vector_index import build_index
from riskvane.sources.tables import table_path
from riskvane.storage.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# DuckDB reference query for `embedding_duplicates`, using a brute-force comparison of all pairs.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS linked_id
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), reachable (vec_id, reached_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached_id FROM links JOIN reachable ON linked_id = reachable.vec_id
)
SELECT vec_id, ifnull(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(reached_id) AS component_id FROM reachable GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model, by default from `TOKENIZER_DIR`. The file is only needed on the driver."""
    return PieceModel.parse(
        Path(path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)).read_bytes()
    )


def fit_moderation_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the `junk` and `toxic` labels, in that order."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    return fit_chain(
        read_corpus_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks from each document and report how much was removed."""
    deduped = remove_duplicate_chunks(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        "text",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), 5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and its predicted `toxic` flag."""
    scored = score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        fit_moderation_chain(spark, data_dir),
    )
    return scored.selectExpr(
        "doc_id",
        "rejected AS toxic",
        "probabilities.toxic AS toxic_probability",
        "probabilities.junk AS junk_probability",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a corpus-sized data mix, capped at three epochs."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def hash_shards(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Write the documents as shards, by default to scratch space, and return their shard assignments."""
    shards = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        path or f"{create_scratch_folder(spark)}/shards",
    )
    return shards.select("doc_id", "shard", "local_depth", "n_bytes")


def piece_tokens(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and report whether its token ids round-trip to the original text."""
    tokens = tokenize(
        read_corpus_table(spark, data_dir, "documents"), load_piece_model(model_path)
    )
    return tokens.select("doc_id", "n_tokens", "token_ids", "round_trip")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the representative to keep."""
    classes = assign_near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return classes.select("doc_id", "class_id", "class_size", "kept")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of near duplicates with the same label, and its connected component."""
    components = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), label_col="label"
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and report its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400 bytes or more; return removal counts and a SHA-256 of the remaining bytes."""
    deduped = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_spans = F.size("spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )

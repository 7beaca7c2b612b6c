"""Group near-duplicate documents into classes using Order MinHash buckets and banded alignment.

Documents with the same words share one `node`, so exact duplicates are never compared. Any two similar nodes
that share a bucket end up in the same class, without enumerating all pairs in the bucket:

1. Align each bucket's members with one representative, its hub. This resolves most near-duplicate groups.
2. In buckets that still hold several classes, prune members that share too few k-mers with all other
   classes combined. This resolves large groups of documents that only share a passage.
3. Compare the rest in tiles of bounded size, where one matrix product selects the candidate pairs to align.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.llm.batches import split_by_size
from riskvane.llm.documents import (
    KEY,
    join_results,
    key_schema,
    to_keyed_bytes,
    unwrap_rows,
)
from riskvane.llm.groups import (
    connected_components,
    partition_into_tiles,
    join_group_aggregate,
)
from riskvane.llm.order_minhash import OrderMinHash, label_occurrences
from riskvane.models.arrays import iter_sorted_groups
from riskvane.storage.scratch import materialize

# Target size of a tile block. Each text counts as at least `_MIN_BYTES`, which also bounds the row count.
_BLOCK_BYTES = 2**21
_MIN_BYTES = 2**11
_BATCH_BYTES = 2**22


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the key, `node` and `buckets` of every row with at least one word."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, nodes, buckets = [], [], []
            for index, data in enumerate(batch["data"]):
                if len(word_hashes := method.word_hashes(data.as_py())):
                    indices.append(index)
                    nodes.append(xxhash.xxh3_128_digest(word_hashes))
                    buckets.append(method.buckets(method.kmers(word_hashes)))
            if indices:
                yield batch.select(KEY).take(indices).append_column(
                    "node", nodes
                ).append_column("buckets", buckets)

    return texts.mapInArrow(
        sketch_batches, f"{key_schema(texts)}, node binary, buckets array<bigint>"
    )


def _filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with several classes, adding each bucket's minimum class hash as `hub`."""
    min_hash = F.min(F.xxhash64("component"))
    max_hash = F.max(F.xxhash64("component"))
    hubs = (
        members.groupBy("bucket")
        .agg(min_hash.alias("hub"), (min_hash < max_hash).alias("mixed"))
        .filter("mixed")
    )
    return join_group_aggregate(members, hubs.drop("mixed"), "bucket")


def _remap_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the component it was merged into, if any."""
    joined = df.join(components.toDF("component", "larger"), "component", "left")
    return joined.withColumn("component", F.coalesce("larger", "component")).drop(
        "larger"
    )


def _find_hub_edges(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges from hubs `a` to similar members `b`. Hub text is joined last to avoid shuffling it per member."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_kmers = lru_cache(4)(lambda data: method.kmers(method.word_hashes(data)))
        for batch in batches:
            candidates = zip(batch["ours"], batch["theirs"])
            is_similar = [
                method.similar(get_kmers(hub.as_py()), get_kmers(member.as_py()))
                for hub, member in candidates
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    hubs = texts.selectExpr("xxhash64(node) AS hub", "node AS a", "data AS ours")
    pairs = (
        members.selectExpr("hub", "node AS b")
        .distinct()
        .join(texts.toDF("b", "theirs"), "b")
        .join(hubs, "hub")
    )
    return pairs.mapInArrow(filter_similar_pairs, "a binary, b binary")


def _find_prunable_nodes(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the nodes that cannot gain an edge because too many of their labelled k-mers occur in no other class."""

    def extract_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_size(
                batch, pc.binary_length(batch["data"]), _BATCH_BYTES
            ):
                kmers = (
                    method.kmers(method.word_hashes(data.as_py()))
                    for data in chunk["data"]
                )
                labelled = [
                    label_occurrences(sequence).view(np.int64) for sequence in kmers
                ]
                yield chunk.select(["node", "component"]).append_column(
                    "kmers", labelled
                )

    nodes = texts.join(members.select("node", "component").distinct(), "node")
    node_kmers = materialize(
        nodes.mapInArrow(
            extract_kmers, "node binary, component binary, kmers array<bigint>"
        )
    )
    with_lengths = node_kmers.withColumns(
        {"class": F.xxhash64("component"), "length": F.size("kmers")}
    )
    kmers = with_lengths.select(
        "node", "class", "length", F.explode("kmers").alias("kmer")
    )
    shared_kmers = (
        kmers.groupBy("kmer")
        .agg((F.min("class") < F.max("class")).alias("shared"))
        .filter("shared")
    )
    unshared_counts = (
        join_group_aggregate(kmers, shared_kmers, "kmer", "left_anti")
        .groupBy("node", "length")
        .count()
    )
    return unshared_counts.filter(
        F.col("count") > F.col("length") * (1 - method.threshold) + 1e-6
    ).select("node")


def _links_in_tiles(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Find edges between the classes of members that share a hub.

    A hub's `main` class is that of a random member, so it is most likely the largest. Its blocks are
    numbered last and do not need to be compared with each other.
    """

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            sequences = [
                method.kmers(method.word_hashes(data.as_py())) for data in tile["data"]
            ]
            classes = tile["component"].dictionary_encode().indices.to_numpy()
            side = tile["side"].to_numpy()
            if edges := list(
                method.connect(
                    sequences,
                    classes,
                    np.flatnonzero(side <= 0),
                    np.flatnonzero(side >= 0),
                )
            ):
                yield pa.record_batch(
                    [
                        tile["component"].take(list(endpoints))
                        for endpoints in zip(*edges)
                    ],
                    ["a", "b"],
                )

    row_bytes = F.greatest(F.octet_length("data"), F.lit(_MIN_BYTES))
    classes = members.groupBy("hub", "component").agg(
        F.sum(row_bytes).alias("bytes"), F.min("node").alias("first")
    )
    main_bytes = F.min_by("bytes", "first")
    layouts = classes.groupBy("hub").agg(
        F.min_by("component", "first").alias("main"),
        F.ceil(main_bytes / _BLOCK_BYTES).alias("main_blocks"),
        F.ceil((F.sum("bytes") - main_bytes) / _BLOCK_BYTES).alias("other_blocks"),
    )
    is_main = F.col("component") == F.col("main")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(
        is_main, other_blocks + F.pmod(F.xxhash64("node"), main_blocks)
    ).otherwise(F.pmod(F.xxhash64("node"), other_blocks))
    num_partners = F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks)
    with_layout = join_group_aggregate(
        members, layouts.filter("other_blocks > 0"), "hub"
    )
    return partition_into_tiles(
        with_layout, "hub", block, num_partners, "component", "data"
    ).mapInArrow(find_tile_edges, "a binary, b binary")


def _assign_components(keyed_docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the key and class (`component`) of every row with at least one word."""
    sketches = materialize(_compute_sketches(keyed_docs, method))
    nodes = sketches.groupBy("node").agg(
        F.min(F.struct(F.struct(*KEY).alias("key"), "buckets")).alias("first")
    )
    bucket_entries = nodes.select(
        F.explode("first.buckets").alias("bucket"), F.col("node").alias("component")
    )
    members = materialize(_filter_multi_class_buckets(bucket_entries)).withColumn(
        "node", F.col("component")
    )
    candidates = nodes.select("node", "first.key").join(
        members.select("node").distinct(), "node"
    )
    texts = materialize(
        keyed_docs.withColumn("key", F.struct(*KEY))
        .join(candidates, "key")
        .select("node", "data")
    )

    members = members.filter(F.col("hub") != F.xxhash64("node"))
    hub_components = connected_components(_find_hub_edges(members, texts, method))
    assignments = _remap_components(
        sketches.select(*KEY, F.col("node").alias("component")), hub_components
    )

    unresolved = materialize(
        _filter_multi_class_buckets(
            _remap_components(members.drop("hub"), hub_components)
        )
        .drop("bucket")
        .distinct()
    )
    if unresolved.isEmpty():
        return assignments
    unresolved = materialize(
        unresolved.join(
            _find_prunable_nodes(unresolved, texts, method), "node", "left_anti"
        ).join(texts, "node")
    )
    return _remap_components(
        assignments, connected_components(_links_in_tiles(unresolved, method))
    )


def _with_duplicate_classes(
    docs: DataFrame, method: OrderMinHash, id_col: str, text_col: str
) -> DataFrame:
    assignments = _assign_components(to_keyed_bytes(docs, id_col, text_col), method)
    canonical_key = F.min(F.struct(F.isnull("id"), F.struct(*KEY).alias("key")))["key"]
    classes = assignments.groupBy("component").agg(
        F.count("*").alias("class_size"), canonical_key.alias("first")
    )
    duplicates = join_group_aggregate(
        assignments, classes.filter("class_size > 1"), "component"
    )
    duplicate_classes = duplicates.select(*KEY, "class_size", "first").distinct()

    is_first_copy = F.row_number().over(Window.partitionBy("key").orderBy("key")) == 1
    is_kept = F.col("first").isNull() | (
        (F.col("first") == F.col("key")) & is_first_copy
    )
    return join_results(docs, duplicate_classes, id_col, text_col).withColumn(
        "kept", is_kept
    )


def assign_near_duplicate_classes(
    docs: DataFrame,
    *,
    method: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `class_id` (the smallest id in the class), `class_size` and `kept` to every row.

    Exactly one row per class is kept: the one with the smallest id, with nulls last and ties broken by text
    hash. Rows with the same id and text are treated like any other duplicates. Long texts are not truncated.
    A null, empty or blank text matches nothing and is kept as a singleton class.
    """
    extra_cols = {
        "class_id": F.coalesce("first.id", "key.id"),
        "class_size": F.coalesce("class_size", F.lit(1)),
        "kept": F.col("kept"),
    }
    return unwrap_rows(
        _with_duplicate_classes(docs, method, id_col, text_col), extra_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    method: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `assign_near_duplicate_classes` marks as `kept`, with only their original columns."""
    return unwrap_rows(
        _with_duplicate_classes(docs, method, id_col, text_col).filter("kept")
    )

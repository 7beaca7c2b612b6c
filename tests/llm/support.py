"""Synthetic text generators and brute-force reference helpers for the corpus tests."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to detect name collisions.
CLASHING_COLUMNS = (
    "row key id version data node component bucket group range hash slot first piece start end vector list "
    "offset epochs partial copies"
).split()


def make_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    """Generate random space-separated words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in CLASHING_COLUMNS, with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_extras_intact(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def make_documents(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}

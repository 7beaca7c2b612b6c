"""Mix sources according to target weights, using native Spark expressions.

Documents are ordered pseudo-randomly by hash. The hash space is split into equal ranges, and a document's
word offset is the total of its source's earlier ranges plus a running sum within its own range.
No window over documents spans more than one range of a source, so a skewed source is spread over all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskvane.llm.documents import unwrap_rows, wrap_rows
from riskvane.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_RANGES_PER_TASK = 16


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using `default` for unlisted and null sources."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return F.coalesce(
        F.try_element_at(weight_map.cast("map<string,double>"), F.col("source")),
        F.lit(default),
    )


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def _compute_source_targets(
    ranges: DataFrame, weight: Column, total: float | None, max_epochs: float
) -> DataFrame:
    """Compute each source's `source_size` and `target`. The windows process only one row per source.

    Sources reach their caps in order of cap-to-weight ratio. Capping any prefix of that order and splitting
    the remaining budget by weight can only underestimate the words per unit of weight, so the maximum over
    all prefixes is the correct value.
    """
    validated_weight = F.when(weight >= 0, weight).otherwise(
        F.raise_error(F.lit("A weight is null or negative."))
    )
    sources = (
        ranges.groupBy(F.col("group.source").alias("source"))
        .agg(F.sum("range_size").alias("source_size"))
        .withColumns(
            {
                "weight": validated_weight.cast("double"),
                "cap": F.col("source_size") * float(max_epochs),
            }
        )
    )
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    total_budget = (
        F.sum("source_size").over(global_window) if total is None else F.lit(total)
    )
    capped_size = F.coalesce(
        F.sum("cap").over(cap_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    uncapped_weight = F.sum("weight").over(global_window) - F.coalesce(
        F.sum("weight").over(cap_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    words_per_weight = F.when(
        F.col("weight") > 0, F.try_divide(total_budget - capped_size, uncapped_weight)
    ).otherwise(0)
    return sources.withColumn("level", words_per_weight).select(
        F.struct("source").alias("group"),
        "source_size",
        F.least("cap", F.col("weight") * F.max("level").over(global_window)).alias(
            "target"
        ),
    )


def _allocate_word_budget(
    docs: DataFrame,
    weight: Column,
    total: float | None,
    max_epochs: float,
    size: Column,
    sort_key: Column,
    source: Column,
) -> DataFrame:
    """Return wrapped rows with their number of full `epochs` and their word count in the final `partial` epoch."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (num_partitions * _RANGES_PER_TASK).bit_length()
    rows = wrap_rows(
        docs, group=F.struct(source.alias("source")), size=size, key=sort_key
    )
    rows = rows.withColumn("range", F.shiftright("key", 64 - range_bits))

    ranges = materialize(
        rows.groupBy("group", "range").agg(F.sum("size").alias("range_size"))
    )
    cumulative_size = F.sum("range_size").over(
        Window.partitionBy("group").orderBy("range")
    )
    offsets = ranges.withColumn("offset", cumulative_size - F.col("range_size")).join(
        _compute_source_targets(ranges, weight, total, max_epochs), "group"
    )

    range_window = (
        Window.partitionBy("group", "range")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offset = F.col("offset") + F.sum("size").over(range_window) - F.col("size")
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    return rows.join(offsets, ["group", "range"]).withColumns(
        {
            "epochs": F.call_function("div", budget, epoch_size),
            "partial": F.greatest(
                F.lit(0), F.least("size", budget % epoch_size - doc_offset)
            ),
        }
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    total: float | None = None,
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many words each document contributes to the mix.

    A budget of `total` words (the corpus size by default) is split across sources by `weight`, an expression
    on `source` and `source_size` such as `named_weights`. Each source is capped at `max_epochs` times its
    size, and any excess is redistributed to the others. A source is read in full epochs and then sampled in
    random order up to its exact budget: the target rounded to a whole word. `size` can override the word
    count, for example with a column of token counts.

    Returns every row with `size`, `source_size`, `target` and `taken`, which is summed over epochs. The
    result does not depend on partitioning. Null and empty texts have size 0. A null source is treated like
    any other source. Ids only affect the random order, and duplicate rows are counted separately.
    """
    size = (
        word_count(F.col(text_col))
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    sort_key = F.xxhash64(F.lit(seed), id_col, text_col)
    allocated = _allocate_word_budget(
        docs, weight, total, max_epochs, size, sort_key, F.col(source_col)
    )
    extra_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unwrap_rows(
        allocated,
        extra_cols | {"taken": F.col("epochs") * F.col("size") + F.col("partial")},
    )


def mix_documents(
    docs: DataFrame,
    weight: Column,
    *,
    total: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row per document and zero-based `epoch` that includes it.

    The document that exhausts a source's budget is truncated after its last allocated word. Documents
    with no words contribute nothing and are dropped.
    """
    sort_key = F.xxhash64(F.lit(seed), id_col, text_col)
    allocated = _allocate_word_budget(
        docs,
        weight,
        total,
        max_epochs,
        word_count(F.col(text_col)),
        sort_key,
        F.col(source_col),
    )
    num_copies = F.col("epochs") + (F.col("partial") > 0).cast("long")
    sampled = allocated.withColumn(
        "epoch",
        F.explode(
            F.when(
                (num_copies > 0) & (F.col("size") > 0),
                F.sequence(F.lit(0), num_copies - 1),
            )
        ),
    )
    text = F.col("row")[text_col]
    is_truncated = (F.col("epoch") == F.col("epochs")) & (
        F.col("partial") < F.col("size")
    )
    prefix = F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, F.col("partial").cast("int")), ""
    )
    return unwrap_rows(
        sampled,
        {
            text_col: F.when(is_truncated, prefix).otherwise(text),
            "epoch": F.col("epoch"),
        },
    )

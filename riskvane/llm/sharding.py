"""Partition documents into size-bounded shards using extendible hashing in native Spark.

A bucket holds the documents whose hash starts with its prefix. Only buckets over the size limit are split,
on the next hash bit, so adding documents only reassigns those in buckets that overflow.

The directory is paged. Each page is indexed by a fixed number of leading hash bits, and all slots that
start with a bucket's prefix point to that bucket. One page is almost always enough. Additional pages cover
only the slots that are still oversized, which keeps the directory small even with a few huge documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskvane.llm.documents import unwrap_rows, utf8_bytes, wrap_rows
from riskvane.operators.joins import lookup_join
from riskvane.storage.scratch import materialize

SHARD_BYTES = 16 * 2**20
_HASH_BITS = 63
_EXTRA_BITS = 2
_BITS_PER_PAGE = 8


def _bit_prefix(bits: Column, bit_width: int, depth: Column) -> Column:
    """Return the leading `depth` bits of a `bit_width`-bit value."""
    return F.call_function("shiftright", bits, bit_width - depth)


def _slot(depth: int) -> Column:
    return _bit_prefix(F.col("hash"), _HASH_BITS, F.lit(depth))


def _build_directory_page(
    sizes: DataFrame, min_depth: int, page_depth: int, max_bytes: int
) -> DataFrame:
    """Map each occupied `slot` of `page_depth` bits to its `bucket`, or to null if it needs further splitting.

    A bucket is never larger than its parent, so splitting stops at the shortest prefix that fits. This allows
    a single aggregation over all prefixes instead of one pass per bit.
    """
    slots = sizes.groupBy(_slot(page_depth).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    prefixes = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(page_depth)))
    ).withColumn("prefix", _bit_prefix(F.col("slot"), page_depth, F.col("depth")))
    candidates = (
        prefixes.groupBy("depth", "prefix")
        .agg(
            (F.sum("n_bytes") > max_bytes).alias("overflows"),
            (F.min("lowest") < F.max("highest")).alias("mixed"),
        )
        .filter("NOT (overflows AND mixed)")
    )
    bucket = F.when(
        F.col("overflows").isNotNull(), F.struct("depth", "prefix", "overflows")
    )
    return (
        prefixes.join(candidates, ["depth", "prefix"], "left")
        .groupBy("slot")
        .agg(F.min(bucket).alias("bucket"))
    )


def build_directory(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build the directory pages from `hash` and `n_bytes` rows, keyed by each page's depth in bits."""
    sizes = materialize(sizes)
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    pages = {}
    min_depth = 0
    depth = (total_bytes // max_bytes).bit_length() + _EXTRA_BITS
    while True:
        pages[depth] = materialize(
            _build_directory_page(sizes, min_depth, depth, max_bytes)
        )
        oversized = pages[depth].filter("bucket IS NULL").select("slot")
        if oversized.isEmpty():
            return pages
        sizes = materialize(
            lookup_join(
                sizes.withColumn("slot", _slot(depth)), oversized, ["slot"], "left_semi"
            )
        )
        min_depth = depth + 1
        depth = min(depth + _BITS_PER_PAGE, _HASH_BITS)


def assign_shards(
    docs: DataFrame,
    *,
    max_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each row to a `shard` of at most `max_bytes` of UTF-8 text, without shuffling the texts.

    Shards are named `h` followed by the prefix bits. `local_depth` is the prefix length and `n_bytes` is
    the row's size. Null and empty texts have size 0, and null ids are hashed like any other value. Rows with
    the same id and text cannot be split by hash, so if together they exceed the limit they spill into overflow
    shards suffixed `-1`, `-2` and so on. A single text over the limit is kept intact in its own shard.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    rows = wrap_rows(
        docs,
        hash=F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - _HASH_BITS),
        n_bytes=F.octet_length(utf8_bytes(F.col(text_col))).cast("long"),
    )
    pages = build_directory(rows.select("hash", "n_bytes"), max_bytes)
    for depth, page in pages.items():
        entries = page.withColumnRenamed("bucket", f"bucket_{depth}")
        rows = lookup_join(
            rows.withColumn("slot", _slot(depth)), entries, ["slot"], "left"
        )
    rows = rows.withColumns(
        {
            "bucket": F.coalesce(*(f"bucket_{depth}" for depth in pages)),
            "overflow": F.lit(0),
        }
    )

    if not all(page.filter("bucket.overflows").isEmpty() for page in pages.values()):
        duplicate_index = (
            F.row_number().over(Window.partitionBy("hash").orderBy("n_bytes")) - 1
        )
        rows_per_shard = F.greatest(
            F.floor(F.try_divide(F.lit(max_bytes), "n_bytes")), F.lit(1)
        )
        overflow_rows = rows.filter("bucket.overflows").withColumn(
            "overflow", F.floor(duplicate_index / rows_per_shard)
        )
        rows = rows.filter("NOT bucket.overflows").unionByName(overflow_rows)

    prefix_bits = F.lpad(F.bin("bucket.prefix"), F.col("bucket.depth"), "0")
    shard = F.concat_ws(
        "-",
        F.concat(F.lit("h"), prefix_bits),
        F.nullif("overflow", F.lit(0)).cast("string"),
    )
    return unwrap_rows(
        rows,
        {
            "n_bytes": F.col("n_bytes"),
            "local_depth": F.col("bucket.depth"),
            "shard": shard,
        },
    )


def write_shards(
    docs: DataFrame,
    path: str,
    *,
    max_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard from `assign_shards` to the new directory `path` and read the result back."""
    sharded = assign_shards(docs, max_bytes=max_bytes, id_col=id_col, text_col=text_col)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)

"""Join helpers for skewed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
ROWS_PER_SALT_BUCKET = 2_000
MAX_SALT_BUCKETS = 4096
MAX_HOT_KEYS = 10_000
BLOOM_FILTER_WORDS = 2**20


def hot_keys(
    rows: DataFrame, keys: list[str], rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return keys with more than `rows_per_slice` rows, with their salt bucket count in `_slices`.

    Only the `MAX_HOT_KEYS` largest are returned, to bound the result size. Any remaining key has too
    small a share of the rows to cause a straggler task.
    """
    return (
        rows.groupBy(keys)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > rows_per_slice)
        .orderBy(F.desc("_size"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys,
            f"least(ceil(_size / {rows_per_slice}), {MAX_SALT_BUCKETS}) AS _slices",
        )
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    hot: DataFrame | None = None,
    split_copies: bool = False,
    single_pass: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join, salting the hot keys of `rows` to spread them across tasks. The result matches a regular join.

    All other keys are joined unsalted, on the inputs' existing partitioning. A row's salt is derived
    from its content and partition id, so unlike a random salt it is deterministic across
    task retries.

    Args:
        rows: The potentially skewed side.
        lookup: The side with few rows per key. Rows with a hot key are replicated to every salt bucket.
        keys: The join columns.
        how: inner, left, left_semi or left_anti.
        hot: Precomputed `hot_keys` of `rows`, if available from a cheaper table. May use a subset of `keys`.
        split_copies: Also spread duplicate rows within a partition, at the cost of sorting it.
            Worthwhile when each row matches a large amount of data.
        single_pass: If any key is hot, include all other keys in the salted shuffle, with one bucket each. Both
            sides are then computed once instead of twice, which helps when `lookup` is small but expensive.
        tasks: Number of partitions for the salted join. Defaults to the session's shuffle partitions.
    """
    spark = rows.sparkSession
    hot_keys_table = (hot_keys(rows, keys) if hot is None else hot).toArrow()
    if not len(hot_keys_table):
        return rows.join(lookup, keys, how)
    hot = F.broadcast(spark.createDataFrame(hot_keys_table))
    hot_key_columns = [key for key in keys if key in hot.columns]
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.withColumn("_slice", salt).drop("_slices", "_position")
        # Without the repartition and hint, Spark may broadcast or coalesce a small side and undo the salting.
        return salted.repartition(tasks, *keys, "_slice").hint("merge")

    def join_bucket_counts(df: DataFrame) -> DataFrame:
        return (
            df.join(hot, hot_key_columns, "left").fillna(1, "_slices")
            if single_pass
            else df.join(hot, hot_key_columns)
        )

    rows_to_salt = join_bucket_counts(rows)
    if split_copies:
        rows_to_salt = rows_to_salt.sortWithinPartitions(rows.columns).withColumn(
            "_position", F.monotonically_increasing_id()
        )
    row_salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *rows_to_salt.columns), "_slices"
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1))
    salted_result = salt_and_repartition(rows_to_salt, row_salt).join(
        salt_and_repartition(join_bucket_counts(lookup), all_salts),
        [*keys, "_slice"],
        how,
    )
    if single_pass:
        return salted_result.drop("_slice")
    unsalted_rows = (
        rows.join(hot, hot_key_columns, "left")
        .filter("_slices IS NULL")
        .select(rows.columns)
    )
    return unsalted_rows.join(lookup, keys, how).unionByName(
        salted_result.drop("_slice")
    )


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table of `row_count` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` to those matching `keys` without shuffling them. False positives are possible.

    Each key sets one bit in a broadcast bitset of at most `BLOOM_FILTER_WORDS` 64-bit words.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), BLOOM_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bitset = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    return rows.join(
        bitset,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Count a materialised lookup table, then use a broadcast join if it is small and `salted_join` otherwise."""
    if fits_broadcast(lookup.count()):
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how)

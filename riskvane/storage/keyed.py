"""Tables that incremental and streaming jobs upsert by key."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskvane.operators.joins import fits_broadcast, apply_bloom_filter
from riskvane.storage import files, sizing
from riskvane.storage.commits import (
    CHANGES,
    COMPACTED,
    LISTED_CHANGES,
    SNAPSHOT,
    CommitLog,
    Layout,
)
from riskvane.storage.relations import Relation

# Rewrite the snapshot only once the change files reach this fraction of its size.
_COMPACTION_RATIO = 0.1
# A hash join's build side cannot spill, so use a sort-merge join above this many changed keys per bucket.
_HASHED_KEYS_PER_BUCKET = 2_000_000


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Filter `df` to the keys in `keys_df`, which must contain `key_count` distinct rows."""
    if fits_broadcast(key_count):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    # Use an inner join: Spark would push a semi join below a union, preventing downstream reuse of its shuffle.
    return apply_bloom_filter(df, keys_df).join(keys_df, keys_df.columns)


class KeyedTable:
    """A merge-on-read table consisting of a snapshot and subsequent upserts.

    An upsert writes only its own rows, and a key lookup reads only the partitions containing those keys,
    so batch cost scales with batch size rather than table size. A full read scans the snapshot once
    without shuffling it. Upserts are idempotent, so a batch can safely be replayed after a restart.
    To keep reads cheap, the table is compacted after `compact_after` upserts, or after an upsert that is
    too large for the current layout. Each new snapshot's layout is chosen based on its size.

    Pass `by_key=True` to skip the write shuffle if `sizing.repartition_if_large` already partitioned by key.
    """

    def __init__(self, commit_log: CommitLog, relation: Relation, compact_after: int):
        self._commits = commit_log
        self._relation = relation
        self._compact_after = compact_after
        self._schema = f"{relation.schema}, _deleted boolean, _commit bigint"
        self.key = list(relation.key)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return any(self._commits.current())

    def initialize(self, df: DataFrame, *, by_key: bool = False) -> None:
        """Write the initial snapshot. Do nothing if the table already exists."""
        if not self.exists():
            self._write_snapshot(
                self._relation.conform(df), files.input_size(df), by_key
            )

    def upsert(
        self,
        df: DataFrame,
        *,
        clear: DataFrame | None = None,
        listed: bool = False,
        by_key: bool = False,
    ) -> DataFrame:
        """Upsert `df`, replacing all stored rows with matching non-null keys, and return the written rows.

        Keys in `clear` that have no new rows are deleted in the same commit. Set `listed` only if `clear`
        contains every key in `df`. Readers can then get the changed keys from the tombstones alone.
        """
        if listed and clear is None:
            raise ValueError("A listed upsert needs its keys in `clear`.")
        changes_df = self._relation.conform(df).withColumn("_deleted", F.lit(False))
        if clear is not None:
            tombstones_df = clear.select(*self.key, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        snapshot_path, change_paths = self._commits.current()
        changes_df = changes_df.withColumn(
            "_commit", F.lit(self._commits.next_number()).cast("long")
        )
        layout = self._change_layout(snapshot_path)
        path = self._commits.write(
            changes_df,
            LISTED_CHANGES if listed else CHANGES,
            layout=layout,
            by_key=by_key,
        )
        if len(change_paths) + 1 >= self._compact_after or layout.is_outgrown_by(
            files.size(self._commits.spark, path)
        ):
            self.compact()
        return self._live_rows(self._scan([path]))

    def compact(self) -> None:
        """Compact the upserts into a single commit, or into a new snapshot if they are large enough."""
        spark = self._commits.spark
        snapshot_path, change_paths = self._commits.current()
        if not change_paths:
            return
        changed_bytes = sum(files.size(spark, path) for path in change_paths)
        snapshot_bytes = files.size(spark, snapshot_path) if snapshot_path else 0
        if changed_bytes < _COMPACTION_RATIO * snapshot_bytes:
            latest_df = self._newest(self._scan(change_paths), change_paths)
            self._commits.write(
                latest_df, COMPACTED, layout=self._change_layout(snapshot_path)
            )
        else:
            self._write_snapshot(self.read(), snapshot_bytes + changed_bytes)

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        snapshot_path, change_paths = self._commits.current()
        dfs = [self._newest(self._scan(change_paths), change_paths)]
        if snapshot_path and change_paths:
            dfs.append(self._without(snapshot_path, self._changed_keys(change_paths)))
        elif snapshot_path:
            dfs.append(self._scan([snapshot_path]))
        return self._live_rows(reduce(DataFrame.unionByName, dfs))

    def read_for(self, keys_df: DataFrame, *, merged: bool = True) -> DataFrame:
        """Return the current rows matching `keys_df`, whose columns must be a prefix of the table key.

        Partitions and pages of the sorted Parquet files that cannot contain the keys are skipped. With
        `merged=False`, superseded rows are also returned, which is cheaper and sufficient for a max aggregation.
        """
        snapshot_path, change_paths = self._commits.current()
        paths = [snapshot_path, *change_paths] if snapshot_path else change_paths
        layout = self._change_layout(snapshot_path)
        keys_df = keys_df.distinct()
        first_key = F.col(self.key[0])
        agg_exprs = (
            F.count("*").alias("size"),
            F.min(first_key).alias("low"),
            F.max(first_key).alias("high"),
        )
        partition_stats = keys_df.groupBy(layout.part()).agg(*agg_exprs).collect()
        key_count = sum(row.size for row in partition_stats)
        in_range = reduce(
            Column.__or__,
            (first_key.between(row.low, row.high) for row in partition_stats),
            F.lit(False),
        )
        df = self._scan(
            paths, [row.part for row in partition_stats] if layout.parts > 1 else None
        )
        if (
            merged
            and len(partition_stats) == layout.parts
            and sizing.estimate_task_count(df)
        ):
            # No partition can be pruned, and a full read merges the changes without shuffling the snapshot.
            return _filter_by_keys(self.read().filter(in_range), keys_df, key_count)
        df = _filter_by_keys(df.filter(in_range), keys_df, key_count)
        return self._live_rows(self._newest(df, paths) if merged else df)

    def _write_snapshot(
        self, df: DataFrame, size_bytes: int, by_key: bool = False
    ) -> None:
        self._commits.write(
            df,
            SNAPSHOT,
            layout=Layout.for_size(self._relation.key, size_bytes),
            by_key=by_key,
        )

    def _change_layout(self, snapshot_path: str | None) -> Layout:
        key = self._relation.key
        return Layout(key, Layout.of(key, snapshot_path).parts if snapshot_path else 1)

    def _changed_keys(self, paths: list[str]) -> DataFrame:
        """Return the keys upserted or deleted by the commits at `paths`, possibly with duplicates."""
        listed_df = self._scan(
            [path for path in paths if path.endswith(LISTED_CHANGES)]
        )
        unlisted_df = self._scan(
            [path for path in paths if not path.endswith(LISTED_CHANGES)]
        )
        return unlisted_df.unionByName(listed_df.filter("_deleted")).select(self.key)

    def _without(self, snapshot_path: str, keys_df: DataFrame) -> DataFrame:
        """Anti-join the snapshot with `keys_df`, which is broadcast or repartitioned to match its buckets.

        Each task keeps only the keys in memory and streams the snapshot rows, regardless of key skew.
        """
        layout = Layout.of(self._relation.key, snapshot_path)
        key_count = keys_df.count()
        if fits_broadcast(key_count):
            return self._scan([snapshot_path]).join(
                F.broadcast(keys_df), self.key, "left_anti"
            )
        if not layout.buckets:
            return self._scan([snapshot_path]).join(
                keys_df.distinct(), self.key, "left_anti"
            )
        snapshot_df = layout.scan_buckets(
            self._commits.spark, snapshot_path, self._schema
        )
        keys_df = keys_df.distinct().repartition(layout.buckets, *self.key)
        max_keys = _HASHED_KEYS_PER_BUCKET * layout.buckets
        join_hint = (
            "shuffle_hash"
            if key_count <= max_keys or keys_df.count() <= max_keys
            else "merge"
        )
        return snapshot_df.join(keys_df.hint(join_hint), self.key, "left_anti")

    def _scan(
        self, paths: list[str], partition_ids: list[int] | None = None
    ) -> DataFrame:
        """Read the stored rows without merging. `_deleted` and `_commit` are null for snapshot rows."""
        spark = self._commits.spark
        if partition_ids is not None:
            dir_names = {f"part={partition_id}" for partition_id in partition_ids}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.list_names(spark, path)
                if name in dir_names
            ]
        if not paths:
            return self._relation.empty(spark).selectExpr(
                "*", "false AS _deleted", "0L AS _commit"
            )
        return spark.read.schema(self._schema).parquet(*paths, recursiveFileLookup=True)

    def _newest(self, df: DataFrame, paths: list[str]) -> DataFrame:
        if len(paths) < 2:
            return df
        last_commit = F.max("_commit").over(Window.partitionBy(self.key))
        return (
            sizing.repartition_if_large(df, *self.key)
            .withColumn("_last", last_commit)
            .filter("_commit <=> _last")
            .drop("_last")
        )

    def _live_rows(self, df: DataFrame) -> DataFrame:
        return df.filter("_deleted IS NOT TRUE").select(self._relation.columns)

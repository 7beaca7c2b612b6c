"""Atomic commits on plain Parquet.

Every write to a table goes into a new versioned directory and is committed only once Spark writes the
`_SUCCESS` marker. Nothing is overwritten, so an interrupted job leaves the table unchanged and
concurrent readers keep a consistent snapshot. Each table supports only one writer at a time.
"""

import math
import re
import time
import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskvane.functions.expressions import quote_literal
from riskvane.storage import files, sizing

# Commit kinds: a full snapshot, one batch of changes, or a compaction of all changes since the last snapshot.
SNAPSHOT = "snapshot"
CHANGES = "changes"
COMPACTED = "folded"
# A batch of changes that includes a tombstone for every key it modifies.
LISTED_CHANGES = f"listed-{CHANGES}"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"\d{{10}}(?:-(\d+)x(\d+))?-(?:{SNAPSHOT}|{CHANGES}|{LISTED_CHANGES}|{COMPACTED})"
)
_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

FILE_BYTES = 128 * 2**20
# One task reads a whole bucket, across all partition directories.
BUCKET_BYTES = 8 * 2**20
RETENTION = timedelta(hours=6)


@dataclass(frozen=True)
class Layout:
    """Partitioning and bucketing scheme for a commit directory of a keyed table.

    Rows are hash-partitioned on the first key column into `parts` subdirectories, so reads of a few series
    can prune partitions. Each partition is bucketed by the full key, so changes can be joined without
    shuffling the stored rows. Change directories use their snapshot's partitioning and are not bucketed.
    """

    key: tuple[str, ...]
    parts: int = 1
    buckets: int = 0

    @classmethod
    def for_size(cls, key: tuple[str, ...], size: int) -> "Layout":
        """Choose a layout for `size` bytes, targeting at most `FILE_BYTES` per file and `BUCKET_BYTES` per bucket."""
        file_count = size // FILE_BYTES + 1
        partition_count = round(file_count ** (1 / 3))
        return cls(
            key,
            partition_count,
            sizing.next_power_of_two(
                max(file_count / partition_count, size / BUCKET_BYTES)
            ),
        )

    @classmethod
    def of(cls, key: tuple[str, ...], folder: str) -> "Layout":
        """Parse the layout from a commit directory's name."""
        partition_count, bucket_count = _COMMIT_FOLDER_PATTERN.fullmatch(
            folder.rpartition("/")[2]
        ).groups()
        return cls(key, int(partition_count or 1), int(bucket_count or 0))

    def is_outgrown_by(self, size: int) -> bool:
        """Return whether `size` bytes alone would need more partitions than this layout has."""
        return self.for_size(self.key, size).parts > self.parts

    def part(self) -> Column:
        """Return the partition column, computed from a hash of the first key column."""
        return F.pmod(F.xxhash64(self.key[0]), self.parts).cast("int").alias("part")

    def save(
        self,
        df: DataFrame,
        folder: str,
        options: dict[str, int | str],
        by_key: bool = False,
    ) -> None:
        """Write `df` to a new directory in this layout. `by_key` skips the shuffle for data partitioned by key."""
        needs_clustering = self.parts > 1 or self.buckets > 1
        if needs_clustering and not by_key:
            file_key = F.struct(
                self.part(), F.pmod(F.hash(*self.key), self.buckets or 1)
            )
            df = (
                df.withColumn("_file", file_key)
                .hint("rebalance", "_file")
                .drop("_file")
            )
        writer = (
            df.select("*", self.part()).write.partitionBy("part")
            if self.parts > 1
            else df.write
        )
        if not self.buckets:
            writer.options(**options).parquet(folder)
            return
        if needs_clustering:
            writer = writer.sortBy(*self.key)
        # Bucketing requires a catalog table. The table is external, so dropping it keeps the files.
        temp_table = f"bucketed_{uuid.uuid4().hex}"
        writer.bucketBy(self.buckets, *self.key).saveAsTable(
            temp_table, "parquet", path=folder, **options
        )
        df.sparkSession.sql(f"DROP TABLE {temp_table}")

    def scan_buckets(self, spark: SparkSession, folder: str, schema: str) -> DataFrame:
        """Read a directory as a bucketed table, so Spark knows that it is partitioned by key."""
        temp_table = f"bucketed_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {temp_table} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.buckets} BUCKETS LOCATION {quote_literal(folder)}"
        )
        df = spark.table(temp_table)
        spark.sql(f"DROP TABLE {temp_table}")
        return df


class CommitLog:
    """Manage the versioned commit directories of the table at `path`.

    A directory written by this instance is deleted by a later write, once it has been superseded for longer
    than `retention`. Directories from earlier runs are never deleted; `superseded` lists the obsolete ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ):
        self.spark = spark
        self.path = path
        self._retention = retention.total_seconds()
        self._superseded_since: dict[str, float] = {}

    def next_number(self) -> int:
        """Return a version number higher than that of any earlier write, committed or not."""
        names = self._names()
        return int(names[-1].partition("-")[0]) + 1 if names else 1

    def write(
        self,
        df: DataFrame,
        kind: str,
        *,
        layout: Layout | None = None,
        by_key: bool = False,
        **options: int | str,
    ) -> str:
        """Write `df` as a new commit of the given kind and return its path."""
        layout_suffix = f"-{layout.parts}x{layout.buckets}" if layout else ""
        folder = f"{self.path}/{self.next_number():010d}{layout_suffix}-{kind}"
        options[_WRITE_SUCCESS_MARKER] = "true"
        with sizing.sized_for(df):
            if layout:
                layout.save(df, folder, options, by_key)
            else:
                df.write.options(**options).parquet(folder)
        self._expire()
        self._superseded_since[folder] = math.inf
        return folder

    def current(self) -> tuple[str | None, list[str]]:
        """Return the latest committed snapshot, if any, and the change directories to apply to it, newest first."""
        changes, found_compaction = [], False
        for name in reversed(self._names()):
            folder = f"{self.path}/{name}"
            is_snapshot = name.endswith(SNAPSHOT)
            if (found_compaction and not is_snapshot) or not files.exists(
                self.spark, f"{folder}/_SUCCESS"
            ):
                continue
            if is_snapshot:
                return folder, changes
            changes.append(folder)
            found_compaction = name.endswith(COMPACTED)
        return None, changes

    def superseded(self) -> list[str]:
        """List the older directories that the table no longer needs and that a retention policy may expire."""
        snapshot, changes = self.current()
        active_folders = {snapshot or "", *changes}
        folders = (f"{self.path}/{name}" for name in self._names())
        return [
            folder
            for folder in folders
            if folder not in active_folders and folder < max(active_folders)
        ]

    def _expire(self) -> None:
        now = time.monotonic()
        superseded_since = self._superseded_since
        for folder in (
            superseded_since.keys() & self.superseded() if superseded_since else ()
        ):
            superseded_since[folder] = min(superseded_since[folder], now)
            if now - superseded_since[folder] > self._retention:
                files.remove_folder(self.spark, folder)
                del superseded_since[folder]

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if _COMMIT_FOLDER_PATTERN.fullmatch(name)
        ]

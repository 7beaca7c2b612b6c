"""Read input directories as streams and start jobs that checkpoint to the store."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskvane.schemas import INPUT_TABLES
from riskvane.sources.tables import read_feeds
from riskvane.storage.commits import SNAPSHOT, CommitLog
from riskvane.storage.store import Store

_MIN_ROWS_PER_FILE = 25_000


def read_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in `path`, using the schema of the named input table.

    `maxFileAge` is raised because by default Spark skips files over a week older than the newest file.
    """
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def _rows_per_file(df: DataFrame, num_batches: int) -> int:
    rows_per_batch = math.ceil(df.count() / num_batches)
    files_per_batch = min(
        df.sparkSession.sparkContext.defaultParallelism,
        rows_per_batch // _MIN_ROWS_PER_FILE,
    )
    return math.ceil(rows_per_batch / max(files_per_batch, 1))


def replay(store: Store, table_name: str, path: str, num_batches: int = 3) -> DataFrame:
    """Replay a static input table as several micro-batches to backfill a streaming job.

    Batches consist of whole files, so a table with too few files is first copied and split. The copy is
    written once and kept in the store, because a restarted job must see the files it already processed.
    Use `read_stream` for a directory that is still receiving files.
    """
    spark = store.spark
    source_df = read_feeds(spark, table_name, path)
    commit_log = CommitLog(spark, f"{store.location}/replay/{table_name}")
    copy_path, _ = commit_log.current()
    if not copy_path and len(source_df.inputFiles()) < num_batches:
        copy_path = commit_log.write(
            source_df,
            SNAPSHOT,
            maxRecordsPerFile=_rows_per_file(source_df, num_batches),
        )
    input_files = read_feeds(spark, table_name, copy_path or path).inputFiles()
    return read_stream(
        spark, table_name, copy_path or path, math.ceil(len(input_files) / num_batches)
    )


def build_stream_writer(
    df: DataFrame, store: Store, job_name: str, every: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers at the `every` interval, or uses `availableNow` if it is unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return df.writeStream.option(
        "checkpointLocation", store.checkpoint_path(job_name)
    ).trigger(**trigger)


def start(
    df: DataFrame,
    store: Store,
    job_name: str,
    on_batch: Callable[[DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's new or changed rows to `on_batch`."""
    writer = build_stream_writer(df, store, job_name, every).outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: on_batch(batch_df)).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its exception."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()

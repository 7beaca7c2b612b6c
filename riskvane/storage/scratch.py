"""Intermediate results that survive executor loss: written to the checkpoint directory or persisted with lineage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riskvane.storage import files, sizing

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CACHED_PLAN_PARTITIONING_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_intermediate_paths: ContextVar[list[str]] = ContextVar("made_on_the_way")


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends.

    Only a session that runs in a single process may leave that setting out.
    """
    path = f"{_checkpoint_root(spark).rstrip('/')}/riskvane-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    _intermediate_paths.get([]).append(path)
    return path


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage.

    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with _enable_shuffle_cleanup(spark):
        frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame with parallelism scaled to its input, or return it unchanged if the input is small.

    Intended for aggregations: `sizing.repartition_if_large` cannot control their scan or partial-aggregate shuffle.
    """
    if not sizing.estimate_task_count(frame):
        return frame
    with sizing.sized_for(frame):
        return materialize(frame)


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame to executor disk for reuse within the block, and unpersist it on exit.

    Unlike `materialize`, this leaves no files behind, so it is safe to use in every micro-batch.
    """
    conf = frame.sparkSession.conf
    original_value = conf.get(_CACHED_PLAN_PARTITIONING_CONF)
    with sizing.sized_for(frame):
        try:
            # Required for AQE to coalesce small partitions and split skewed ones in the cached plan.
            conf.set(_CACHED_PLAN_PARTITIONING_CONF, "true")
            yield frame.persist(StorageLevel.DISK_ONLY)
        finally:
            conf.set(_CACHED_PLAN_PARTITIONING_CONF, original_value)
            frame.unpersist()


def materialize_result(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediate scratch tables it created."""
    scratch_paths: list[str] = []
    token = _intermediate_paths.set(scratch_paths)
    try:
        frame = build_fn()
    finally:
        _intermediate_paths.reset(token)
    result_df = materialize(frame)
    for path in scratch_paths:
        files.remove_folder(frame.sparkSession, path)
    return result_df

"""Scale task counts with input size to keep the data volume per task bounded.

An observation takes about five bytes in Parquet and twenty times that in a sort or a hash table. Spark's default
input splits and a fixed number of shuffle partitions would therefore require gigabytes of memory per task.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from riskvane.storage import files

# Target on-disk bytes per task, and the maximum input size for which session settings are left unchanged.
TASK_BYTES = 4 * 2**20
SMALL_BYTES = 64 * 2**20
_SHUFFLE_BYTES_PER_TASK = "16m"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def next_power_of_two(minimum: float) -> int:
    """Return the smallest power of two >= `minimum`, so hash partition and bucket counts divide evenly."""
    return 1 << max(math.ceil(minimum) - 1, 0).bit_length()


def estimate_task_count(frame: DataFrame) -> int | None:
    """Estimate a task count from the size of the DataFrame's input files, or return None for small inputs."""
    input_bytes = files.input_size(frame)
    if input_bytes <= SMALL_BYTES:
        return None
    return next_power_of_two(
        max(
            input_bytes / TASK_BYTES,
            int(frame.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF)),
        )
    )


def repartition_if_large(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large DataFrame by `keys` using its estimated task count, replacing the next shuffle on them."""
    num_tasks = estimate_task_count(frame)
    return frame.repartition(num_tasks, *keys) if num_tasks else frame


@contextmanager
def sized_for(frame: DataFrame) -> Iterator[None]:
    """Set scan and shuffle parallelism to the estimated task count, and restore the session config on exit."""
    conf = frame.sparkSession.conf
    num_tasks = estimate_task_count(frame)
    if not num_tasks:
        yield
        return
    overrides = {
        _SHUFFLE_PARTITIONS_CONF: num_tasks,
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES_PER_TASK,
    }
    original_values = {name: conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)

"""File system utilities that use the Hadoop FileSystem API to support any shared storage."""

from pyspark.sql import DataFrame, SparkSession

_SAMPLED_FILES = 32


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, hadoop_path = _resolve(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Intended only for directories created by this run."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)


def input_size(df: DataFrame) -> int:
    """Estimate the total size in bytes of a DataFrame's input files from a sample of them."""
    spark = df.sparkSession
    input_files = df.inputFiles()
    sample = input_files[:: len(input_files) // _SAMPLED_FILES + 1]
    sizes = [size(spark, getattr(spark._jvm, "java.net.URI")(uri)) for uri in sample]
    return sum(sizes) * len(input_files) // max(len(sample), 1)

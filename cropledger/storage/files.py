"""File utilities for any Hadoop file system accessible from the Spark session."""

from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def parquet_counts(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Read the row and value counts from the footer of a Parquet file listed by ``DataFrame.inputFiles``.

    The value count is the largest per-column count in each row group, summed over the row groups.
    """
    file_system, hadoop_path = _resolve_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    with closing(file_system.open(hadoop_path)) as stream:
        footer_end = file_system.getFileStatus(hadoop_path).getLen() - 8
        stream.seek(footer_end)
        stream.seek(footer_end - int.from_bytes(stream.readNBytes(4), "little"))
        footer = pq.read_metadata(pa.BufferReader(bytes(stream.readAllBytes())))
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    num_values = sum(
        max(group.column(i).num_values for i in range(footer.num_columns))
        for group in row_groups
    )
    return footer.num_rows, num_values


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``. Returns an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str, *, draft: str) -> None:
    """Create a small file atomically by writing to the temporary path ``draft`` and renaming it.

    Raises ``FileExistsError`` instead of overwriting an existing file.
    """
    file_system, target_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, draft)
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)

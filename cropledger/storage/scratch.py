"""Scratch storage that survives executor loss."""

import atexit
import functools
import re
import tempfile
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from cropledger.storage import files
from cropledger.storage.shared_files import temporary_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


@functools.cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return this process's temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="cropledger-", ignore_cleanup_errors=True)


def _resolve_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file:{_process_temp_folder().name}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint folder.

    The checkpoint folder is optional only in local mode, where it defaults to a temporary folder.
    """
    return f"{_resolve_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@functools.cache
def _staging_folder(shared: str) -> str:
    """Return this process's staging folder for intermediate results, which is deleted on exit."""
    exit_stack = ExitStack()
    atexit.register(exit_stack.close)
    return exit_stack.enter_context(temporary_folder(shared, "stages"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the staging folder and return a scan of the result.

    This truncates lineage in iterative jobs and lets several consumers reuse an expensive result.
    Unlike a cache, the written table survives executor loss and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    folder = f"{_staging_folder(files.qualify_path(spark, _resolve_checkpoint_folder(spark)))}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

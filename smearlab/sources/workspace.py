"""Working directories on shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="smearlab-", ignore_cleanup_errors=True)


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory when the context exits."""
    scratch_dir = make_unique_path(spark, name)
    try:
        yield scratch_dir
    finally:
        filesystem, path = resolve_hadoop_path(spark, scratch_dir)
        filesystem.delete(path, True)


def materialize(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Truncate the lineage by writing ``df`` to a new directory and reading it back.

    Defaults to a unique directory on shared storage that is deleted when the application exits.
    """
    spark = df.sparkSession
    target_dir = output_dir or make_unique_path(spark, "rows")
    df.write.parquet(target_dir)
    if not output_dir:
        filesystem, path = resolve_hadoop_path(spark, target_dir)
        filesystem.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(target_dir)


@contextmanager
def chained_writes(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield an asynchronous :func:`materialize`, so the next plan can be built while a write is in progress.

    Writes run sequentially, and a failure aborts the chain. Until the context exits, only later writes may read a result.
    """
    pending_write = None

    def write_and_refresh(
        df: DataFrame, output_dir: str, materialized_df: DataFrame
    ) -> None:
        df.write.parquet(output_dir, mode="append")
        # The file listing was cached while the directory was empty. Refreshing a view updates it for all dependent plans.
        view_name = f"stored_{uuid.uuid4().hex}"
        materialized_df.createTempView(view_name)
        try:
            spark.catalog.refreshTable(view_name)
        finally:
            spark.catalog.dropTempView(view_name)

    def submit_write(df: DataFrame, output_dir: str) -> DataFrame:
        nonlocal pending_write
        filesystem, path = resolve_hadoop_path(spark, output_dir)
        if filesystem.exists(path):
            raise FileExistsError(output_dir)
        filesystem.mkdirs(path)
        materialized_df = spark.read.schema(df.schema).parquet(output_dir)
        if pending_write:
            pending_write.result()
        pending_write = pool.submit(
            inheritable_thread_target(spark)(write_and_refresh),
            df,
            output_dir,
            materialized_df,
        )
        return materialized_df

    with ThreadPoolExecutor(1) as pool:
        yield submit_write
    if pending_write:
        pending_write.result()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark's readers and writers use for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

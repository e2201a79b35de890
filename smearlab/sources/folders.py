"""Distributed listing and reading of image directories on shared storage.

Spark's built-in file sources skip empty files and names that start with '.' or '_', and hold the whole listing in
driver memory. Here the listing is a regular DataFrame that can be filtered and joined before any file is opened.
A root is either a path mounted on every executor or the URI of a filesystem that Arrow supports.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, timestamp_millis

from smearlab.batches import map_batches, get_num_partitions
from smearlab.sources.workspace import materialize

_PATHS_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 100
_FILE_METADATA_SCHEMA = "size_bytes bigint, modified_ms bigint"

# Reading small files from remote storage is latency-bound, so each task reads several concurrently.
_PARALLEL_READS = 8


def scan_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] | None = None,
    recursive: bool = False,
) -> DataFrame:
    """List files without opening them: ``file_path`` (root-relative), ``root``, ``size_bytes`` and ``modified_at``.

    Lists the given top-level folders, or the root by default, and includes subdirectories only if ``recursive``.
    A missing folder yields no files; a missing root raises an error. The listing is materialized once, so downstream
    stages and retried tasks all see the same snapshot.
    """
    filesystem, base_path = resolve_arrow_path(root)
    root = root if "://" in root else base_path
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"no picture folder at {root}")
    prefixes = [""] if folders is None else [f"{folder}/" for folder in folders]
    prefix_col = get(lit(prefixes), col("id").cast("int")).alias("file_path")
    entries_df = materialize(
        _list_folder_entries(
            spark.range(len(prefixes), numPartitions=len(prefixes)).select(prefix_col),
            root,
        )
    )
    paths_df = (
        _list_recursively(entries_df, root) if recursive else entries_df
    ).filter(~col("file_path").endswith("/"))

    def stat_batch(batch: pa.RecordBatch) -> dict:
        file_infos = filesystem.get_file_info(
            [f"{base_path}/{path}" for path in batch["file_path"].to_pylist()]
        )
        return dict(
            zip(
                ("size_bytes", "modified_ms"), zip(*map(_get_file_metadata, file_infos))
            )
        )

    # Remote listings include size and mtime. Mounted paths need one stat call per file, so spread those across tasks.
    paths_df = paths_df.repartition(
        get_num_partitions(spark, paths_df.count()), "file_path"
    )
    metadata_df = (
        paths_df
        if "://" in root
        else map_batches(paths_df, stat_batch, _FILE_METADATA_SCHEMA)
    )
    # Use millisecond precision to match Spark's built-in file sources.
    files_df = metadata_df.select(
        "file_path", "size_bytes", timestamp_millis("modified_ms").alias("modified_at")
    )
    return materialize(files_df.filter(col("size_bytes").isNotNull())).withColumn(
        "root", lit(root)
    )


def with_content(files_df: DataFrame) -> DataFrame:
    """Add each file's bytes as ``content``, or null if the file no longer exists. No-op if the column is present."""
    if "content" in files_df.columns:
        return files_df
    resolved_roots = {}

    def read_file(root: str, path: str) -> bytes | None:
        filesystem, base_path = resolved_roots[root]
        try:
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    def read_batch(batch: pa.RecordBatch) -> dict:
        roots = batch["root"].to_pylist()
        resolved_roots.update(
            {
                root: resolve_arrow_path(root)
                for root in set(roots) - resolved_roots.keys()
            }
        )
        with ThreadPoolExecutor(_PARALLEL_READS) as pool:
            return {
                "content": list(
                    pool.map(read_file, roots, batch["file_path"].to_pylist())
                )
            }

    return map_batches(files_df, read_batch, "content binary", drop=["root"])


def resolve_arrow_path(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for ``root`` and the root's path within it."""
    if "://" not in root:
        return fs.LocalFileSystem(), os.path.abspath(root.removeprefix("file:"))
    filesystem, base_path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return filesystem, base_path.rstrip("/")


def _get_file_metadata(file: fs.FileInfo) -> tuple[int | None, int | None]:
    return file.size, file.mtime_ns and file.mtime_ns // 10**6


def _list_folder(
    root: str, folder: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield each entry's path, plus its size and mtime if the listing provides them. Subdirectory paths end in '/'."""
    filesystem, base_path = resolve_arrow_path(root)
    folder_path = f"{base_path}/{folder}"
    if filesystem.get_file_info(folder_path).type != fs.FileType.Directory:
        return
    if "://" in root:
        for entry in filesystem.get_file_info(fs.FileSelector(folder_path)):
            yield folder + entry.base_name + (
                "" if entry.is_file else "/"
            ), *_get_file_metadata(entry)
    else:
        with os.scandir(folder_path) as entries:
            for entry in entries:
                yield folder + entry.name + (
                    "/" if entry.is_dir(follow_symlinks=False) else ""
                ), None, None


def _list_folder_entries(folders_df: DataFrame, root: str) -> DataFrame:
    schema = pa.schema(
        {"file_path": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
    )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["file_path"].to_pylist():
                for entries in batched(_list_folder(root, folder), _PATHS_PER_BATCH):
                    yield pa.record_batch(list(zip(*entries)), schema=schema)

    return folders_df.mapInArrow(
        list_folders, f"file_path string, {_FILE_METADATA_SCHEMA}"
    )


def _list_recursively(entries_df: DataFrame, root: str) -> DataFrame:
    """Traverse the tree breadth-first, one level per job, distributing each level's directories across the cluster."""
    level_dfs = [entries_df]
    while num_folders := (
        folders_df := level_dfs[-1].filter(col("file_path").endswith("/"))
    ).count():
        num_partitions = get_num_partitions(
            entries_df.sparkSession, num_folders, _FOLDERS_PER_TASK
        )
        level_dfs.append(
            materialize(
                _list_folder_entries(folders_df.repartition(num_partitions), root)
            )
        )
    return reduce(DataFrame.unionByName, level_dfs)

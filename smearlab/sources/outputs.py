"""Output tables that any Spark reader can load, with writes that are safe to rerun or interrupt.

Current rows are stored as plain files in the table directory. New files are written to a staging directory and moved
into place once all are complete; an interrupted commit is recovered the next time the table is used. Files from earlier
runs are never deleted: when replaced, they are archived under ``_superseded``, which readers ignore.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Collection, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from smearlab.operators.joins import MAX_BROADCAST_ROWS
from smearlab.sources.workspace import resolve_hadoop_path

_STAGING_DIR = "_pending"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# By default Parquet buffers 100 rows before checking the page size, which is too many for rows holding tensors.
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": 2**25,
}


class OutputTable:
    """A single-writer table stored in ``folder``.

    Upserts require ``keys``. If ``partition_by`` is set, a given key must always map to the same partition.
    ``compression`` overrides the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        partition_by: str | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.partition_by = [partition_by] if partition_by else []
        self._options = _WRITE_OPTIONS | (
            {"compression": compression} if compression else {}
        )
        self._filesystem, self._root = resolve_hadoop_path(spark, self.folder)
        self._own_files: set[str] = set()
        # A streaming query writes from one thread while the caller reads from another.
        self._moving = threading.RLock()

    def exists(self) -> bool:
        """Return whether any write has been committed, publishing a pending commit first."""
        with self._moving:
            if self._has(_STAGING_DIR):
                self._publish()
            return self._has("_SUCCESS")

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is only valid until the next write."""
        if not self.exists():
            raise FileNotFoundError(f"no finished table in {self.folder}")
        return self.spark.read.load(self.folder, self.file_format, self.schema)

    def replace(self, df: DataFrame) -> OutputTable:
        """Overwrite the table with ``df``."""
        staging_dir = self._stage(df)
        self._commit(staging_dir, self._data_files(".") if self.exists() else [])
        return self

    def append(self, df: DataFrame) -> OutputTable:
        """Append ``df`` without replacing existing rows."""
        self._commit(self._stage(df), [])
        return self

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> OutputTable:
        """Upsert rows by key and delete the keys in ``removed``. Only files containing affected keys are rewritten."""
        if not self.exists():
            return self.append(df)
        staging_dir = self._stage(df)
        staged_df = self._load(
            [f"{staging_dir}/{name}" for name in self._data_files(staging_dir)],
            staging_dir,
        )
        changes_df = (
            staged_df
            if removed is None
            else staged_df.unionByName(removed, allowMissingColumns=True)
        )
        relative_path = substring_index(
            "_metadata.file_path", "/", -1 - len(self.partition_by)
        )
        keys_df, candidates_df = self._search(changes_df)
        affected_files_df = (
            self._join(
                candidates_df.withColumn("_file", relative_path), keys_df, "semi"
            )
            .select("_file")
            .distinct()
        )
        affected_files = [name for (name,) in affected_files_df.collect()]
        if affected_files:
            self._stage(
                self._join(self._load(affected_files), keys_df, "anti"), staging_dir
            )
        self._commit(staging_dir, affected_files)
        return self

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``, scanning only the partitions present in ``df``."""
        keys_df, candidates_df = self._search(df)
        return self._join(candidates_df, keys_df, "semi")

    def _search(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the join keys of ``df``, broadcast if small enough, and all stored rows in the same partitions."""
        if not self.keys:
            raise ValueError(f"the keys of {self.folder} must be given")
        partition_exprs = (
            expr(f"'{name}=' || nvl(string({name}), '{_NULL_PARTITION}')")
            for name in self.partition_by
        )
        row_counts = dict(
            df.groupBy(concat_ws("/", *partition_exprs)).count().collect()
        )
        files = (
            [
                file
                for partition in row_counts
                for file in self._data_files(".", partition)
            ]
            if self.exists()
            else []
        )
        keys_df = df.select(struct(*self.keys).alias("_key"))
        return (
            broadcast(keys_df)
            if sum(row_counts.values()) <= MAX_BROADCAST_ROWS
            else keys_df
        ), self._load(files)

    def _join(self, existing_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return existing_df.join(keys_df, struct(*self.keys) == col("_key"), how)

    def _load(self, files: Sequence[str], base_dir: str = ".") -> DataFrame:
        reader = (
            self.spark.read.option("basePath", f"{self.folder}/{base_dir}")
            if files
            else self.spark.read
        )
        return reader.load(
            [f"{self.folder}/{name}" for name in files], self.file_format, self.schema
        )

    def _stage(self, df: DataFrame, staging_dir: str | None = None) -> str:
        staging_dir = staging_dir or f"_staging/{uuid.uuid4().hex}"
        self.schema = (self.schema or df.schema).toNullable()
        writer = (
            df.to(self.schema)
            .write.options(**self._options)
            .partitionBy(*self.partition_by)
        )
        writer.save(f"{self.folder}/{staging_dir}", self.file_format, mode="append")
        return staging_dir

    def _commit(self, staging_dir: str, replaced_files: Collection[str]) -> None:
        """Commit the staged files and the list of files they replace with a single rename, then publish them."""
        self.exists()
        stream = self._filesystem.create(self._path(f"{staging_dir}/_replaces"))
        stream.write("\n".join(replaced_files).encode())
        stream.close()
        with self._moving:
            self._move(staging_dir, _STAGING_DIR)
            self._own_files.update(self._publish(is_own=True))

    def _publish(self, is_own: bool = False) -> list[str]:
        """Apply the pending commit and return the added files. Every step is idempotent."""
        stream = self._filesystem.open(self._path(f"{_STAGING_DIR}/_replaces"))
        replaced_files = set(stream.readAllBytes().decode().splitlines())
        stream.close()
        for name in replaced_files:
            if name in self._own_files:
                self._filesystem.delete(self._path(name), False)
            elif self._has(name):
                self._move(name, f"{_STAGING_DIR}/replaced/{name}")
        added_files = self._data_files(_STAGING_DIR)
        for name in added_files:
            self._move(f"{_STAGING_DIR}/{name}", name)
        self._filesystem.createNewFile(self._path("_SUCCESS"))
        if is_own and replaced_files <= self._own_files:
            self._filesystem.delete(self._path(_STAGING_DIR), True)
        else:
            self._move(_STAGING_DIR, f"_superseded/{uuid.uuid4().hex}")
        self._own_files -= replaced_files
        return added_files

    def _data_files(self, base_dir: str, partition: str = "*=*") -> list[str]:
        """List the Spark part files under ``base_dir`` as relative paths."""
        pattern = f"{partition}/part-*" if self.partition_by else "part-*"
        statuses = (
            self._filesystem.globStatus(self._path(f"{base_dir}/{pattern}")) or []
        )
        return [
            "/".join(
                status.getPath().toString().split("/")[-1 - len(self.partition_by) :]
            )
            for status in statuses
        ]

    def _move(self, source: str, target: str) -> None:
        if "/" in target:
            self._filesystem.mkdirs(self._path(target).getParent())
        if not self._filesystem.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target} in {self.folder}")

    def _has(self, name: str) -> bool:
        return self._filesystem.exists(self._path(name))

    def _path(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")

"""Streaming table sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import StreamingQuery

from smearlab.sources.outputs import OutputTable
from smearlab.sources.workspace import resolve_hadoop_path

# Process all available data, then stop. Pass e.g. {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Tables are range-partitioned on their first key. Active runs have adjacent IDs, so a batch touches few partitions.
KEY_BLOCK_COLUMN = "key_block"
KEYS_PER_BLOCK = 4096

Trigger = Mapping[str, object]
Operator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming ``query`` and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


def upsert_changes(
    agg_df: DataFrame,
    keys: Sequence[str],
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Upsert each micro-batch's updated rows from a streaming aggregation into ``<output>/table``.

    The first key must be numeric. Writes are idempotent, so replaying a batch after a restart is safe.
    """
    table = _build_keyed_table(agg_df, keys, f"{output}/table")
    return _start_query(
        agg_df,
        table,
        lambda batch_df: table.upsert(_repartition_by_key_block(batch_df, keys[0])),
        output,
        trigger,
    )


def upsert_rollups(
    stream_df: DataFrame,
    group_key: str,
    pre_aggregate: Operator,
    rollup: Operator,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Maintain a result that streaming aggregations cannot express, such as a window function per ``group_key``.

    ``group_key`` must be non-null. ``pre_aggregate`` reduces rows to the state that ``rollup`` needs and must be
    idempotent for replayed rows. Its result is stored in ``<output>/details``. ``rollup`` runs on the details of the
    groups in each micro-batch and returns one row per group, which is upserted into ``<output>/table``.
    """
    empty_details_df = pre_aggregate(
        stream_df.sparkSession.createDataFrame([], stream_df.schema)
    )
    details_table = _build_keyed_table(
        empty_details_df, [group_key], f"{output}/details"
    )
    rollup_table = _build_keyed_table(
        rollup(empty_details_df), [group_key], f"{output}/table"
    )

    def write_batch(batch_df: DataFrame) -> None:
        keys_df = _repartition_by_key_block(
            batch_df.select(group_key).distinct(), group_key
        )
        details_table.upsert(
            _repartition_by_key_block(
                pre_aggregate(
                    batch_df.unionByName(
                        details_table.matching(keys_df).drop(KEY_BLOCK_COLUMN)
                    )
                ),
                group_key,
            )
        )
        rollup_table.upsert(
            _repartition_by_key_block(
                rollup(details_table.matching(keys_df).drop(KEY_BLOCK_COLUMN)),
                group_key,
            )
        )

    return _start_query(stream_df, rollup_table, write_batch, output, trigger)


def _repartition_by_key_block(df: DataFrame, key: str) -> DataFrame:
    """Repartition by key block to write one file per block. Stateful streaming queries ignore rebalance hints."""
    return df.withColumn(
        KEY_BLOCK_COLUMN, floor(col(key) / KEYS_PER_BLOCK)
    ).repartition(KEY_BLOCK_COLUMN)


def _build_keyed_table(
    df: DataFrame, keys: Sequence[str], table_dir: str
) -> OutputTable:
    return OutputTable(
        df.sparkSession,
        table_dir,
        keys,
        _repartition_by_key_block(df, keys[0]).schema,
        partition_by=KEY_BLOCK_COLUMN,
    )


def _start_query(
    stream_df: DataFrame,
    table: OutputTable,
    write_batch: Callable[[DataFrame], object],
    output: str,
    trigger: Trigger,
) -> StreamingTable:
    checkpoint_dir = f"{output}/checkpoint"
    filesystem, path = resolve_hadoop_path(table.spark, checkpoint_dir)
    if table.exists() and not filesystem.exists(path):
        raise RuntimeError(
            f"{table.folder} has lost its checkpoint; start again in a new output folder"
        )

    def read_output() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else table.spark.createDataFrame([], table.schema)
        ).drop(KEY_BLOCK_COLUMN)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    return StreamingTable(
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start(),
        read_output,
    )

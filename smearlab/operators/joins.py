"""Joins for inputs of any size: size-checked broadcast joins, and salted joins for skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64

from smearlab.batches import get_num_partitions

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_COPY = 16


def is_small(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast. Runs a count, so it should be cheap to read."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it is small. Otherwise the join shuffles it and Spark handles skew."""
    return broadcast(df) if is_small(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join with a narrow lookup table without concentrating a hot key in one task.

    If the lookup table is too large to broadcast, the join key is salted by hashing ``spread_by`` into one bucket per
    core, and each lookup row is replicated once per salt value that occurs for its key.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    salted_df = df.withColumn("_part", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated_df = salted_df.select(key, "_part").distinct().join(lookup_df, key)
    # The replicas are already partitioned by join key, and Spark would reuse that partitioning unless we override it.
    return salted_df.join(
        replicated_df.repartition(key, "_part"), [key, "_part"], "left"
    ).drop("_part")


def salted_join(
    requests_df: DataFrame, items_df: DataFrame, key: str, request_id_col: str
) -> DataFrame:
    """Inner join narrow request rows with the wide item rows they reference, salting hot keys to balance the tasks.

    Adaptive query execution splits skewed joins by byte size, so it would leave a million small requests for one image
    in a single task. Here the most requested items are replicated and their requests salted by ``request_id_col``.
    The number of salted keys is capped at the partition count, which bounds the broadcast and ensures that no other key
    exceeds one partition's share. Items are shuffled once and never broadcast; if there are few requests, unreferenced
    items are filtered out before the shuffle.
    """
    requests_df = requests_df.withColumn(
        key, col(key).cast(items_df.schema[key].dataType)
    ).dropna(subset=key)
    request_count = requests_df.count()
    if request_count <= MAX_BROADCAST_ROWS:
        items_df = items_df.join(broadcast(requests_df.select(key)), key, "semi")
    num_partitions = get_num_partitions(requests_df.sparkSession, request_count)
    top_keys_df = (
        requests_df.groupBy(key)
        .count()
        .orderBy(desc("count"), key)
        .limit(num_partitions)
    )
    num_replicas = expr(
        f"least(ceil(count / {ROWS_PER_COPY}), {num_partitions}) AS _copies"
    )
    hot_keys_df = broadcast(top_keys_df.select(key, num_replicas))

    def salt_and_partition(df: DataFrame, salt_sql: str) -> DataFrame:
        """Repartition by key and salt, placing an item's replicas in consecutive partitions."""
        salted_df = df.join(hot_keys_df, key, "left").withColumn(
            "_copy", expr(salt_sql)
        )
        assigned_df = salted_df.withColumn(
            "_task", expr(f"int(pmod(hash(`{key}`) + _copy, {num_partitions}))")
        )
        return assigned_df.drop("_copies", "_copy").repartitionById(
            num_partitions, "_task"
        )

    salted_requests_df = salt_and_partition(
        requests_df, f"pmod(xxhash64(`{request_id_col}`), coalesce(_copies, 1))"
    )
    replicated_items_df = salt_and_partition(
        items_df, "explode(sequence(0, coalesce(_copies, 1) - 1))"
    )
    return (
        salted_requests_df.hint("merge")
        .join(replicated_items_df, [key, "_task"])
        .drop("_task")
    )

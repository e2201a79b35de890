"""Fixity audit of replicated WARC files using Merkle trees.

The leaves of a file's tree are its record hashes. Each internal node covers a fixed offset range and hashes its
children in order. The audit compares replicas at the roots and descends only into ranges with mismatched hashes, so
its joins scale with the amount of corruption rather than the archive size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    map_from_entries,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from smearlab.llm.warc import scan_records
from smearlab.operators.joins import broadcast_if_small
from smearlab.sources.workspace import materialize

# Nodes at successive levels span 32 KiB, 1 MiB, 32 MiB and the whole file, which bounds the fan-out.
SPAN_BITS = (15, 20, 25, 63)


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for all files in all replicas: leaf records plus a ``replica, file, offset, digest`` table per level."""

    replicas: tuple[str, ...]
    records: DataFrame
    levels: tuple[DataFrame, ...]

    def roots(self) -> DataFrame:
        """Return ``file, replica, root, status`` per file and replica; status is ``identical``, ``differs`` or ``missing``."""
        root_by_replica = map_from_entries(collect_list(struct("replica", "digest")))
        files = (
            self.levels[-1]
            .groupBy("file")
            .agg(root_by_replica.alias("roots"), _digests_differ().alias("differs"))
        )
        root = col("roots")[col("replica")]
        status = (
            when(root.isNull(), "missing")
            .when(col("differs"), "differs")
            .otherwise("identical")
        )
        files = files.withColumn("replica", explode(lit(list(self.replicas))))
        return files.select(
            "file", "replica", root.alias("root"), status.alias("status")
        )

    def suspects(self) -> DataFrame:
        """Return the records that differ between replicas, with ``holders`` listing the replicas that have the file."""
        files = self.levels[-1].groupBy("file", "offset")
        file_replicas = sort_array(collect_list("replica")).alias("holders")
        mismatches = files.agg(
            file_replicas, _digests_differ().alias("differs")
        ).filter("differs")
        for child_level, bits in zip(
            reversed([self.records, *self.levels[:-1]]), reversed(SPAN_BITS)
        ):
            parents = materialize(
                mismatches.select("file", col("offset").alias("parent"), "holders")
            )
            with_parent = child_level.withColumn("parent", _range_start(bits))
            children = with_parent.join(broadcast_if_small(parents), ["file", "parent"])
            differs = _digests_differ() | (count("*") < size("holders"))
            mismatches = (
                children.groupBy("file", "offset", "holders")
                .agg(differs.alias("differs"))
                .filter("differs")
            )
        return children.join(
            mismatches.select("file", "offset"), ["file", "offset"], "semi"
        ).drop("parent")

    def findings(self) -> DataFrame:
        """Return ``file, replica, finding, offset, length, record_id, url, restore_from`` for each integrity issue.

        ``corrupt``: unparseable bytes or a failed checksum. ``lost``: the replica lacks a valid record present in at
        least half of the file's replicas; the offset refers to ``restore_from``. ``unexpected``: a valid record
        present in fewer than half. ``moved``: the record's offset differs from the most common one, with ties broken
        by replica name. Corruption that is identical in all replicas cannot be detected by comparison.
        """
        # Distinguish duplicate records within a file by their order of occurrence.
        occurrence = row_number().over(
            Window.partitionBy("replica", "file", "digest").orderBy("offset")
        )
        group_cols = [
            "file",
            "holders",
            "digest",
            "occurrence",
            "sound",
            "length",
            "record_id",
            "url",
        ]
        copies = sort_array(collect_list(struct("replica", "offset"))).alias("copies")
        records = (
            self.suspects()
            .withColumn("occurrence", occurrence)
            .groupBy(group_cols)
            .agg(copies)
        )

        def make_consensus_key(copy: Column) -> Column:
            mismatch_count = size(
                F.filter("copies", lambda other: other["offset"] != copy["offset"])
            )
            return struct(mismatch_count, copy.alias("copy"))

        consensus_copy = array_min(transform("copies", make_consensus_key))["copy"]
        replica_offset = map_from_entries("copies")[col("replica")]
        is_expected = col("sound") & (2 * size("copies") >= size("holders"))
        finding = (
            when(replica_offset.isNull(), when(is_expected, "lost"))
            .when(~col("sound"), "corrupt")
            .when(~is_expected, "unexpected")
            .when(replica_offset != consensus_copy["offset"], "moved")
        )
        classified = records.withColumn("replica", explode("holders")).withColumn(
            "finding", finding
        )
        offset = coalesce(replica_offset, consensus_copy["offset"]).alias("offset")
        restore_from = when(col("finding") == "lost", consensus_copy["replica"]).alias(
            "restore_from"
        )
        issues = classified.dropna(subset="finding")
        return issues.select(
            "file",
            "replica",
            "finding",
            offset,
            "length",
            "record_id",
            "url",
            restore_from,
        )


def build_forest(spark: SparkSession, replicas: Mapping[str, str]) -> MerkleForest:
    """Scan each replica once and materialize every tree level. ``replicas`` maps names to root directories."""
    scans = (
        scan_records(spark, root).withColumn("replica", lit(name))
        for name, root in replicas.items()
    )
    levels = [materialize(reduce(DataFrame.union, scans))]
    for bits in SPAN_BITS:
        children = sort_array(collect_list(struct("offset", "digest")))
        serialized = transform(
            children, lambda child: concat_ws(":", child["offset"], child["digest"])
        )
        digest = sha2(concat_ws(",", lit(bits), serialized), 256).alias("digest")
        nodes = (
            levels[-1]
            .groupBy("replica", "file", _range_start(bits).alias("start"))
            .agg(digest)
        )
        levels.append(materialize(nodes.withColumnRenamed("start", "offset")))
    return MerkleForest(tuple(replicas), levels[0], tuple(levels[1:]))


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Return the Merkle root per file and replica, left-joined with its findings. Empty replicas yield no rows."""
    forest = build_forest(spark, replicas)
    return forest.roots().join(forest.findings(), ["file", "replica"], "left")


def _range_start(bits: int) -> Column:
    return shiftleft(shiftright("offset", bits), bits)


def _digests_differ() -> Column:
    return F.min("digest") != F.max("digest")

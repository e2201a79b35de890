"""Exact Jaccard self-join of word shingle sets using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

1. Deduplication: documents with identical sets form an equivalence class, represented by its smallest id.
2. Candidate generation: similar sets share a signature (``ShingleSets.signatures``). The smallest id with a signature
   is its anchor, and all documents that map to an anchor through any signature form a candidate group. Every similar
   pair therefore falls within some group, without any pairs being enumerated.
3. Verification: groups are split into blocks of bounded size. A task computes exact overlaps for a tile of one or two
   blocks.

The result is exact at any threshold, but signatures only prune unrelated texts at thresholds well above 0.5.

Texts are split on ASCII whitespace, with A-Z lower-cased, and shingles are compared by their 64-bit hashes. A text
shorter than the shingle width is a single shingle. Rows with a null id or a null or blank text match nothing. Rows that
share an id are treated as one document, with the matches of all their texts. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from smearlab.llm.components import connected_components
from smearlab.llm.frames import document_key, join_on_hash, unique_column_name
from smearlab.llm.shingle_sets import ShingleSets
from smearlab.llm.tokens import small_batches, make_text_udf, to_lists, to_struct
from smearlab.operators.joins import broadcast_if_small, lookup_join
from smearlab.sources.workspace import materialize, scratch_folder

DOCUMENTS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**19


def near_duplicate_components(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Two documents share an edge if their similarity is at least the threshold, and ``component_id`` is the smallest id
    in the connected component. In large groups, comparisons are skipped for documents that are already known to be
    connected or that share little more than a common passage.
    """
    with scratch_folder(documents.sparkSession, "jaccard") as folder, small_batches(
        documents.sparkSession
    ):
        join = _SimilarityJoin(documents, shingle_words, threshold, folder)
        components = join.components().withColumnRenamed("doc_id", "class_id")
        component_id = coalesce("component_id", "class_id").alias("component_id")
        joined = join.membership.join(
            broadcast_if_small(components), "class_id", "left"
        )
        return materialize(joined.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar class pairs (``low, high, jaccard``) and each row's class (``doc_id, n_shingles, class_id``).

    The pair count is quadratic in the size of a near-duplicate cluster; ``near_duplicate_components`` avoids this cost.
    """
    with scratch_folder(documents.sparkSession, "jaccard") as folder, small_batches(
        documents.sparkSession
    ):
        join = _SimilarityJoin(documents, shingle_words, threshold, folder)
        return materialize(join.pairs()), materialize(join.membership)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all columns, deduplicated by id and text."""
    components = near_duplicate_components(documents, shingle_words, threshold).dropna()
    id_counts = components.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    duplicate_ids = materialize(id_counts.filter("NOT stays OR count > 1"))
    temp_column = unique_column_name(documents, "other")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        renamed = ids.select(col("doc_id").alias(temp_column))
        return documents.join(
            broadcast_if_small(renamed), col("doc_id") == col(temp_column), how
        )

    repeated_root_ids = duplicate_ids.filter("stays")
    if repeated_root_ids.count() == 0:
        return filter_by_ids(duplicate_ids, "anti")
    deduplicated = (
        filter_by_ids(repeated_root_ids, "semi")
        .withColumn(temp_column, document_key())
        .dropDuplicates([temp_column])
        .drop(temp_column)
    )
    return filter_by_ids(duplicate_ids, "anti").union(deduplicated)


class _SimilarityJoin:
    """The intermediate tables of one similarity join, valid only while its scratch folder exists."""

    def __init__(self, documents: DataFrame, width: int, threshold: float, folder: str):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be in (0, 1]"
            )
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.folder = folder
        texts = documents.select(col("doc_id").cast("long"), "text")
        self.membership = self._store(self._classes(texts), "membership")

        # Drop an id only if none of its texts is a class representative.
        max_class_ids = self.membership.groupBy("doc_id").agg(
            F.max("class_id").alias("class_id")
        )
        duplicate_ids = self._store(
            max_class_ids.filter("class_id < doc_id").select("doc_id"), "copies"
        )
        texts = texts.dropna().join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
        self.members = self._store(self._groups(texts), "members")
        candidates = texts.join(
            broadcast_if_small(self.members.select("doc_id")), "doc_id", "semi"
        )
        self.texts = self._store(candidates.distinct(), "texts")

    def pairs(self) -> DataFrame:
        assignments = self._tiles_across(self.members.withColumn("settled", lit(False)))
        edges = self._verify(
            assignments, _all_pair_edges, "low bigint, high bigint, jaccard double"
        )
        return edges.groupBy("low", "high").agg(F.max("jaccard").alias("jaccard"))

    def components(self) -> DataFrame:
        """Return ``doc_id, component_id`` for the classes, comparing within blocks, then across blocks if needed."""
        groups = self._store(
            self.members.groupBy("anchor").agg(_required_block_count().alias("blocks")),
            "groups",
        )
        members = lookup_join(self.members, groups, "anchor", spread_by="doc_id")
        edges = self._verify(
            _assign_intra_group_tiles(members),
            _spanning_edges,
            "low bigint, high bigint",
        )
        components = connected_components(
            edges.union(self._ties()), f"{self.folder}/within"
        )
        if groups.filter("blocks > 1").count() == 0:
            return components
        assignments = self._tiles_across(
            self._settle(members.filter("blocks > 1"), components)
        )
        edges = self._verify(assignments, _spanning_edges, "low bigint, high bigint")
        return connected_components(
            edges.union(components.select("component_id", "doc_id")),
            f"{self.folder}/across",
        )

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self.folder}/{name}")

    def _of_sets(
        self, transform: Callable[[ShingleSets], pa.Array], return_type: str
    ) -> Column:
        width = self.width
        return make_text_udf(
            lambda texts: transform(ShingleSets.of(texts, width)), return_type
        )("text").alias("set")

    def _classes(self, texts: DataFrame) -> DataFrame:
        def compute_digests(sets: ShingleSets) -> pa.Array:
            first, second = sets.digests()
            return to_struct(size=sets.sizes, first=first, second=second)

        digests = texts.select(
            "doc_id",
            self._of_sets(
                compute_digests, "struct<size: bigint, first: bigint, second: bigint>"
            ),
        )
        digests = self._store(digests.select("doc_id", "set.*"), "digests")
        key_columns = ["size", "first", "second"]
        id_bounds = (F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        classes = digests.filter("size > 0").groupBy(key_columns).agg(*id_bounds)
        classes = self._store(classes.filter("low < high").drop("high"), "classes")
        class_id = when(col("doc_id").isNotNull(), coalesce("low", "doc_id")).alias(
            "class_id"
        )
        join_key = struct(*key_columns).alias("digest")
        joined = lookup_join(
            digests.select("*", join_key),
            classes.select(join_key, "low"),
            "digest",
            spread_by="doc_id",
        )
        return joined.select("doc_id", col("size").alias("n_shingles"), class_id)

    def _groups(self, texts: DataFrame) -> DataFrame:
        """Return the members of each candidate group as ``anchor, doc_id, n_shingles``.

        Signatures are computed twice rather than materialized, because they can be larger than the texts.
        """
        threshold = self.threshold

        def compute_signatures(sets: ShingleSets) -> pa.Array:
            return to_struct(
                n_shingles=sets.sizes, signatures=to_lists(*sets.signatures(threshold))
            )

        signatures = texts.select(
            "doc_id",
            self._of_sets(
                compute_signatures,
                "struct<n_shingles: bigint, signatures: array<bigint>>",
            ),
        )
        signatures = signatures.select(
            "doc_id",
            "set.n_shingles",
            explode_outer("set.signatures").alias("signature"),
        )
        signatures = signatures.filter(col("signature").isNotNull())
        buckets = signatures.groupBy("signature").agg(
            F.min("doc_id").alias("anchor"), count("*").alias("rows")
        )
        shared_buckets = self._store(buckets.filter("rows > 1").drop("rows"), "shared")
        return (
            join_on_hash(signatures, shared_buckets, "signature")
            .select("anchor", "doc_id", "n_shingles")
            .distinct()
        )

    def _ties(self) -> DataFrame:
        """Return edges connecting each id that has multiple distinct texts to the classes of those texts."""
        class_bounds = (
            F.min("class_id").alias("first"),
            F.max("class_id").alias("last"),
        )
        versions = self.membership.dropna().groupBy("doc_id").agg(*class_bounds)
        versions = self._store(
            versions.filter("first < last").select("doc_id"), "versions"
        )
        edges = self.membership.filter("class_id < doc_id").join(
            broadcast_if_small(versions), "doc_id", "semi"
        )
        return edges.select("class_id", "doc_id")

    def _settle(
        self, large_group_members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return the members that may still gain an edge, flagging each group's largest component as ``settled``."""
        labelled = large_group_members.join(
            broadcast_if_small(components), "doc_id", "left"
        )
        labelled = labelled.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        candidates = labelled.join(
            broadcast_if_small(self._hopeful(labelled)), "doc_id", "semi"
        )
        sizes = candidates.groupBy("anchor", "component_id").count()
        largest = sizes.groupBy("anchor").agg(
            F.max(struct("count", "component_id"))["component_id"].alias("largest")
        )
        joined = lookup_join(
            candidates, self._store(largest, "largest"), "anchor", spread_by="doc_id"
        )
        return joined.selectExpr(
            "anchor", "doc_id", "n_shingles", "component_id = largest AS settled"
        )

    def _tiles_across(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles so that every pair in a group shares a tile, unless both are ``settled``."""
        is_settled = col("settled")
        block_aggs = (
            _required_block_count(~is_settled).alias("open"),
            _required_block_count(is_settled).alias("closed"),
        )
        block_counts = self._store(
            members.groupBy("anchor").agg(*block_aggs).filter("open > 0"), "blocks"
        )
        id_hash = xxhash64("doc_id")
        own_block = when(is_settled, col("open") + pmod(id_hash, "closed")).otherwise(
            pmod(id_hash, "open")
        )
        partner_blocks = sequence(
            lit(0), col("open") + when(is_settled, 0).otherwise(col("closed")) - 1
        )
        assignments = lookup_join(
            members, block_counts, "anchor", spread_by="doc_id"
        ).dropna(subset="open")
        assignments = assignments.select(
            "anchor",
            "doc_id",
            own_block.alias("own"),
            explode(partner_blocks).alias("other"),
        )
        tile_key = (
            least("own", "other").alias("block"),
            greatest("own", "other").alias("partner"),
        )
        return self._store(assignments.select("anchor", "doc_id", *tile_key), "tiles")

    def _hopeful(self, labelled: DataFrame) -> DataFrame:
        """Return the ids whose shingle overlap with all other components combined is large enough to allow a match.

        This prunes documents that are in a large group only because they quote a common passage.
        """

        def list_shingles(sets: ShingleSets) -> pa.Array:
            return to_struct(
                size=sets.sizes,
                shingles=to_lists(sets.hashes.view(np.int64), sets.sizes),
            )

        components = self._store(
            labelled.select("doc_id", "component_id").distinct(), "crowded"
        )
        sets = self.texts.join(broadcast_if_small(components), "doc_id")
        sets = sets.select(
            "*",
            self._of_sets(
                list_shingles, "struct<size: bigint, shingles: array<bigint>>"
            ),
        )
        shingles = sets.select(
            "doc_id",
            "component_id",
            "set.size",
            explode_outer("set.shingles").alias("shingle"),
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("component_id") < F.max("component_id")).alias("crosses")
        )
        shared_shingles = self._store(
            shingle_flags.filter("crosses").select("shingle"), "crossing"
        )
        overlaps = (
            join_on_hash(shingles, shared_shingles, "shingle", "semi")
            .groupBy("doc_id", "size")
            .count()
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        return self._store(
            overlaps.filter(
                denominator * col("count") >= numerator * col("size")
            ).select("doc_id"),
            "hopeful",
        )

    def _verify(
        self, assignments: DataFrame, build_edges: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``build_edges`` to the sorted ids and exact similarity matrix of each tile."""
        width, threshold = self.width, self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            row_indices, similarities = ShingleSets.of(
                tile["text"].combine_chunks(), width
            ).similarities(threshold)
            return build_edges(tile["doc_id"].to_numpy()[row_indices], similarities)

        tiles = self.texts.join(broadcast_if_small(assignments), "doc_id")
        return tiles.groupBy("anchor", "block", "partner").applyInArrow(
            verify_tile, schema
        )


def _required_block_count(condition: Column | None = None) -> Column:
    """Build an aggregate for the number of blocks needed to hold the members, optionally filtered by ``condition``."""
    block_fraction = greatest(
        lit(1 / DOCUMENTS_PER_BLOCK),
        least(col("n_shingles") / SHINGLES_PER_BLOCK, lit(0.5)),
    )
    return ceil(
        F.sum(
            block_fraction
            if condition is None
            else block_fraction * condition.cast("int")
        )
    )


def _assign_intra_group_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its group, and replicate the anchor to every block."""
    own_block = pmod(xxhash64("doc_id", "anchor"), "blocks")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("doc_id") == col("anchor"), all_blocks).otherwise(
        array(own_block)
    )
    return members.select(
        "anchor", "doc_id", explode(blocks).alias("block")
    ).withColumn("partner", col("block"))


def _all_pair_edges(ids: np.ndarray, similarities: np.ndarray) -> pa.Table:
    low, high = np.nonzero((similarities > 0) & np.less.outer(ids, ids))
    return pa.table(
        {"low": ids[low], "high": ids[high], "jaccard": similarities[low, high]}
    )


def _spanning_edges(ids: np.ndarray, similarities: np.ndarray) -> pa.Table:
    """Return one edge from each document to the smallest id in its connected component within the tile."""
    adjacency = similarities > 0
    roots = np.full(len(ids), -1)
    for source in range(len(ids)):
        frontier = [source] if roots[source] < 0 else []
        while len(frontier):
            roots[frontier] = source
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    is_non_root = ids[roots] < ids
    return pa.table({"low": ids[roots][is_non_root], "high": ids[is_non_root]})

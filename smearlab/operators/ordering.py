"""Exact ranks and running totals within groups that are too large for one task.

A window over a class or a large run would sort the whole group in one task. Instead, rows are range-partitioned on
sampled keys, windows run within each range, and a small table carries totals across range boundaries. The boundaries
are constants in the query plan, so a retried task sees the same ranges; sampling affects only partition balance, never
the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    equal_null,
    explode,
    get,
    lead,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
)

from smearlab.functions.numbers import ColumnOrName, to_column
from smearlab.sources.workspace import materialize

RANGE_ID_COLUMN = "_range"

# Below this minimum, sorting in one task is faster than sampling and range partitioning.
MIN_RANGE_ROWS = 2**16
TARGET_RANGE_ROWS = 2**20
RANGES_PER_CORE = 2
MAX_RANGES = 2**15
SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 2**19

# A group key and a 1-based rank within that group.
Rank = tuple[object, int]


class SortRanges:
    """Range partitioner with roughly equal-sized ranges, in ascending order of ``by``, then ``order``.

    Boundaries are sampled from ``df`` and apply to any DataFrame with the same key columns, such as an aggregate of
    it. ``order`` must be unique within each group of the DataFrame being ranked. Sampling scans ``df`` twice, or once
    if ``row_count`` is given, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[ColumnOrName],
        row_count: int | None = None,
    ) -> None:
        self.by = list(by)
        self.order = [to_column(key) for key in order]
        self._key = sort_key([*self.by, *self.order])
        keys_df = df.select(self._key.alias("key"))
        cuts = _sample_range_bounds(
            keys_df, df.count() if row_count is None else row_count
        )
        self.count = len(cuts) + 1
        self._cuts = _as_scalar_subquery(cuts, keys_df) if cuts else None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's range ID: the number of boundaries below its key.

        The binary search uses one projection per step, so it stays in generated code. The final explode prevents the
        optimiser from inlining all steps into a downstream filter.
        """
        range_id = F.col(RANGE_ID_COLUMN)
        key = F.col("_key")
        df = df.withColumns({"_key": self._key, RANGE_ID_COLUMN: lit(0)})
        for power in reversed(range((self.count - 1).bit_length())):
            candidate_id = range_id + 2**power
            is_above_boundary = try_element_at(self._cuts, candidate_id) < key
            df = df.withColumn(
                RANGE_ID_COLUMN,
                when(is_above_boundary, candidate_id).otherwise(range_id),
            )
        return df.drop("_key").withColumn(
            RANGE_ID_COLUMN, explode(array(RANGE_ID_COLUMN))
        )

    def partition(self, df: DataFrame) -> DataFrame:
        """Repartition by the assigned range ID, with one partition per range."""
        return df.repartitionById(self.count, RANGE_ID_COLUMN)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input before ranking if there are multiple ranges: cross-range totals rescan it."""
        return materialize(df) if self.count > 1 else df

    def accumulate(
        self,
        df: DataFrame,
        sums: Mapping[str, Column],
        leads: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window columns computed over each whole group. Range IDs must already be assigned.

        Each entry in ``sums`` adds a running sum as ``<name>`` and the group total as ``<name>_total``. Each entry in
        ``leads``, which must never be null, adds its value from the group's next row, or null for the last row.
        """
        within_range = self._within_range()
        across_ranges = Window.partitionBy(*self.by).orderBy(RANGE_ID_COLUMN)
        range_aggs, carry_cols, output_cols = {}, {}, {}
        for name, value in sums.items():
            range_aggs[name] = F.sum(value)
            carry_cols[f"_{name}_before"] = F.sum(name).over(
                across_ranges.rowsBetween(Window.unboundedPreceding, -1)
            )
            carry_cols[f"_{name}_total"] = F.sum(name).over(
                _with_unbounded_frame(across_ranges)
            )
            running_sum = F.sum(value).over(
                within_range.rowsBetween(Window.unboundedPreceding, 0)
            )
            output_cols[name] = running_sum + coalesce(f"_{name}_before", lit(0))
            output_cols[f"{name}_total"] = coalesce(
                f"_{name}_total", F.sum(value).over(_with_unbounded_frame(within_range))
            )
        for name, value in (leads or {}).items():
            range_aggs[name] = min_by(value, self._key)
            carry_cols[f"_{name}_after"] = lead(name).over(across_ranges)
            output_cols[name] = coalesce(
                lead(value).over(within_range), f"_{name}_after"
            )
        return (
            self._carry(df, range_aggs, carry_cols)
            .withColumns(output_cols)
            .drop(*carry_cols)
        )

    def number(self, df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
        """Add consecutive row numbers within each group."""
        ranked_df = self.accumulate(
            df if RANGE_ID_COLUMN in df.columns else self.assign(df), {"_rank": lit(1)}
        )
        return ranked_df.withColumn(output_col, F.col("_rank") + (start - 1)).drop(
            RANGE_ID_COLUMN, "_rank", "_rank_total"
        )

    def keys_at(self, df: DataFrame, ranks: Collection[Rank]) -> dict[Rank, Row]:
        """Return the ``order`` values at a small number of ranks. Requires a single ``by`` column.

        Rows are counted per range, and only the ranges that contain a requested rank are shuffled and sorted.
        """
        if not ranks:
            return {}
        df = self.assign(
            df.filter(_is_one_of(self.by, {(group,) for group, _ in ranks}))
        )
        ranks_by_position = self._locate(df, ranks)
        partition_cols = [*self.by, RANGE_ID_COLUMN]
        candidates_df = df.filter(
            _is_one_of(
                partition_cols,
                {(group, range_id) for group, range_id, _ in ranks_by_position},
            )
        )
        row_number = F.row_number().over(self._within_range()).alias("_rank")
        ranked_df = candidates_df.select(
            *partition_cols, row_number, sort_key(self.order)
        )
        matched_rows = ranked_df.filter(
            _is_one_of([*partition_cols, "_rank"], ranks_by_position)
        ).collect()
        return {
            ranks_by_position[group, range_id, rank]: key
            for group, range_id, rank, key in matched_rows
        }

    def _locate(
        self, df: DataFrame, ranks: Collection[Rank]
    ) -> dict[tuple[object, int, int], Rank]:
        """Index the requested ranks by (group, range ID, rank within range), using row counts per group and range."""
        if self.count == 1:
            return {(group, 0, rank): (group, rank) for group, rank in ranks}
        range_sizes = df.groupBy(*self.by, RANGE_ID_COLUMN).count().collect()
        ranks_by_position = {}
        offsets = Counter()
        for group, range_id, size in sorted(
            range_sizes, key=lambda row: row[RANGE_ID_COLUMN]
        ):
            for target_group, rank in ranks:
                if target_group == group and 0 < rank - offsets[group] <= size:
                    ranks_by_position[group, range_id, rank - offsets[group]] = (
                        group,
                        rank,
                    )
            offsets[group] += size
        return ranks_by_position

    def _within_range(self) -> WindowSpec:
        return Window.partitionBy(*self.by, RANGE_ID_COLUMN).orderBy(*self.order)

    def _carry(
        self,
        df: DataFrame,
        range_aggs: dict[str, Column],
        carry_cols: dict[str, Column],
    ) -> DataFrame:
        """Join cross-range values onto the groups at range boundaries, the only groups that can span ranges.

        A range has at most two boundaries, so the broadcast side has at most ``2 * MAX_RANGES`` rows.
        """
        if self.count == 1:
            return df.withColumns(dict.fromkeys(carry_cols, lit(None)))
        key_aliases = {
            name: f"_edge{index}"
            for index, name in enumerate([*self.by, RANGE_ID_COLUMN])
        }
        boundary_df = df.filter(
            self._shares_group_with_cut(-1) | self._shares_group_with_cut(0)
        )
        boundary_df = boundary_df.groupBy(*key_aliases).agg(
            *(value.alias(name) for name, value in range_aggs.items())
        )
        boundary_df = (
            boundary_df.withColumns(carry_cols)
            .drop(*range_aggs)
            .withColumnsRenamed(key_aliases)
        )
        join_conditions = [
            equal_null(name, alias) for name, alias in key_aliases.items()
        ]
        return (
            self.partition(df)
            .join(broadcast(boundary_df), join_conditions, "left")
            .drop(*key_aliases.values())
        )

    def _shares_group_with_cut(self, offset: int) -> Column:
        cut = get(self._cuts, F.col(RANGE_ID_COLUMN) + offset)
        return reduce(
            and_,
            (equal_null(cut[f"k{index}"], name) for index, name in enumerate(self.by)),
            lit(True),
        )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add row numbers per group, or globally if ``by`` is empty. ``order`` must be unique within each group."""
    return SortRanges(df, by, order).number(df, output_col, start)


def sort_key(cols: Sequence[ColumnOrName]) -> Column:
    """Build a struct that compares lexicographically by ``cols``. Nulls sort first and compare equal."""
    return struct(
        *(to_column(col).alias(f"k{index}") for index, col in enumerate(cols))
    )


def _is_one_of(cols: Sequence[str], choices: Iterable[tuple]) -> Column:
    return sort_key(cols).isin(
        *(sort_key([lit(value) for value in choice]) for choice in choices)
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _as_scalar_subquery(cuts: pa.Array, keys_df: DataFrame) -> Column:
    """Wrap the range boundaries in a scalar subquery to avoid repeating a literal throughout the query plan."""
    table = pa.table({"cuts": pa.ListArray.from_arrays([0, len(cuts)], cuts)})
    return keys_df.sparkSession.createDataFrame(
        table, keys_df.select(array("key").alias("cuts")).schema
    ).scalar()


def _sample_range_bounds(keys_df: DataFrame, row_count: int) -> pa.Array:
    """Pick evenly spaced boundaries from a sorted key sample, sized according to the number of ranges."""
    num_cores = keys_df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        max(RANGES_PER_CORE * num_cores, row_count // TARGET_RANGE_ROWS),
        row_count // MIN_RANGE_ROWS,
        MAX_RANGES,
    )
    if num_ranges < 2:
        return pa.array([])
    sample_size = min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES)
    sample_df = (
        keys_df.sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
    )
    sample = sample_df.toArrow()["key"].combine_chunks()
    return (
        sample.take(
            [len(sample) * index // num_ranges for index in range(1, num_ranges)]
        )
        if sample
        else sample
    )

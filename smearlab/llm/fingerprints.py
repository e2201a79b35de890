"""Document fingerprints as invertible Bloom lookup tables (IBLTs; Goodrich and Mitzenmacher, 2011), without UDFs.

Each distinct paragraph's digest is inserted into three cells. A cell stores a count, the XOR of its digests and the
XOR of their checksums, so the table size is independent of the text length. Subtracting two tables cancels the
paragraphs common to both versions. Decoding peels the digest from each pure cell (one holding a single digest), which
can make other cells pure. If peeling stalls, the tables are rebuilt with more cells.

Everything uses row-level array expressions, so there is no shuffle. Tables store only non-empty cells, making the
cost O(n log n) in the number of paragraphs. A paragraph is a trimmed, non-blank line. Order and duplicates are
ignored, and null is treated as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from smearlab.llm.frames import bind

CELLS_PER_DIGEST = 3
GROWTH_FACTOR = 4
# Enough attempts for the final table to have more cells than any string can have lines.
MAX_ATTEMPTS = 20
MAX_PEEL_ROUNDS = 40
CELL_FIELDS = ("cell", "count", "digests", "checks")


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` values of the paragraphs."""
    lines = transform(
        split(coalesce(text, lit("")), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def fingerprint(text: Column, cells: int = 48) -> Column:
    """Serialize the text's IBLT as its size, a slash, and hex ``cell:count:digests:checks`` for each non-empty cell."""
    table = _build_iblt(paragraph_digests(text), lit(_validate_cell_count(cells)))
    serialized = transform(
        table,
        lambda cell: concat_ws(":", *(F.hex(cell[field]) for field in CELL_FIELDS)),
    )
    return concat(lit(f"{cells}/"), array_join(serialized, ","))


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints without their source texts, returning the same struct as ``paragraph_changes``.

    If the difference exceeds the tables' capacity or their sizes differ, ``decoded`` is false and ``likeness`` is null.
    """
    cells = substring_index(old, "/", 1).cast("long")

    def compare(old_table: Column) -> Column:
        paragraph_count = (
            aggregate(old_table, lit(0), lambda acc, cell: acc + cell["count"])
            / CELLS_PER_DIGEST
        )
        return _with_similarity(
            _peel_iblt(_subtract_iblt(old_table, _parse_fingerprint(new)), cells),
            paragraph_count,
        )

    sizes_match = cells == substring_index(new, "/", 1).cast("long")
    return when(sizes_match, bind(_parse_fingerprint(old), compare)).otherwise(
        _with_similarity(_failed_decode_result(cells), lit(0))
    )


def paragraph_changes(old: Column, new: Column, cells: int = 48) -> Column:
    """Return a struct of ``removed`` and ``added`` digests, the number of ``cells`` used, ``decoded`` and ``likeness``.

    ``likeness`` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """

    def reconcile(digest_sets: Column) -> Column:
        def try_decode(result: Column, size: Column) -> Column:
            # Each recovered digest needs its own cell, so skip tables smaller than the change in paragraph count.
            should_try = ~result["decoded"] & (
                F.abs(F.size(digest_sets[0]) - F.size(digest_sets[1])) < size
            )
            difference = _subtract_iblt(
                _build_iblt(digest_sets[0], size), _build_iblt(digest_sets[1], size)
            )
            return when(should_try, _peel_iblt(difference, size)).otherwise(result)

        sizes = lit(
            [
                _validate_cell_count(cells) * GROWTH_FACTOR**attempt
                for attempt in range(MAX_ATTEMPTS)
            ]
        )
        return _with_similarity(
            aggregate(sizes, _failed_decode_result(lit(0)), try_decode),
            F.size(digest_sets[0]),
        )

    return bind(array(paragraph_digests(old), paragraph_digests(new)), reconcile)


def compare_versions(
    versions: DataFrame,
    old_col: str,
    new_col: str,
    into: str = "comparison",
    cells: int = 48,
) -> DataFrame:
    """Compare two text columns, adding or replacing ``into`` with an ``old_fingerprint, new_fingerprint, changes`` struct.

    Rows are compared independently. Duplicate rows and all other columns are preserved.
    """
    comparison = struct(
        fingerprint(col(old_col), cells).alias("old_fingerprint"),
        fingerprint(col(new_col), cells).alias("new_fingerprint"),
        paragraph_changes(col(old_col), col(new_col), cells).alias("changes"),
    )
    return versions.withColumn(into, comparison)


def _validate_cell_count(cells: int) -> int:
    if cells < CELLS_PER_DIGEST or cells % CELLS_PER_DIGEST:
        raise ValueError(f"cells must be a positive multiple of {CELLS_PER_DIGEST}")
    return cells


def _cell_struct(*values: Column) -> Column:
    return struct(*(value.alias(name) for value, name in zip(values, CELL_FIELDS)))


def _iblt_entries(digests: Column, cells: Column, sign: int) -> Column:
    """Create one entry per digest in each of the three subtables."""
    width = (cells / CELLS_PER_DIGEST).cast("long")

    def hash_to_cells(digest: Column) -> Column:
        indices = (
            subtable * width + pmod(xxhash64(digest, lit(subtable)), width)
            for subtable in range(CELLS_PER_DIGEST)
        )
        return array(
            *(_cell_struct(idx, lit(sign), digest, F.hash(digest)) for idx in indices)
        )

    return flatten(transform(digests, hash_to_cells))


def _build_iblt(digests: Column, cells: Column) -> Column:
    return _merge_cells(_iblt_entries(digests, cells, 1))


def _subtract_iblt(left: Column, right: Column) -> Column:
    negated = transform(
        right,
        lambda cell: _cell_struct(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _merge_cells(concat(left, negated))


def _merge_cells(entries: Column) -> Column:
    """Aggregate entries by cell index and drop cells that cancel out."""

    def add_cells(left: Column, right: Column) -> Column:
        xor_sums = (
            left[field].bitwiseXOR(right[field]) for field in ("digests", "checks")
        )
        return _cell_struct(left["cell"], left["count"] + right["count"], *xor_sums)

    def merge_runs(sorted_entries: Column) -> Column:
        def sum_run(start: Column, end: Column) -> Column:
            tail_indices = sequence(start + 1, end - 1)
            merged = aggregate(
                tail_indices,
                sorted_entries[start],
                lambda acc, idx: add_cells(acc, sorted_entries[idx]),
            )
            return when(end > start + 1, merged).when(
                end.isNotNull(), sorted_entries[start]
            )

        def is_boundary(idx: Column) -> Column:
            return ~get(sorted_entries, idx)["cell"].eqNullSafe(
                get(sorted_entries, idx - 1)["cell"]
            )

        boundaries = F.filter(sequence(lit(0), F.size(sorted_entries)), is_boundary)
        return bind(
            boundaries,
            lambda offsets: transform(
                offsets, lambda start, idx: sum_run(start, get(offsets, idx + 1))
            ),
        )

    return F.filter(
        bind(sort_array(entries), merge_runs),
        lambda cell: (cell["count"] != 0) | (cell["digests"] != 0),
    )


def _failed_decode_result(cells: Column) -> Column:
    empty_array = array().cast("array<bigint>")
    return _decode_result(empty_array, empty_array, cells, lit(False))


def _decode_result(
    removed: Column, added: Column, cells: Column, decoded: Column
) -> Column:
    size = cells.cast("long").alias("cells")
    return struct(
        removed.alias("removed"), added.alias("added"), size, decoded.alias("decoded")
    )


def _peel_iblt(difference: Column, cells: Column) -> Column:
    """Decode an IBLT by peeling all pure cells in each round, until it is empty or no pure cells remain."""

    def make_state(
        table: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        return struct(
            table.alias("table"),
            removed.alias("removed"),
            added.alias("added"),
            made_progress.alias("moving"),
        )

    def find_pure_digests(table: Column, sign: int) -> Column:
        pure_cells = F.filter(
            table,
            lambda cell: (cell["count"] == sign)
            & (cell["checks"] == F.hash(cell["digests"])),
        )
        return array_distinct(pure_cells["digests"])

    def peel_round(state: Column, _: Column) -> Column:
        def remove_digests(recovered: Column) -> Column:
            remaining = _merge_cells(
                concat(
                    state["table"],
                    _iblt_entries(recovered[0], cells, -1),
                    _iblt_entries(recovered[1], cells, 1),
                )
            )
            made_progress = F.size(recovered[0]) + F.size(recovered[1]) > 0
            return make_state(
                remaining,
                concat(state["removed"], recovered[0]),
                concat(state["added"], recovered[1]),
                made_progress,
            )

        next_state = bind(
            array(
                find_pure_digests(state["table"], 1),
                find_pure_digests(state["table"], -1),
            ),
            remove_digests,
        )
        return when(
            state["moving"] & (F.size(state["table"]) > 0), next_state
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        return _decode_result(
            sort_array(state["removed"]),
            sort_array(state["added"]),
            cells,
            F.size(state["table"]) == 0,
        )

    empty_array = array().cast("array<bigint>")
    initial_state = make_state(difference, empty_array, empty_array, lit(True))
    return aggregate(
        array_repeat(lit(0), MAX_PEEL_ROUNDS), initial_state, peel_round, finalize
    )


def _with_similarity(decode_result: Column, old_paragraph_count: Column) -> Column:
    def add_similarity(result: Column) -> Column:
        jaccard = try_divide(
            old_paragraph_count - F.size(result["removed"]),
            old_paragraph_count + F.size(result["added"]),
        )
        return result.withField(
            "likeness", when(result["decoded"], coalesce(jaccard, lit(1.0)))
        )

    return bind(decode_result, add_similarity)


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_hex(digits: Column) -> Column:
        high, low = (
            conv(lpad(digits, 16, "0").substr(pos, 8), 16, 10).cast("long")
            for pos in (1, 9)
        )
        return shiftleft(high, 32).bitwiseOR(low)

    def parse_cell(fields: Column) -> Column:
        checksum = shiftright(shiftleft(parse_hex(fields[3]), 32), 32).cast("int")
        return _cell_struct(
            parse_hex(fields[0]),
            parse_hex(fields[1]).cast("int"),
            parse_hex(fields[2]),
            checksum,
        )

    cells = array_remove(split(substring_index(serialized, "/", -1), ","), "")
    return transform(cells, lambda cell: bind(split(cell, ":"), parse_cell))

"""Benchmark decontamination using a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

A document can contain a benchmark window only if it contains all of the window's shingles. With shingles ordered by
ascending corpus frequency, the prefix filter therefore needs only the rarest shingle, which serves as the join key.
Its offset in the window gives the candidate start position. If the window fits within the document at that position,
the match is verified word by word. No Python UDFs are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from smearlab.llm.frames import (
    count_on_hash,
    document_key,
    join_on_hash,
    unique_column_name,
)
from smearlab.operators.joins import broadcast_if_small
from smearlab.sources.workspace import materialize, scratch_folder

# A run of ASCII letters, digits or non-ASCII characters. Java matches named classes much faster than lists of ranges.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
SHINGLE_WORDS = 3


def split_words(text: Column) -> Column:
    """Split text into words, lowercasing only A-Z. Null input returns an empty array."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translated
    )
    return regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_PATTERN), 0)


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Measure the overlap of each row of ``documents`` (``doc_id, text``) with ``benchmark`` (``item_id, text``).

    A window is ``window`` consecutive words of an item, or the whole item if shorter. The output has ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by any matching window), ``item_ids`` (sorted as strings), ``contaminated``
    and ``occurrences`` (sorted ``start, stop`` word positions of the matches, zero-based with ``stop`` exclusive).

    Null and empty texts have no words and match nothing. Duplicate rows and rows sharing an ID, including null, are
    each evaluated on their own text. Items with a null ID count towards ``n_hit`` but are omitted from ``item_ids``.
    Other columns are ignored.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window))
    matches = _find_occurrences(documents, windows, window)
    spans = matches.groupBy("key").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("occurrences")
    )
    matched_items = (
        matches.select("key", "window")
        .distinct()
        .join(broadcast_if_small(windows), "window")
    )
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = materialize(spans.join(item_ids, "key"))

    n_words = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    joined = documents.select(
        document_key().alias("key"), n_words.alias("n_words")
    ).join(hits, "key", "left")
    occurrences = coalesce("occurrences", array())
    return joined.select(
        "key.doc_id",
        "n_words",
        _count_covered_words(occurrences).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("occurrences").isNotNull().alias("contaminated"),
        occurrences.alias("occurrences"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` would flag as contaminated, preserving all columns."""
    key_column = unique_column_name(documents, "contaminated")
    matches = _find_occurrences(
        documents, _build_benchmark_windows(benchmark, window), window
    )
    contaminated_keys = materialize(
        matches.select(col("key").alias(key_column)).distinct()
    )
    return documents.join(
        broadcast_if_small(contaminated_keys), document_key() == col(key_column), "anti"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return distinct ``item_id, window`` pairs, where ``window`` is an array of words."""
    items = benchmark.select(
        col("item_id").cast("string"), split_words(col("text")).alias("words")
    )
    start_positions = sequence(
        lit(1), greatest(size("words") - window_size + 1, lit(1))
    )
    exploded = items.filter(size("words") > 0).select(
        "*", explode(start_positions).alias("first")
    )
    return exploded.select(
        "item_id", F.slice("words", col("first"), window_size).alias("window")
    ).distinct()


def _find_occurrences(
    documents: DataFrame, item_windows: DataFrame, max_window_size: int
) -> DataFrame:
    """Return a materialized DataFrame of ``key, window, start, stop`` for every window occurrence in a document."""
    with scratch_folder(documents.sparkSession, "decontamination") as folder:
        width = least(size("window"), lit(SHINGLE_WORDS))
        offsets = explode(sequence(lit(0), size("window") - width))
        exploded = (
            item_windows.select("window")
            .distinct()
            .select("*", width.alias("width"), offsets.alias("offset"))
        )
        window_shingles = materialize(
            exploded.withColumn("shingle", _shingle_hash("window", "offset")),
            f"{folder}/shingles",
        )
        widths = [
            row.width for row in window_shingles.select("width").distinct().collect()
        ]
        doc_shingles = _document_shingles(documents, widths or [SHINGLE_WORDS])

        vocabulary = materialize(
            window_shingles.select("shingle").distinct(), f"{folder}/vocabulary"
        )
        counts = count_on_hash(doc_shingles.select("shingle"), vocabulary, "shingle")
        rarest = F.min(
            struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
        ).alias("rarest")
        prefixes = (
            window_shingles.join(counts, "shingle", "left")
            .groupBy("window")
            .agg(rarest)
        )
        # A window cannot match if any of its shingles is absent from the corpus.
        prefixes = prefixes.filter("rarest.count > 0").select(
            "window", "rarest.shingle", "rarest.offset"
        )

        # Keep only the words that a window around each shingle could cover, to limit row size if the join shuffles.
        context_start = greatest(col("position") - max_window_size + 1, lit(0))
        context_words = F.slice(
            "words", context_start + 1, 2 * max_window_size - 1
        ).alias("nearby")
        probes = doc_shingles.select(
            "key", "shingle", "position", size("words").alias("n_words"), context_words
        )
        candidates = join_on_hash(
            probes, materialize(prefixes, f"{folder}/prefixes"), "shingle"
        )

        length = size("window")
        start = col("position") - col("offset")
        in_bounds = (length <= col("n_words")) & start.between(
            0, col("n_words") - length
        )
        is_match = when(
            in_bounds,
            F.slice("nearby", start - context_start + 1, length) == col("window"),
        )
        stop = start + length
        matches = candidates.filter(is_match).select(
            "key", "window", start.alias("start"), stop.alias("stop")
        )
        return materialize(matches)


def _document_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    df = documents.select(
        document_key().alias("key"), split_words(col("text")).alias("words")
    )
    # A non-outer explode would make Spark tokenize every text twice, because it first filters out empty arrays.
    df = df.select("*", posexplode_outer("words").alias("position", "word")).drop(
        "word"
    )
    df = df.withColumn(
        "width", explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
    )
    return df.withColumn("shingle", _shingle_hash("words", "position"))


def _shingle_hash(words_col: str, start_col: str) -> Column:
    """Hash the ``width`` words starting at ``start_col``. A hash collision only costs an extra comparison."""
    tokens = (
        when(col("width") > i, get(words_col, col(start_col) + i))
        for i in range(SHINGLE_WORDS)
    )
    return xxhash64("width", *tokens)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        n_added = max_stop - greatest(acc["reach"], span["start"])
        return struct((acc["words"] + n_added).alias("words"), max_stop.alias("reach"))

    return aggregate(
        spans,
        struct(lit(0).cast("long").alias("words"), lit(0).alias("reach")),
        merge_span,
    )["words"]

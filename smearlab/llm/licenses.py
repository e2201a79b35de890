"""Licence scanning using the Dice coefficient of word bigrams, without running Python on the executors.

A licence may be a whole file, several paragraphs, a wrapped header or one sentence, so a passage is any sequence of
consecutive sentences, split at full stops and line breaks. Two sets can only reach Dice similarity t if their sizes are
within a factor of (2 - t) / t of each other and of their overlap. These bounds prune documents, passages and templates
without false negatives.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    exists,
    explode,
    explode_outer,
    flatten,
    from_json,
    inline,
    inline_outer,
    least,
    lit,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from smearlab.llm.frames import bind, join_on_hash
from smearlab.llm.license_templates import standard_templates
from smearlab.operators.joins import lookup_join
from smearlab.sources.workspace import materialize

# Prevents rounding error from rejecting a similarity that is exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


def build_template_table(spark: SparkSession) -> DataFrame:
    """Return the standard templates as ``license, text``. Callers can union the result with their own templates."""
    templates_json = json.dumps(
        [
            {"license": license_id, "text": text}
            for license_id, text in standard_templates()
        ]
    )
    templates = from_json(
        lit(templates_json), "array<struct<license string, text string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(templates))


def word_bigrams(text: Column) -> Column:
    """Return the distinct word bigram hashes, ignoring case, punctuation and the licence/license spelling."""
    return array_distinct(bind(_tokenize(text), _bigram_hashes))


def scan_licenses(
    documents: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, license, dice`` and a sorted array of all ``licenses`` found for every row of ``doc_id, text``.

    A passage matches its closest template (``license, text``) if their Dice coefficient reaches the threshold.
    ``license`` comes from the passage with the most matching bigrams; ties are broken by higher Dice coefficient, then
    by licence name. A multi-sentence match is dropped if it overlaps a better one, so that part of one licence is not
    reported as another.

    Unmatched documents, including null and empty ones, get nulls and an empty array. Duplicate rows and rows that
    share an id, including a null id, each get the result for their own text. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    templates = (
        build_template_table(documents.sparkSession) if templates is None else templates
    )
    bigram_sets = (
        templates.select("license", word_bigrams(col("text")).alias("bigrams"))
        .dropna()
        .distinct()
    )
    keyed_templates = bigram_sets.select(
        "*",
        xxhash64("bigrams").alias("template"),
        size("bigrams").alias("template_size"),
    )
    inverted_index = materialize(
        keyed_templates.withColumn("bigram", explode("bigrams")).drop("bigrams")
    )

    texts = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    max_ratio = (2 - threshold) / threshold + FLOAT_TOLERANCE
    passages = _extract_passages(
        _find_candidates(texts.drop("doc_id"), inverted_index, max_ratio)
    )
    matches = _match_templates(passages, inverted_index, threshold, max_ratio)
    ranked = matches.groupBy("text_hash").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    licenses_by_text = ranked.withColumn(
        "matches", _drop_overlapping_matches(col("matches"))
    ).select(
        "text_hash",
        *(col("matches")[0][name].alias(name) for name in ("license", "dice")),
        sort_array(array_distinct("matches.license")).alias("licenses"),
    )
    joined = lookup_join(
        texts.drop("text"), materialize(licenses_by_text), "text_hash", "doc_id"
    )
    return joined.select(
        "doc_id", "license", "dice", coalesce("licenses", array()).alias("licenses")
    )


def _find_candidates(
    texts: DataFrame, inverted_index: DataFrame, max_ratio: float
) -> DataFrame:
    """Return the distinct texts that contain enough of some template's bigrams for a passage to match.

    ``shared`` holds the bigrams in common with those templates; ``max_size`` is the maximum size of a matching passage.
    """
    bigrams = texts.select(
        "text_hash",
        explode_outer(bind(_tokenize(col("text")), _bigram_hashes)).alias("bigram"),
    )
    matched_bigrams = join_on_hash(bigrams, inverted_index, "bigram", "semi")
    by_text = matched_bigrams.groupBy("text_hash").agg(
        collect_set("bigram").alias("bigrams")
    )
    pairs = join_on_hash(
        by_text.select("text_hash", explode("bigrams").alias("bigram")),
        inverted_index,
        "bigram",
    )
    overlaps = pairs.groupBy("text_hash", "template", "template_size").agg(
        collect_set("bigram").alias("shared")
    )
    candidate_groups = overlaps.filter(
        size("shared") * max_ratio >= col("template_size")
    ).groupBy("text_hash")
    shared_bigrams = array_distinct(flatten(collect_list("shared"))).alias("shared")
    bounds = materialize(
        candidate_groups.agg(
            shared_bigrams,
            (F.max("template_size") * max_ratio).cast("long").alias("max_size"),
        )
    )
    candidates = join_on_hash(texts, bounds.select("text_hash"), "text_hash", "semi")
    return candidates.dropDuplicates(["text_hash"]).join(
        bounds.hint("merge"), "text_hash"
    )


def _extract_passages(candidates: DataFrame) -> DataFrame:
    """Return ``text_hash, first, last, bigrams`` for the sentence spans that are small enough to match.

    A first or last sentence that adds no shared bigram can only lower the similarity, so such spans are skipped.
    """
    passthrough_columns = ["text_hash", "shared", "max_size"]
    text = replace(replace(col("text"), lit("\r"), lit("")), lit(". "), lit("\n"))
    tokenized = candidates.select(
        *passthrough_columns, transform(split(text, "\n"), _tokenize).alias("sentences")
    )
    sentence_indices = flatten(
        transform("sentences", lambda words, i: array_repeat(i, size(words)))
    )
    streams = tokenized.select(
        *passthrough_columns,
        bind(flatten("sentences"), _bigram_hashes).alias("stream"),
        sentence_indices.alias("sentence_of"),
    )

    def is_shared(bigram: Column) -> Column:
        return array_contains("shared", bigram)

    first_sentences = transform(
        "stream", lambda bigram, i: when(is_shared(bigram), col("sentence_of")[i])
    )
    passage_starts = transform(
        array_compact(array_distinct(first_sentences)), _passage_start
    )
    exploded_starts = streams.select(*passthrough_columns, inline_outer(passage_starts))
    last_sentences = array_distinct(
        F.filter("ahead", lambda entry: is_shared(entry["bigram"]))["sentence"]
    )
    spans = exploded_starts.withColumn("last", explode_outer(last_sentences))
    bigrams = F.filter("ahead", lambda entry: entry["sentence"] <= col("last"))[
        "bigram"
    ]
    passages = spans.withColumn("bigrams", bigrams).filter(
        size("bigrams") <= col("max_size")
    )
    return passages.select("text_hash", "first", "last", "bigrams")


def _passage_start(first: Column) -> Column:
    """Build a struct of the sentence index ``first`` and ``ahead``, the distinct bigrams from that sentence onwards.

    Each bigram is paired with the sentence in which it ends. Up to ``max_size + 1`` bigrams are included, so that
    oversized spans can be detected.
    """

    def build_lookahead(start: Column) -> Column:
        # Duplicates do not count, so double the window until it has enough bigrams or reaches the end of the text.
        def expand_window(length: Column, _: Column) -> Column:
            is_full = size(array_distinct(F.slice("stream", start, length))) > col(
                "max_size"
            )
            return when((start + length > size("stream")) | is_full, length).otherwise(
                2 * length
            )

        def annotate_window(window: Column) -> Column:
            def annotate_bigram(bigram: Column) -> Column:
                sentence = element_at(
                    "sentence_of", (start + array_position(window, bigram)).cast("int")
                )
                return struct(bigram.alias("bigram"), sentence.alias("sentence"))

            return transform(
                F.slice(array_distinct(window), 1, bigram_limit), annotate_bigram
            )

        bigram_limit = least(col("max_size") + 1, size("stream")).cast("int")
        length = aggregate(
            sequence(lit(0), log2(size("stream")).cast("int")),
            bigram_limit,
            expand_window,
        )
        return bind(F.slice("stream", start, length), annotate_window)

    start = array_position("sentence_of", first).cast("int")
    return struct(first.alias("first"), bind(start, build_lookahead).alias("ahead"))


def _match_templates(
    passages: DataFrame, inverted_index: DataFrame, threshold: float, max_ratio: float
) -> DataFrame:
    """Return ``text_hash, match`` for each passage that reaches the threshold. Better matches sort first."""
    passage_key = ["text_hash", "first", "last"]
    bigrams = passages.withColumn("size", size("bigrams")).withColumn(
        "bigram", explode_outer("bigrams")
    )
    within_bounds = col("size").between(
        col("template_size") / max_ratio, col("template_size") * max_ratio
    )
    shared_bigrams = join_on_hash(
        bigrams.drop("bigrams"), inverted_index, "bigram"
    ).filter(within_bounds)

    total_size = (col("size") + col("template_size")).alias("sizes")
    overlaps = shared_bigrams.groupBy(
        *passage_key, "license", "template", total_size
    ).agg(count("*").alias("overlap"))
    matches = overlaps.withColumn("dice", 2 * col("overlap") / col("sizes")).filter(
        col("dice") >= threshold - FLOAT_TOLERANCE
    )
    ranked = matches.withColumns({"by_size": -col("overlap"), "by_dice": -col("dice")})
    match = struct("by_size", "by_dice", "license", "dice", "first", "last")
    best_match = min_by(match, struct("by_dice", "license", "overlap")).alias("match")
    return ranked.groupBy(passage_key).agg(best_match).select("text_hash", "match")


def _drop_overlapping_matches(ranked_matches: Column) -> Column:
    """Drop multi-sentence matches that overlap a retained, higher-ranked match, preserving order."""

    def accumulate(acc: Column, match: Column) -> Column:
        overlaps = exists(
            acc,
            lambda other: (other["first"] <= match["last"])
            & (match["first"] <= other["last"]),
        )
        return when((match["first"] < match["last"]) & overlaps, acc).otherwise(
            array_append(acc, match)
        )

    return aggregate(ranked_matches, F.slice(ranked_matches, 1, 0), accumulate)


def _tokenize(text: Column) -> Column:
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(r"\p{javaLetterOrDigit}+"), 0)


def _bigram_hashes(words: Column) -> Column:
    hashes = transform(
        sequence(lit(1), size(words) - 1), lambda i: xxhash64(words[i - 1], words[i])
    )
    return when(size(words) > 1, hashes).otherwise(array())

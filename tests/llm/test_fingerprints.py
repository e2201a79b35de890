"""Tests for fingerprint decoding (peeling) against exact paragraph set differences."""

import random

import pytest
from pyspark.sql.functions import col

from smearlab.llm.fingerprints import (
    compare_versions,
    fingerprint,
    fingerprint_difference,
    paragraph_digests,
)
from tests.llm.corpus import VERY_LONG_TEXT, make_df

SCHEMA = "old string, new string"


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def get_distinct_paragraphs(text):
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def test_decoding_recovers_exactly_the_changed_paragraphs(spark):
    rng = random.Random(0)
    pairs = [
        tuple(
            make_paragraphs(rng.sample(range(size), rng.randint(0, size))) for _ in "ab"
        )
        for size in range(150)
    ]
    pairs += [
        (None, None),
        (None, "a"),
        ("", " \n"),
        ("a\r\n a\nb", "b\na"),
        (VERY_LONG_TEXT, VERY_LONG_TEXT[::-1]),
        *pairs[:3],
    ]
    comparison_df = compare_versions(
        make_df(spark, pairs, SCHEMA), "old", "new", into="score"
    )
    digest_cols = (paragraph_digests(col(name)) for name in ("old", "new"))
    rows = comparison_df.select("old", "new", "score.changes", *digest_cols).collect()
    assert len(rows) == len(pairs)
    for old, new, changes, old_digests, new_digests in rows:
        assert (changes.removed, changes.added) == (
            sorted({*old_digests} - {*new_digests}),
            sorted({*new_digests} - {*old_digests}),
        )
        union = get_distinct_paragraphs(old) | get_distinct_paragraphs(new)
        assert changes.likeness == (
            len(get_distinct_paragraphs(old) & get_distinct_paragraphs(new))
            / len(union)
            if union
            else 1
        )
    assert {48, 192, 49_152} <= {row.changes.cells for row in rows}


def test_stored_fingerprints_of_long_texts_are_compact_and_decode_small_edits(spark):
    edited_texts = [
        f"{VERY_LONG_TEXT}\nadded"[1:],
        VERY_LONG_TEXT,
        VERY_LONG_TEXT[:5_000],
    ]
    versions_df = make_df(
        spark, [(VERY_LONG_TEXT, text) for text in edited_texts], SCHEMA
    )
    fingerprints = versions_df.select(
        fingerprint(col("old")), fingerprint(col("new"))
    ).collect()
    fingerprints_df = spark.createDataFrame(fingerprints, SCHEMA)
    small_edit, unchanged, large_edit = fingerprints_df.withColumn(
        "found", fingerprint_difference(col("old"), col("new"))
    ).collect()
    assert (
        unchanged.old == unchanged.new != small_edit.new and len(unchanged.old) < 2_000
    )
    assert (
        len(small_edit.found.removed),
        len(small_edit.found.added),
        small_edit.found.likeness,
    ) == (1, 2, 4_999 / 5_002)
    assert (
        unchanged.found.likeness,
        large_edit.found.decoded,
        large_edit.found.likeness,
    ) == (1, False, None)


def test_handles_empty_input_without_shuffle_or_python_udf(spark, capsys):
    comparison_df = compare_versions(make_df(spark, [], SCHEMA), "old", "new")
    comparison_df.explain()
    plan = capsys.readouterr().out
    assert (
        comparison_df.collect() == []
        and "Exchange" not in plan
        and "Python" not in plan
    )
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint(col("old"), cells=10)

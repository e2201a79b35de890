"""Tests for language identification on two synthetic languages and the sample tables."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from smearlab.llm.language import count_ngrams, fit_language_model
from smearlab.llm.queries import language_id
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_doc_ids,
    generate_text,
    make_df,
)
from tests.support import collect_by_key, read_table_rows

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (index, generate_text(index, 2 + index, language), language)
        for language in SYLLABLES
        for index in range(80)
    ]
    invalid_rows = [
        (1, None, "north"),
        (2, generate_text(2), None),
        (3, "12 34", "digits"),
    ]
    return fit_language_model(
        make_df(spark, rows + rows[:5] + invalid_rows, SCHEMA),
        3,
        max_examples_per_language=50,
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert model.languages == ("north",) * 3 + ("south",) * 3
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-5)


def test_ngram_features_ignore_case_non_letters_and_other_rows():
    batch = count_ngrams(pa.array(["x", "Ab, ÑU", "", "7", "y"]))
    single = count_ngrams(pa.array(["ab  ñu"]))
    assert batch.sizes[2:4].tolist() == [0, 0]
    assert np.array_equal(batch.take(np.arange(5) == 1).columns, single.columns)


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    texts = [
        generate_text("a", 8),
        generate_text("b", 300, "south").upper(),
        "Съешь же ещё этих мягких французских булок",
        "fwxf wfxx",
    ]
    north, south, *unknown = model.identify(
        make_df(spark, list(enumerate(texts)))
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in (north, south)] == [
        ("north", False),
        ("south", False),
    ]
    assert all(
        row.rejected and row.lang_pred in SYLLABLES and row.score < north.score
        for row in unknown
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    documents = make_df(spark, [(1, "12 + 3 = 15 €"), *EDGE_CASE_ROWS])
    assert collect_doc_ids(
        model.identify(documents).filter("lang_pred = 'und' AND score = 0")
    ) == [1, 9001, 9002, 9003]
    assert model.drop_rejected(documents).collect() == documents.collect()[4:]


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(make_df(spark, [], SCHEMA))
    assert model.identify(make_df(spark, [])).count() == 0
    assert model.identify(make_df(spark, [(1, "word")])).first() == (
        1,
        "und",
        0.0,
        True,
    )


def test_held_out_accuracy_on_sample_tables(spark, data_dir):
    predictions = collect_by_key(language_id(spark, data_dir), "doc_id")
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    held_out = [key for key in labels if zlib.crc32(str(key).encode()) % 5 == 0]
    assert sorted(key for key, row in predictions.items() if row["held_out"]) == sorted(
        held_out
    )
    assert (
        np.mean([predictions[key]["lang_pred"] == labels[key] for key in held_out])
        > 0.98
    )
    assert np.mean([predictions[key]["rejected"] for key in labels]) < 0.01

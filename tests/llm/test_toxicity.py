"""Tests for the toxicity classifier chain on synthetic documents with injected toxic words."""

import numpy as np
import pyarrow as pa
import pytest

from smearlab.llm import toxicity
from smearlab.llm.linear import bag_of_tokens
from smearlab.llm.queries import read_text_table
from smearlab.llm.tokens import WORD_BYTE_CLASSES
from smearlab.llm.toxicity import (
    fit_chain,
    fit_toxicity_chain,
    predict_out_of_fold,
    select_toxicity_features,
    extract_word_features,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_doc_ids,
    generate_text,
    make_df,
)
from tests.support import collect_by_key

TOXIC_PHRASES = {0: "Idiot, you “moron”", 1: "worthless SCUM", 2: "zorp blarg"}
ROWS = [
    (index, f"{generate_text(index, 30)} {TOXIC_PHRASES.get(index % 9, '')}")
    for index in range(630)
]
LABEL_SCHEMA = "doc_id bigint, toxic int, veiled int"
LABELS = [(index, int(index % 9 < 3), int(index % 9 == 2)) for index in range(450)]
INVALID_LABELS = [
    (None, 1, 1),
    (500, None, None),
    (501, 1, 0),
    (501, 0, 0),
    (502, 7, 0),
    (10**6, 1, 1),
]


@pytest.fixture(scope="module")
def chain(spark):
    labels = make_df(
        spark,
        LABELS * 2 + INVALID_LABELS + [(9001, 0, 0), (9005, 0, None)],
        LABEL_SCHEMA,
    )
    return fit_toxicity_chain(
        make_df(spark, ROWS + EDGE_CASE_ROWS), labels, max_examples_per_class=200
    )


def test_predicts_toxicity_and_category_for_unseen_documents(spark, chain):
    for index, row in collect_by_key(
        chain.score(make_df(spark, ROWS[450:])), "doc_id"
    ).items():
        expected = {
            0: {"insult", "toxic"},
            1: {"contempt", "toxic"},
            2: {"veiled", "toxic"},
        }.get(index % 9, set())
        assert {
            name for name, probability in row["categories"].items() if probability > 0.5
        } == expected
        assert row["toxic"] == bool(expected)


def test_each_link_uses_preceding_categories_as_features(chain):
    assert [len(link.dense_weights) for link in chain.links] == [0, 1, 2, 3, 4]
    assert chain.links[-1].dense_weights[chain.categories.index("insult")] > 0


def test_out_of_fold_predictions_have_no_label_leakage():
    features = bag_of_tokens(pa.array([text for _, text in ROWS]), WORD_BYTE_CLASSES)
    target = np.arange(630) % 9 == 0
    folds = np.arange(630) % 4
    baseline, flipped = (
        predict_out_of_fold(
            features, np.zeros((630, 0)), labels, labels, np.ones(630), folds
        )
        for labels in (target, target ^ (folds == 0))
    )
    assert np.array_equal(
        baseline[folds == 0], flipped[folds == 0]
    ) and not np.allclose(baseline, flipped)


@pytest.mark.parametrize(
    ("stem_bytes", "caught"), [(toxicity.STEM_BYTES, [300, 305, 310, 315]), ((), [])]
)
def test_stem_features_detect_words_with_unseen_suffixes(
    spark, monkeypatch, stem_bytes, caught
):
    monkeypatch.setattr(toxicity, "STEM_BYTES", stem_bytes)
    rows = [
        (index, generate_text(index, 30) + ("" if index % 5 else f" zorpel{index}"))
        for index in range(320)
    ]
    labels = make_df(
        spark, [(index, int(index % 5 == 0), 0) for index in range(300)], LABEL_SCHEMA
    )
    chain = fit_toxicity_chain(make_df(spark, rows), labels)
    assert (
        collect_doc_ids(chain.score(make_df(spark, rows[300:])).filter("toxic"))
        == caught
    )


def test_distributed_feature_selection_preserves_weights(spark):
    texts = [text for _, text in ROWS]
    indices = np.arange(630)
    targets = np.column_stack([indices % 9 == 0, indices % 9 < 3])
    folds = indices % 4
    rows = list(zip(texts, folds.tolist(), targets[:, -1].tolist()))
    vocabulary = select_toxicity_features(
        spark.createDataFrame(rows, "text string, fold bigint, label boolean")
    )
    features = extract_word_features(pa.array(texts))
    assert len(vocabulary) < len(np.unique(features.columns)) / 10
    chains = (
        fit_chain(inputs, targets, np.ones(630), folds)
        for inputs in (features, features.restricted(vocabulary))
    )
    for full_model, reduced_model in zip(*chains):
        assert np.array_equal(
            full_model.vocabulary, vocabulary[reduced_model.vocabulary]
        )
        assert np.array_equal(full_model.sparse_weights, reduced_model.sparse_weights)


def test_categories_are_not_confounded_by_language(spark):
    language_cases = [("north", "", "idiot"), ("south", "die", "zorp")] * 200
    rows = [
        (
            index,
            f"{generate_text(index, 30, language)} {article} {'' if index % 5 else toxic_word}",
        )
        for index, (language, article, toxic_word) in enumerate(language_cases)
    ]
    labels = make_df(
        spark, [(index, int(index % 5 == 0), 0) for index in range(400)], LABEL_SCHEMA
    )
    chain = fit_toxicity_chain(make_df(spark, rows), labels)
    benign_features = extract_word_features(
        pa.array([" ".join(["die", *SYLLABLES["north"], *SYLLABLES["south"]])])
    ).columns
    assert not any(
        np.isin(link.vocabulary, benign_features).any() for link in chain.links
    )
    scored = chain.score(make_df(spark, rows[:10]))
    actual = {
        name: collect_doc_ids(scored.filter(f"categories.{name} > 0.5"))
        for name in ("insult", "threat", "veiled")
    }
    assert actual == {"insult": [0], "threat": [], "veiled": [5]}


def test_labelled_categories_override_seed_words(spark):
    chain = fit_toxicity_chain(
        make_df(spark, ROWS),
        make_df(spark, LABELS, LABEL_SCHEMA),
        categories=["veiled"],
    )
    assert chain.categories == ("veiled", "toxic")
    assert collect_doc_ids(
        chain.score(make_df(spark, ROWS[450:468])).filter("categories.veiled > 0.5")
    ) == [452, 461]


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(spark, chain):
    documents = make_df(spark, EDGE_CASE_ROWS)
    assert (
        chain.drop_toxic(documents.union(make_df(spark, ROWS[:3]))).collect()
        == documents.collect()
    )
    assert collect_doc_ids(chain.score(documents).filter("score = 0")) == [
        9001,
        9002,
        9003,
    ]


def test_chain_fit_without_labels_drops_no_rows(spark):
    chain = fit_toxicity_chain(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert [
        chain.drop_toxic(make_df(spark, rows)).count() for rows in ([], ROWS[:3])
    ] == [0, 3]


def test_held_out_accuracy_on_sample_tables(spark, large_dir):
    documents, labels = (
        read_text_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    chain = fit_toxicity_chain(documents, labels.filter("doc_id % 4 > 0"))
    scored = chain.score(documents.filter("doc_id % 4 = 0")).selectExpr(
        "doc_id", "int(toxic) AS called"
    )
    positive_rates = dict(
        scored.join(labels, "doc_id").groupBy("toxic").avg("called").collect()
    )
    assert positive_rates[1] > 0.92 and positive_rates[0] < 0.01

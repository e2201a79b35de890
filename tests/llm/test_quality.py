"""Tests for co-training the quality model on synthetic documents, some with injected spam."""

from pyspark.sql.functions import avg

from smearlab.llm.quality import cotrain_quality
from smearlab.llm.queries import read_text_table
from tests.llm.corpus import EDGE_CASE_ROWS, collect_doc_ids, generate_text, make_df

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint"
LABEL_SCHEMA = "doc_id bigint, quality int"


def make_document(doc_id, repeated_word, source):
    text = generate_text(doc_id, 20) + f" {repeated_word}" * 8
    return doc_id, text, source, "north", len(text)


def test_cotraining_learns_unlabelled_spam_from_pseudo_labels(spark):
    clean = [
        make_document(index, generate_text(index, 1), "library") for index in range(200)
    ]
    labelled_spam = [
        make_document(index, "casino", "farm") for index in range(200, 320)
    ]
    unlabelled_spam = [
        make_document(index, "lottos", "farm") for index in range(320, 520)
    ]
    documents = make_df(
        spark,
        clean
        + labelled_spam
        + unlabelled_spam
        + [(*row, None, None, None) for row in EDGE_CASE_ROWS],
        SCHEMA,
    )
    label_rows = [(index, int(index < 200)) for index in range(320)]
    labels = make_df(
        spark,
        label_rows + label_rows[:9] + [(None, 1), (400, None), (401, 0), (401, 1)],
        LABEL_SCHEMA,
    )
    trusted_source_spam = make_df(
        spark,
        [make_document(index, "lottos", "library") for index in range(600, 620)],
        SCHEMA,
    )

    baseline, cotrained = (
        cotrain_quality(documents, labels, rounds=rounds) for rounds in (0, 2)
    )
    before, after = (
        model.score(trusted_source_spam).agg(avg("content_score")).first()[0]
        for model in (baseline, cotrained)
    )
    assert before > 0.5 > after
    assert all(view.pseudo_labels for view in cotrained.views)

    edge_case_scores = cotrained.score(documents.filter("source IS NULL"))
    assert edge_case_scores.filter("score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_ROWS
    )
    assert collect_doc_ids(edge_case_scores.filter("score = 0 AND NOT keep")) == [
        9001,
        9002,
        9003,
    ]


def test_documents_remain_candidates_until_pseudo_labelled_once(spark):
    clean = [
        make_document(index, generate_text(index, 1), "library") for index in range(200)
    ]
    spam = [make_document(index, "casino", "farm") for index in range(200, 520)]
    # The unlabelled IDs share one hash bucket, so assigning candidates by hash would put them all in the same round.
    documents = make_df(spark, clean + spam, SCHEMA).filter(
        "doc_id < 320 OR pmod(xxhash64(doc_id), 2) = 0"
    )
    labels = make_df(
        spark, [(index, int(index < 200)) for index in range(320)], LABEL_SCHEMA
    )
    unlabelled_count = documents.count() - 320
    model = cotrain_quality(
        documents, labels, rounds=2, max_pseudo_labels_per_class=unlabelled_count - 20
    )
    assert [view.pseudo_labels for view in model.views] == [
        unlabelled_count,
        unlabelled_count,
    ]


def test_model_fit_on_empty_tables_returns_neutral_score(spark):
    model = cotrain_quality(
        make_df(spark, [], SCHEMA), make_df(spark, [], LABEL_SCHEMA), rounds=1
    )
    assert model.score(make_df(spark, [], SCHEMA)).count() == 0
    assert (
        model.score(make_df(spark, [make_document(1, "", None)], SCHEMA)).first().score
        == 0.5
    )


def test_held_out_accuracy_and_calibration_on_sample_tables(spark, data_dir):
    documents, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = cotrain_quality(documents, labels.filter("doc_id % 3 > 0")).score(
        documents
    )
    held_out = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    metrics = held_out.selectExpr(
        "avg(int(int(keep) = quality))", "avg(pow(score - quality, 2))"
    )
    accuracy, brier_score = metrics.first()
    assert accuracy > 0.96 and brier_score < 0.03

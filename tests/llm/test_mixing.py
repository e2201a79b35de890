"""Tests for soft-membership domain mixing on two synthetic languages."""

import numpy as np
import pytest

from corpus_pipeline import mix_to_targets
from smearlab.llm.mixing import fit_domain_classifier, fit_mixture
from smearlab.llm.queries import mixing_rates
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, make_df

SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = ["north"] * 240 + ["south"] * 60
ROWS = [
    (index, generate_text(index, 40, language), language)
    for index, language in enumerate(LANGUAGES)
]
UNKNOWN_WORD_ROWS = [(index, "qq " * 40, None) for index in range(400, 420)]
EDGE_CASE_DOCUMENTS = [(*row, None) for row in EDGE_CASE_ROWS if row[0] != 9004]


@pytest.fixture(scope="module")
def documents(spark):
    return make_df(
        spark, ROWS + UNKNOWN_WORD_ROWS + EDGE_CASE_DOCUMENTS, SCHEMA
    ).withColumnRenamed("set", "copy")


@pytest.fixture(scope="module")
def classifier(documents):
    return fit_domain_classifier(documents, "lang", max_examples_per_domain=50)


def test_expected_tokens_meet_targets_and_sample_matches_plan(documents, classifier):
    mixture = fit_mixture(
        documents, classifier, {"north": 1, "south": 1}, total_tokens=12_000
    )
    plan = mixture.plan().collect()
    assert len(plan) == documents.count()
    for domain in ("north", "south"):
        assert sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in plan
        ) == pytest.approx(6_000, rel=1e-3)
        assert sum(
            row.copies * row.n_tokens * row.posteriors[domain] for row in plan
        ) == pytest.approx(6_000, rel=0.15)

    plan_by_id = {row.doc_id: row for row in plan}
    assert all(plan_by_id[index].domain == language for index, _, language in ROWS)
    assert (
        plan_by_id[400].posteriors
        == plan_by_id[9001].posteriors
        == pytest.approx((0.8, 0.2))
    )
    assert plan_by_id[0].rate < plan_by_id[400].rate < plan_by_id[299].rate
    assert [plan_by_id[key].rate for key in (9001, 9002, 9003)] == [
        0,
        0,
        0,
    ] and plan_by_id[9005].n_tokens == 60

    sample = mixture.sample(documents)
    assert sample.columns == [*documents.columns, "_copy"]
    sampled_keys = sorted(
        map(tuple, sample.select("doc_id", "_copy").collect()), key=str
    )
    assert sampled_keys == sorted(
        ((row.doc_id, copy + 1) for row in plan for copy in range(row.copies)), key=str
    )


def test_rates_stay_in_bounds_when_target_is_infeasible(spark, classifier):
    mixture = fit_mixture(
        make_df(spark, ROWS, SCHEMA), classifier, {"south": 1}, max_rate=2
    )
    max_rates = dict(mixture.plan().groupBy("domain").max("rate").collect())
    assert max_rates == pytest.approx({"north": 0, "south": 2}, abs=1e-4)
    assert mixture.expected_tokens == pytest.approx((0, 4_800), abs=1)


def test_default_weights_are_square_roots_of_untruncated_token_counts(
    spark, classifier
):
    mixture = fit_mixture(
        make_df(spark, [*ROWS, (*EDGE_CASE_ROWS[3], None)], SCHEMA),
        classifier,
        max_rate=10,
    )
    assert mixture.natural_tokens == pytest.approx((69_600, 2_400))
    sqrt_tokens = np.sqrt(mixture.natural_tokens)
    assert mixture.expected_tokens == pytest.approx(
        72_000 * sqrt_tokens / sqrt_tokens.sum(), rel=1e-3
    )


def test_rare_language_reaches_target_in_query_and_pipeline_stage(spark, tmp_path):
    skewed = make_df(spark, [*ROWS[:260], (*EDGE_CASE_ROWS[3], None)], SCHEMA)
    skewed.write.parquet(f"{tmp_path}/documents.parquet")
    sqrt_tokens = np.sqrt([69_600, 800])
    target = 70_400 * sqrt_tokens[1] / sqrt_tokens.sum()
    plan = mixing_rates(spark, str(tmp_path)).collect()
    assert sum(
        row.rate * row.n_tokens * row.posteriors.south for row in plan
    ) == pytest.approx(target, rel=1e-3)
    sample = mix_to_targets(spark, skewed, str(tmp_path)).filter("lang = 'south'")
    assert 40 * sample.count() == pytest.approx(target, rel=0.05)


@pytest.mark.parametrize("weights", [{}, {"east": 1}, {"north": 2, "south": -1}])
def test_rejects_invalid_weights(documents, classifier, weights):
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(documents, classifier, weights)


def test_empty_and_unlabelled_tables(spark):
    empty = make_df(spark, [], SCHEMA)
    classifier = fit_domain_classifier(empty, "lang")
    assert fit_mixture(empty, classifier).sample(empty).count() == 0
    plan = fit_mixture(make_df(spark, ROWS[:3], SCHEMA), classifier).plan()
    assert set(plan.select("domain", "copies").collect()) == {("unknown", 1)}

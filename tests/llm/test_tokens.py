"""Tests for token hashing, logistic regression and the DataFrame helpers against simple reference results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smearlab.llm import frames
from smearlab.llm.linear import fit_logistic, empty_sparse_rows, sigmoid
from smearlab.llm.tokens import NON_WHITESPACE_BYTE_CLASSES, hash_tokens
from smearlab.operators import joins


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "é", "É", "\0", " ", "\n", "abcdefgh"])
        ).map("".join),
        min_size=1,
    )
)
def test_hashes_match_iff_tokens_are_equal(texts):
    hashes, counts = hash_tokens(
        pa.array(["skipped", *texts])[1:], NON_WHITESPACE_BYTE_CLASSES
    )
    tokens = [token for text in texts for token in text.encode().lower().split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    model = fit_logistic(empty_sparse_rows(20_000), features, labels, np.ones(20_000))
    assert [*model.dense_weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.08)


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id > 9 THEN 'hot' END AS rank"
    )
    first, second = (
        frames.sample_per_class(input_df, "rank", 20)
        for input_df in (df, df.repartition(3))
    )
    assert dict(first.groupBy("rank").count().collect()) == {"rare": 5, "hot": 20}
    assert sorted(first.collect()) == sorted(second.collect())
    with pytest.raises(ValueError, match="distinct values"):
        frames.sample_per_class(df, "id", 20)


def test_shuffle_join_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    df = spark.range(5_000).selectExpr("id", "xxhash64(id) AS digest")
    joined = frames.join_on_hash(df, df.filter("id % 7 = 0").drop("id"), "digest")
    assert sorted(row.id for row in joined.collect()) == list(range(0, 5_000, 7))

"""Toxicity detection with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are a document's words, their stems, and the probabilities of all
preceding categories. During training those probabilities are out-of-fold predictions, so later models learn how
reliable the earlier ones are on unseen documents. The final stage of the chain predicts overall toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    element_at,
    explode_outer,
    lit,
    pmod,
    struct,
    xxhash64,
)

from smearlab.llm.labels import sample_labelled_documents, get_unambiguous_labels
from smearlab.llm.linear import (
    SPARSE_ROW_TYPE,
    LinearModel,
    SparseRows,
    bag_of_tokens,
    fit_logistic,
    sigmoid,
    select_significant_features,
    compute_feature_significance,
)
from smearlab.llm.tokens import WORD_BYTE_CLASSES, make_text_udf, to_lists
from smearlab.sources.workspace import materialize, scratch_folder

# Common English terms of abuse, excluding any that are everyday words in other languages (e.g. "die" in German).
# Used only to assign training categories to documents that are already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab"),
}
# A word's value in a unit-norm feature vector is about 0.05. This scale lets a few words outweigh the prior.
WORD_FEATURE_SCALE = 10.0
# Stems pool the signal from a word's inflections and compounds, each of which may be too rare to learn.
STEM_BYTES = (4, 6)
FEATURE_BUCKETS = 64
NO_FOLD = -1


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain with one model per category, in order. The last category is ``toxic``."""

    categories: tuple[str, ...]
    links: tuple[LinearModel, ...]

    def probabilities(self, text: Column) -> Column:
        """Return an array column of per-category probabilities, all 0 if the text is null or has no words."""

        def predict(texts: pa.Array) -> pa.Array:
            features = extract_word_features(texts)
            probs = np.zeros((len(texts), 0))
            for model in self.links:
                probs = np.column_stack(
                    [probs, sigmoid(model.margins(features, probs))]
                )
            probs[features.sizes == 0] = 0
            return to_lists(probs.ravel(), np.full(len(texts), len(self.links)))

        return make_text_udf(predict, "array<double>")(text)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score each row, returning ``doc_id, toxic boolean, score`` and a ``categories`` struct of probabilities."""
        scored_df = documents.select(
            "doc_id", self.probabilities(col("text")).alias("found")
        )
        score = element_at("found", -1)
        category_cols = (
            col("found")[index].alias(name)
            for index, name in enumerate(self.categories)
        )
        categories = struct(*category_cols).alias("categories")
        return scored_df.select(
            "doc_id",
            (score > threshold).alias("toxic"),
            score.alias("score"),
            categories,
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out toxic rows without a shuffle, keeping all columns."""
        return documents.filter(
            element_at(self.probabilities(col("text")), -1) <= threshold
        )


def fit_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = (),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    num_folds: int = 4,
    max_examples_per_class: int = 6_000,
) -> ToxicityChain:
    """Fit a chain on toxic and non-toxic documents (``doc_id, text``), at most ``max_examples_per_class`` of each.

    ``labels`` has ``doc_id``, ``toxic`` and a 0/1 column for each of ``categories``, where null counts as 0.
    If no categories are given, toxic documents are categorised by ``seed_words``, and those with no seed word are
    assigned to ``veiled``. Null or conflicting labels, labels with no matching document, and extra columns are
    ignored. With no usable labels, the chain classifies every document as non-toxic.
    """
    with scratch_folder(documents.sparkSession, "toxicity") as folder:
        texts_df = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        sample_df = sample_labelled_documents(
            texts_df,
            get_unambiguous_labels(labels, "toxic"),
            max_examples_per_class,
            folder,
        )
        if categories:
            category_flags = array(
                *(bool_or(col(name).try_cast("double") == 1) for name in categories)
            )
            sample_df = sample_df.join(
                labels.groupBy("doc_id").agg(category_flags.alias("marks")), "doc_id"
            )
            targets = {
                name: col("marks")[index].eqNullSafe(True)
                for index, name in enumerate(categories)
            }
        else:
            targets = _seeded_categories(seed_words)
        targets = {
            name: target for name, target in targets.items() if name != "toxic"
        } | {"toxic": col("label")}
        # Assign duplicate texts to the same fold to prevent leakage into out-of-fold predictions.
        fold = pmod(xxhash64("text"), lit(num_folds)).alias("fold")
        sample_df = sample_df.select(
            "doc_id",
            "text",
            "label",
            fold,
            "weight",
            array(*targets.values()).alias("targets"),
        )
        examples = _collect_examples(materialize(sample_df, f"{folder}/examples"))
    models = fit_chain(
        SparseRows.from_arrow(examples["words"].combine_chunks()),
        np.array(examples["targets"].to_pylist(), bool).reshape(-1, len(targets)),
        examples["weight"].to_numpy(),
        examples["fold"].to_numpy(),
    )
    return ToxicityChain(tuple(targets), models)


def extract_word_features(texts: pa.Array) -> SparseRows:
    """Extract bag-of-words features, including stems, from each text."""
    return bag_of_tokens(texts, WORD_BYTE_CLASSES, STEM_BYTES)


def select_toxicity_features(examples_df: DataFrame) -> np.ndarray:
    """Return the sorted features that are significant over all ``text, label, fold`` rows or with one fold held out.

    Features are counted on the executors. No model uses the remaining features, so dropping them changes no weights.
    """
    totals = examples_df.groupBy("fold", "label").count().toArrow()

    def list_features(texts: pa.Array) -> pa.Array:
        features = extract_word_features(texts)
        return to_lists(features.columns, features.sizes)

    def get_train_counts(
        counts: pa.Table, held_out_fold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        train_counts = counts["count"].to_numpy() * (
            counts["fold"].to_numpy() != held_out_fold
        )
        return train_counts, train_counts * counts["label"].to_numpy()

    def select_features(counts: pa.Table) -> pa.Table:
        features, feature_indices = np.unique(
            counts["feature"].to_numpy(), return_inverse=True
        )
        is_significant = np.zeros(len(features), bool)
        for held_out_fold in {NO_FOLD, *totals["fold"].to_pylist()}:
            doc_counts, positive_counts = (
                np.bincount(feature_indices, values)
                for values in get_train_counts(counts, held_out_fold)
            )
            is_significant |= compute_feature_significance(
                doc_counts,
                positive_counts,
                *map(np.sum, get_train_counts(totals, held_out_fold)),
            )[0]
        return pa.table({"feature": features[is_significant]})

    # An inner explode would make Spark evaluate the UDF a second time, to filter out empty arrays first.
    feature = explode_outer(make_text_udf(list_features, "array<int>")("text")).alias(
        "feature"
    )
    counts_df = (
        examples_df.select(feature, "fold", "label")
        .dropna()
        .groupBy("feature", "fold", "label")
        .count()
    )
    selected_df = counts_df.groupBy(col("feature") % FEATURE_BUCKETS).applyInArrow(
        select_features, "feature int"
    )
    return np.sort(selected_df.toArrow()["feature"].to_numpy())


def fit_chain(
    features: SparseRows, targets: np.ndarray, weights: np.ndarray, folds: np.ndarray
) -> tuple[LinearModel, ...]:
    """Fit one model per ``targets`` column, using out-of-fold probabilities of preceding columns as extra features.

    The last column is the overall toxicity label.
    """
    toxic = targets[:, -1]
    previous_probs = np.zeros((len(targets), 0))
    models = []
    for target in targets.T:
        models.append(
            _fit_chain_stage(features, previous_probs, target, toxic, weights)
        )
        if len(models) < targets.shape[1]:
            previous_probs = np.column_stack(
                [
                    previous_probs,
                    predict_out_of_fold(
                        features, previous_probs, target, toxic, weights, folds
                    ),
                ]
            )
    return tuple(models)


def predict_out_of_fold(
    features: SparseRows,
    previous_probs: np.ndarray,
    target: np.ndarray,
    toxic: np.ndarray,
    weights: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability with a model fitted on the other folds."""
    probs = np.zeros(len(target))
    for fold in np.unique(folds):
        is_train = folds != fold
        model = _fit_chain_stage(
            features.take(is_train),
            previous_probs[is_train],
            target[is_train],
            toxic[is_train],
            weights[is_train],
        )
        probs[~is_train] = sigmoid(
            model.margins(features.take(~is_train), previous_probs[~is_train])
        )
    return probs


def _fit_chain_stage(
    features: SparseRows,
    previous_probs: np.ndarray,
    target: np.ndarray,
    toxic: np.ndarray,
    weights: np.ndarray,
) -> LinearModel:
    """Fit one stage, using only words significant for toxicity to avoid learning the examples' language and topic."""
    vocabulary, _ = select_significant_features(features, toxic)
    return fit_logistic(
        features.only(vocabulary), previous_probs, target, weights, WORD_FEATURE_SCALE
    )


def _collect_examples(examples_df: DataFrame) -> pa.Table:
    """Collect the examples sorted by ``doc_id``, replacing ``text`` with its selected features in ``words``."""
    vocabulary = select_toxicity_features(examples_df)
    features_udf = make_text_udf(
        lambda texts: extract_word_features(texts).only(vocabulary).to_arrow(),
        SPARSE_ROW_TYPE,
    )
    return (
        examples_df.withColumn("words", features_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )


def _seeded_categories(seed_words: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            col("text").rlike(rf"(?iuU)\b(?:{'|'.join(map(re.escape, words))})\b")
            if words
            else lit(False)
        )

    targets = {
        name: col("label") & contains_any(words) for name, words in seed_words.items()
    }
    return targets | {
        "veiled": col("label")
        & ~contains_any([word for words in seed_words.values() for word in words])
    }

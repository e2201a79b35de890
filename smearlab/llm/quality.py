"""Document quality scoring with co-training (Blum and Mitchell, 1998).

Two classifiers are trained on different views of a document. The content view uses words and punctuation. The metadata
view uses only catalogue columns, such as source and language, and layout features: size, lines, character class
proportions and compressibility. In each round, one view's confident predictions on unlabelled documents become
pseudo-labels for the other. The final model combines the calibrated views.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from smearlab.llm.frames import document_key, sample_per_class
from smearlab.llm.labels import sample_labelled_documents, get_unambiguous_labels
from smearlab.llm.linear import (
    FEATURE_BITS,
    SPARSE_ROW_TYPE,
    LinearModel,
    SparseRows,
    bag_of_tokens,
    fit_logistic,
    empty_sparse_rows,
    sigmoid,
)
from smearlab.llm.tokens import (
    WORD_AND_PUNCT_BYTE_CLASSES,
    make_text_udf,
    to_lists,
    to_struct,
    utf8_bytes,
)
from smearlab.sources.workspace import materialize, scratch_folder

VIEWS = ("content", "metadata")
VIEW_TYPE = f"struct<sparse: {SPARSE_ROW_TYPE}, dense: array<double>>"
CHARACTER_CLASSES = (
    "\n",
    " ",
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation,
)
BYTE_TO_CLASS = bytes(
    next((i for i, chars in enumerate(CHARACTER_CLASSES) if chr(byte) in chars), 255)
    for byte in range(256)
)
DENSE_FEATURE_COUNTS = {"content": 0, "metadata": len(CHARACTER_CLASSES) + 2}
# Hold out one in N labelled texts from training, for calibration.
CALIBRATION_SPLIT_MODULUS = 3
PSEUDO_LABEL_WEIGHT = 0.25


@dataclass(frozen=True)
class ViewModel:
    """One view's classifier, its logistic calibration model, and the number of pseudo-labels it was trained on."""

    name: str
    classifier: LinearModel
    calibration: LinearModel
    pseudo_labels: int

    def log_odds(self, features: pa.Table) -> np.ndarray:
        margins = self.classifier.margins(*_get_view_features(features, self.name))
        return self.calibration.margins(
            empty_sparse_rows(len(margins)), margins[:, None]
        )


@dataclass(frozen=True)
class QualityModel:
    """Both view models, the logistic model that combines their log-odds, and the required catalogue columns."""

    views: tuple[ViewModel, ...]
    combination: LinearModel
    catalogue: tuple[str, ...]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id, keep``, ``score`` (the probability of good quality) and the per-view scores for every row.

        All scores are 0 for a null or blank text. A null in a catalogue column is treated like any other value.
        """
        scored = documents.select(
            "doc_id", self.probabilities(documents).alias("found")
        )
        return scored.select(
            "doc_id", (col("found.score") >= threshold).alias("keep"), "found.*"
        )

    def probabilities(self, documents: DataFrame) -> Column:
        """Return a struct column of ``score, content_score, metadata_score`` computed from ``documents``."""

        def predict(texts: pa.Array, facts: pa.Array) -> pa.Array:
            features = pa.Table.from_struct_array(_extract_features(texts, facts))
            log_odds = np.column_stack([view.log_odds(features) for view in self.views])
            combined = self.combination.margins(
                empty_sparse_rows(len(log_odds)), log_odds
            )
            has_text = _get_view_features(features, "content")[0].sizes > 0
            score, content, metadata = (
                sigmoid(np.vstack([combined, log_odds.T])) * has_text
            )
            return to_struct(
                score=score, content_score=content, metadata_score=metadata
            )

        return_type = (
            "struct<score: double, content_score: double, metadata_score: double>"
        )
        return make_text_udf(predict, return_type)(
            "text", _catalogue_features(documents, self.catalogue)
        )


def cotrain_quality(
    documents: DataFrame,
    labels: DataFrame,
    catalogue: Sequence[str] = ("source", "lang", "n_chars"),
    rounds: int = 3,
    min_confidence: float = 0.9,
    max_examples_per_class: int = 3_000,
    max_pseudo_labels_per_class: int = 400,
) -> QualityModel:
    """Co-train on ``documents`` (``doc_id, text`` and the ``catalogue`` columns) and ``labels`` (``doc_id, quality``).

    Training starts from at most ``max_examples_per_class`` documents of each class (good and poor). Every unlabelled
    document is a candidate in every round. Per round and class, each view pseudo-labels at most
    ``max_pseudo_labels_per_class`` documents for the other view, sampled from those that it predicts with at least
    ``min_confidence`` and has not already pseudo-labelled. Labels that are null, conflicting or have no matching
    document are ignored, as are other columns. With no labels, every text scores 0.5.
    """
    documents = documents.select("doc_id", "text", *catalogue)
    features_udf = make_text_udf(
        _extract_features, f"struct<content: {VIEW_TYPE}, metadata: {VIEW_TYPE}>"
    )
    inputs = documents.select(
        "doc_id", "text", _catalogue_features(documents, catalogue).alias("facts")
    )

    def collect_features(examples: DataFrame, *columns: Column | str) -> pa.Table:
        features = examples.select(
            "doc_id",
            "label",
            "weight",
            *columns,
            features_udf("text", "facts").alias("views"),
        )
        return features.select("*", "views.*").drop("views").toArrow().sort_by("doc_id")

    with scratch_folder(documents.sparkSession, "quality") as folder:
        valid_labels = get_unambiguous_labels(labels, "quality")
        sample = sample_labelled_documents(
            inputs, valid_labels, max_examples_per_class, folder
        )
        labelled = collect_features(
            sample, (xxhash64("text") % CALIBRATION_SPLIT_MODULUS == 0).alias("held")
        )
        holdout = labelled.filter(labelled["held"])
        train = labelled.filter(pc.invert(labelled["held"])).drop_columns("held")
        pseudo_labels = dict.fromkeys(VIEWS, train[:0])
        model = _fit_quality_model(train, pseudo_labels, holdout, catalogue)
        previous_batches: list[DataFrame] = []
        for round_idx in range(rounds):
            scores = model.probabilities(documents).alias("found")
            scored = documents.select("doc_id", document_key().alias("key"), scores)
            candidates = _select_pseudo_labels(
                materialize(
                    scored.join(valid_labels, "doc_id", "anti"), f"{folder}/{round_idx}"
                ),
                min_confidence,
            )
            for previous_batch in previous_batches:
                candidates = candidates.join(
                    broadcast(previous_batch), ["key", "teacher"], "anti"
                )
            batch = sample_per_class(candidates, "lesson", max_pseudo_labels_per_class)
            batch = materialize(batch, f"{folder}/chosen-{round_idx}")
            previous_batches.append(batch)
            examples = inputs.join(
                broadcast(batch), document_key() == col("key")
            ).dropDuplicates(["key", "lesson"])
            new_examples = collect_features(
                examples.withColumn("weight", lit(PSEUDO_LABEL_WEIGHT)), "teacher"
            )
            for view in VIEWS:
                from_other = new_examples.filter(
                    pc.not_equal(new_examples["teacher"], view)
                ).drop_columns("teacher")
                pseudo_labels[view] = pa.concat_tables(
                    [pseudo_labels[view], from_other], promote_options="default"
                )
            model = _fit_quality_model(train, pseudo_labels, holdout, catalogue)
    return model


def _select_pseudo_labels(scored: DataFrame, min_confidence: float) -> DataFrame:
    """Return ``key, teacher, label, lesson`` for each confident prediction.

    ``teacher`` is the view that made the prediction, and ``lesson`` is the ``teacher:label`` stratification key.
    """
    view_scores = create_map(
        *(item for view in VIEWS for item in (lit(view), col(f"found.{view}_score")))
    )
    preds = scored.select("key", explode(view_scores).alias("teacher", "score"))
    preds = preds.filter(greatest("score", 1 - col("score")) >= min_confidence)
    label = col("score") > 0.5
    return preds.select(
        "key",
        "teacher",
        label.alias("label"),
        concat_ws(":", "teacher", label).alias("lesson"),
    )


def _fit_quality_model(
    train: pa.Table,
    pseudo_labels: dict[str, pa.Table],
    holdout: pa.Table,
    catalogue: Sequence[str],
) -> QualityModel:
    def fit(features: tuple[SparseRows, np.ndarray], examples: pa.Table) -> LinearModel:
        return fit_logistic(
            *features, examples["label"].to_numpy(), examples["weight"].to_numpy()
        )

    views = []
    for name in VIEWS:
        examples = pa.concat_tables(
            [train, pseudo_labels[name]], promote_options="default"
        )
        classifier = fit(_get_view_features(examples, name), examples)
        calibration = fit(
            (
                empty_sparse_rows(len(holdout)),
                classifier.margins(*_get_view_features(holdout, name))[:, None],
            ),
            holdout,
        )
        views.append(ViewModel(name, classifier, calibration, len(pseudo_labels[name])))
    log_odds = np.column_stack([view.log_odds(holdout) for view in views])
    return QualityModel(
        tuple(views),
        fit((empty_sparse_rows(len(holdout)), log_odds), holdout),
        tuple(catalogue),
    )


def _get_view_features(features: pa.Table, view: str) -> tuple[SparseRows, np.ndarray]:
    sparse, dense = features[view].combine_chunks().flatten()
    return SparseRows.from_arrow(sparse), dense.flatten().to_numpy().reshape(
        len(features), DENSE_FEATURE_COUNTS[view]
    )


def _catalogue_features(documents: DataFrame, catalogue: Sequence[str]) -> Column:
    """Return one hashed feature per catalogue column. Numeric values are binned on a log2 scale."""

    def hash_feature(name: str) -> Column:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        value = floor(log2(F.abs(name) + 1)) if is_numeric else col(name)
        return pmod(xxhash64(lit(name), value), lit(2**FEATURE_BITS))

    return array(*map(hash_feature, catalogue)).cast("array<int>")


def _extract_features(texts: pa.Array, facts: pa.Array) -> pa.StructArray:
    """Build the features of both views from the texts and their hashed catalogue features (``facts``)."""
    n_rows = len(texts)
    layout = _layout_features(texts)
    # Also one-hot encode each layout feature in bins of width 0.5, since both extremes can indicate poor quality.
    bins = np.floor(2 * layout).astype(np.int32) + 256 * np.arange(
        1, layout.shape[1] + 1, dtype=np.int32
    )
    columns = np.hstack([facts.flatten().to_numpy().reshape(n_rows, -1), bins])
    one_hot = SparseRows(
        np.full(n_rows, columns.shape[1]),
        columns.ravel(),
        np.ones(columns.size, np.float32),
    )

    def pack_view(sparse: SparseRows, dense: np.ndarray) -> pa.StructArray:
        return to_struct(
            sparse=sparse.to_arrow(),
            dense=to_lists(dense.ravel(), np.full(n_rows, dense.shape[1])),
        )

    content = pack_view(
        bag_of_tokens(texts, WORD_AND_PUNCT_BYTE_CLASSES), np.zeros((n_rows, 0))
    )
    return to_struct(content=content, metadata=pack_view(one_hot.normalised(), layout))


def _layout_features(texts: pa.Array) -> np.ndarray:
    """Return log-scaled features per text: size in kB, then compressed size and character class counts in percent."""
    data, offsets = utf8_bytes(texts)
    classes = data.translate(BYTE_TO_CLASS)
    codec = pa.Codec("snappy")
    counts = [
        [codec.compress(data[start:end]).size]
        + [
            classes.count(class_id, start, end)
            for class_id in range(len(CHARACTER_CLASSES))
        ]
        for start, end in pairwise(offsets.tolist())
    ]
    sizes = np.diff(offsets)[:, None] + 1
    return np.log(np.hstack([sizes / 1000, 0.25 + 100 * np.array(counts) / sizes]))

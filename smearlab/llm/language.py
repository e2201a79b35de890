"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector of its hashed letter n-grams. Spherical k-means fits several centroids
per language, so that different registers and spellings are not averaged together. The centroid with the highest cosine
similarity determines the language. Texts that score far below the training texts are rejected as out of distribution.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, nullif, xxhash64

from smearlab.llm.frames import sample_per_class
from smearlab.llm.linear import SPARSE_ROW_TYPE, SparseRows
from smearlab.llm.tokens import slice_bounds, make_text_udf, to_struct

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
NGRAM_HASH_BITS = 16
KMEANS_ITERATIONS = 10
# Texts with few n-grams cannot score highly, so scores are compared within bands of similar n-gram count.
SIZE_BANDS = 2 * NGRAM_HASH_BITS + 1
PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, rejected: boolean, size_band: bigint>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``centroids`` has one row per n-gram and one column per entry of ``languages``. ``floors`` holds the cosine
    rejection threshold for each size band.
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: np.ndarray

    def verdict(self, text: Column) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` (cosine, 0-1), ``rejected`` and ``size_band``.

        Null texts, texts without letters, and all texts if the model has no languages, are rejected as ``und`` with
        score 0. Any other text gets its nearest language, even if rejected. Ties are broken alphabetically.
        """
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())

        def predict(texts: pa.Array) -> pa.Array:
            vectors = _apply_idf(count_ngrams(texts), self.idf)
            cosines = np.column_stack(
                [_cosine_similarities(vectors, self.centroids), np.zeros(len(texts))]
            )
            nearest = np.where(
                vectors.sizes > 0, cosines.argmax(axis=1), len(self.languages)
            )
            score = cosines.max(axis=1).clip(0, 1).round(6)
            band = (2 * np.log2(np.maximum(vectors.sizes, 1))).astype(np.int64)
            rejected = score <= self.floors[band]
            return to_struct(
                lang_pred=labels.take(nearest),
                score=score,
                rejected=rejected,
                size_band=band,
            )

        return make_text_udf(predict, PREDICTION_TYPE)(text)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score, rejected`` for every row. Predictions depend only on the text."""
        predictions = documents.select(
            "doc_id", self.verdict(col("text")).alias("verdict")
        )
        return predictions.select(
            "doc_id", "verdict.lang_pred", "verdict.score", "verdict.rejected"
        )

    def drop_rejected(self, documents: DataFrame) -> DataFrame:
        """Keep the rows that are in one of the model's languages, preserving all columns. Requires no shuffle."""
        return documents.filter(~self.verdict(col("text"))["rejected"])


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 1_000,
    min_relative_cosine: float = 0.5,
) -> LanguageModel:
    """Fit a model on rows of ``text, lang``. Rows with a null in either column, and all other columns, are ignored.

    Each language's centroids are fitted in a single task, on at most ``max_examples_per_language`` distinct texts.
    Document frequencies and rejection thresholds are computed from all rows. A text is rejected if its cosine
    similarity is at most ``min_relative_cosine`` times the mean score of the training texts in its size band.
    """
    examples = labelled.select("text", col("lang").cast("string")).dropna()
    idf = _inverse_document_frequencies(examples.select("text"))

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors = SparseRows.from_arrow(
            group.sort_by("order")["vector"].combine_chunks()
        )
        centroids = _spherical_kmeans(
            vectors.take(vectors.sizes > 0), centroids_per_language
        )
        return pa.table({"lang": group["lang"][:1], "centroids": [centroids.tobytes()]})

    tfidf_udf = make_text_udf(
        lambda texts: _apply_idf(count_ngrams(texts), idf).to_arrow(), SPARSE_ROW_TYPE
    )
    sample = sample_per_class(examples, "lang", max_examples_per_language)
    vectors = sample.select(
        "lang", xxhash64("text").alias("order"), tfidf_udf("text").alias("vector")
    )
    fitted = sorted(
        vectors.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    centroids_by_lang = {
        lang: np.frombuffer(centroids, np.float32).reshape(len(idf), -1)
        for lang, centroids in fitted
    }
    languages = tuple(
        lang
        for lang, matrix in centroids_by_lang.items()
        for _ in range(matrix.shape[1])
    )
    centroids = np.hstack(
        [np.zeros((len(idf), 0), np.float32), *centroids_by_lang.values()]
    )
    model = LanguageModel(idf, languages, centroids, np.zeros(SIZE_BANDS))
    if not languages:
        return model

    predictions = examples.select(model.verdict(col("text")).alias("verdict")).select(
        "verdict.*"
    )
    band_means = (
        predictions.groupBy("size_band")
        .agg(avg(nullif(col("score"), lit(0.0))))
        .collect()
    )
    bands, mean_scores = zip(*sorted(row for row in band_means if row[1] is not None))
    return replace(
        model,
        floors=min_relative_cosine
        * np.interp(np.arange(SIZE_BANDS), (-1, *bands), (0, *mean_scores)),
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Return sublinear counts of hashed, lower-cased letter n-grams, treating non-letters as word boundaries."""
    strings = texts.to_pylist()
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    code_points = np.frombuffer(
        f" {f'{padding} '.join(strings)}{padding}".encode("utf-32-le"), np.uint32
    )
    lowercase_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lowercase_map):
        lowercase_map[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LM"
            else 0
        )
    letters = lowercase_map.take(code_points)
    padded_lengths = [len(string) + MAX_NGRAM_LENGTH for string in strings]
    row_keys = np.repeat(
        np.arange(len(strings), dtype=np.uint32) << NGRAM_HASH_BITS, padded_lengths
    )

    # A valid n-gram starts at a letter or just before one. All others map to column 0, which is dropped.
    keys = []
    hashes = np.ones(len(row_keys), np.uint32)
    is_letter = letters != 0
    near_letter = is_letter | np.roll(is_letter, -1)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        count = max(len(row_keys) - length + 1, 0)
        hashes = (hashes[:count] + letters[length - 1 :][:count]) * np.uint32(
            0x9E3779B1
        )
        is_valid_start = is_letter if length == 1 else near_letter
        keys.append(
            row_keys[:count]
            | np.maximum(hashes >> (32 - NGRAM_HASH_BITS), 1) * is_valid_start[:count]
        )
    ngrams = SparseRows.from_keys(np.concatenate(keys), NGRAM_HASH_BITS, len(strings))
    has_letter = np.array([any(map(str.isalpha, string)) for string in strings], bool)
    is_valid = (ngrams.columns != 0) & np.repeat(has_letter, ngrams.sizes)
    return SparseRows(
        ngrams.row_sums(is_valid).astype(np.int64),
        ngrams.columns[is_valid],
        ngrams.values[is_valid],
    )


def _apply_idf(ngrams: SparseRows, idf: np.ndarray) -> SparseRows:
    return ngrams.normalised(idf[ngrams.columns])


def _cosine_similarities(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    cosines = np.zeros((len(vectors.sizes), centroids.shape[1]))
    for row, (start, end) in enumerate(
        pairwise([0, *np.cumsum(vectors.sizes).tolist()])
    ):
        cosines[row] = vectors.values[start:end] @ centroids.take(
            vectors.columns[start:end], axis=0
        )
    return cosines


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF. Each task emits one batch of counts whose last entry is its text count."""
    num_features = 2**NGRAM_HASH_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            counts[num_features] += batch.num_rows
            for start, end in slice_bounds(batch["text"]):
                np.add.at(counts, count_ngrams(batch["text"][start:end]).columns, 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_partition, "gram bigint, texts bigint")
        .groupBy("gram")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.zeros(num_features + 1)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return (
        1 + np.log((1 + frequencies[num_features]) / (1 + frequencies[:num_features]))
    ).astype(np.float32)


def _spherical_kmeans(vectors: SparseRows, num_clusters: int) -> np.ndarray:
    """Return unit centroids as columns. Clusters are initialised from row size quantiles; empty ones are dropped."""
    num_features = 2**NGRAM_HASH_BITS
    if not len(vectors.sizes):
        return np.zeros((num_features, 0), np.float32)
    assignments = (
        np.argsort(np.argsort(vectors.sizes, kind="stable"))
        * num_clusters
        // len(vectors.sizes)
    )
    for _ in range(KMEANS_ITERATIONS):
        flat_indices = vectors.columns.astype(np.int64) * num_clusters + np.repeat(
            assignments, vectors.sizes
        )
        sums = np.bincount(
            flat_indices, vectors.values, num_features * num_clusters
        ).reshape(num_features, num_clusters)
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(
            sums[:, norms > 0] / norms[norms > 0], np.float32
        )
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids

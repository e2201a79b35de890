"""Sparse feature matrices and logistic regression trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smearlab.llm.tokens import hash_tokens, run_starts, to_lists, to_struct

FEATURE_BITS = 30
# Select a feature if a G-test against the label gives p < 0.001 and it is at least twice as frequent in one class.
MIN_CHI_SQUARED = 10.83
MIN_RATIO = 2
# Latin-1, general and CJK punctuation, which the byte-level tokeniser would otherwise treat as letters.
UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix: entry counts per row, plus column indices and values in row-major order."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> SparseRows:
        columns, values = rows.flatten()
        return cls(
            columns.value_lengths().to_numpy(),
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    @classmethod
    def from_keys(cls, keys: np.ndarray, column_bits: int, n_rows: int) -> SparseRows:
        """Build a matrix of sublinear counts, 1 + ln(n), from keys packed as ``row << column_bits | column``."""
        keys = np.sort(keys)
        run_offsets = np.flatnonzero(run_starts(keys))
        distinct = keys[run_offsets]
        starts = np.searchsorted(
            distinct, np.arange(n_rows, dtype=keys.dtype) << column_bits
        )
        values = 1 + np.log(np.diff(run_offsets, append=len(keys)).astype(np.float32))
        return cls(
            np.diff(starts, append=len(distinct)),
            (distinct & (2**column_bits - 1)).astype(np.int32),
            values,
        )

    def to_arrow(self) -> pa.StructArray:
        return to_struct(
            columns=to_lists(self.columns, self.sizes),
            values=to_lists(self.values, self.sizes),
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which holds one value per stored entry, by row."""
        sums = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            entry_values, (np.cumsum(self.sizes) - self.sizes)[non_empty]
        )
        return sums

    def normalised(self, factors: np.ndarray | float = 1.0) -> SparseRows:
        """Multiply the entries by ``factors`` and L2-normalise each row."""
        values = self.values * factors
        norms = np.sqrt(self.row_sums(values * values)).astype(np.float32)
        return SparseRows(
            self.sizes, self.columns, values / np.repeat(norms, self.sizes)
        )

    def take(self, row_mask: np.ndarray) -> SparseRows:
        """Return the rows selected by a boolean mask."""
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.sizes[row_mask], self.columns[entry_mask], self.values[entry_mask]
        )

    def restricted(self, vocabulary: np.ndarray) -> SparseRows:
        """Keep only the columns in a sorted vocabulary, reindexed by their position in it."""
        # A lookup table on the low 16 bits filters out most entries before the binary search.
        prefilter = np.zeros(2**16, bool)
        prefilter[vocabulary.astype(np.uint16)] = True
        entry_indices = np.flatnonzero(prefilter[self.columns.astype(np.uint16)])
        vocab_indices = np.searchsorted(vocabulary, self.columns[entry_indices]).astype(
            np.int32
        )
        in_vocab = (
            vocabulary.take(vocab_indices, mode="clip") == self.columns[entry_indices]
        )
        entry_indices = entry_indices[in_vocab]
        sizes = np.diff(
            np.searchsorted(entry_indices, np.cumsum(self.sizes)), prepend=0
        )
        return SparseRows(
            sizes, vocab_indices[in_vocab].astype(np.intp), self.values[entry_indices]
        )

    def only(self, vocabulary: np.ndarray) -> SparseRows:
        """Keep only the columns in a sorted vocabulary, preserving their original indices."""
        filtered = self.restricted(vocabulary)
        return SparseRows(filtered.sizes, vocabulary[filtered.columns], filtered.values)


SPARSE_ROW_TYPE = "struct<columns: array<int>, values: array<float>>"


def bag_of_tokens(
    texts: pa.Array, byte_classes: bytes, stem_bytes: Sequence[int] = ()
) -> SparseRows:
    """Vectorise each full text as L2-normalised sublinear counts of its hashed, lower-cased tokens.

    A token also contributes a stem for each length in ``stem_bytes`` that it exceeds.
    """
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
    )
    hashes, sizes = hash_tokens(cleaned, byte_classes)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << FEATURE_BITS, sizes
    )
    keys = [row_prefixes | hashes >> (64 - FEATURE_BITS)]
    for length in stem_bytes:
        stem_hashes, _ = hash_tokens(cleaned, byte_classes, length)
        keys.append(
            (row_prefixes | stem_hashes >> (64 - FEATURE_BITS))[stem_hashes != hashes]
        )
    return SparseRows.from_keys(
        np.concatenate(keys), FEATURE_BITS, len(texts)
    ).normalised()


def empty_sparse_rows(n_rows: int) -> SparseRows:
    """Return ``n_rows`` empty rows, for models that use only dense features."""
    return SparseRows(
        np.zeros(n_rows, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts log-odds from sparse features and a few dense features."""

    vocabulary: np.ndarray
    sparse_weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def margins(self, sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
        selected = sparse.restricted(self.vocabulary)
        sparse_margins = selected.row_sums(
            selected.values * self.sparse_weights[selected.columns]
        )
        return sparse_margins + (dense * self.dense_weights).sum(axis=1) + self.bias


def fit_logistic(
    sparse: SparseRows,
    dense: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    sparse_scale: float = 1.0,
) -> LinearModel:
    """Fit a weighted logistic regression to boolean labels, with a standard normal prior on every coefficient.

    Only statistically significant sparse features are used. Each is scaled by its naive Bayes log-ratio (Wang and
    Manning, 2012) times ``sparse_scale``, so that a discriminative word can be learned from few examples. With no
    training rows, every margin is 0.
    """
    vocabulary, log_ratios = select_significant_features(sparse, labels)
    scales = sparse_scale * np.abs(log_ratios)
    selected = sparse.restricted(vocabulary)
    values = selected.values * scales[selected.columns]
    # Use a large constant for the intercept column so that the bias is barely regularised.
    dense_inputs = np.column_stack([dense, np.full(len(labels), 10.0)])
    n_sparse = len(vocabulary)

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            selected.row_sums(values * coefs[selected.columns])
            + dense_inputs @ coefs[n_sparse:]
        )
        errors = sample_weights * (sigmoid(margins) - labels)
        sparse_grad = np.bincount(
            selected.columns, values * np.repeat(errors, selected.sizes), n_sparse
        )
        loss = sample_weights @ (np.logaddexp(0, margins) - labels * margins)
        return (
            loss + coefs @ coefs / 2,
            np.concatenate([sparse_grad, errors @ dense_inputs]) + coefs,
        )

    solution = _minimise_lbfgs(objective, np.zeros(n_sparse + dense_inputs.shape[1]))
    return LinearModel(
        vocabulary,
        solution[:n_sparse] * scales,
        solution[n_sparse:-1],
        10.0 * solution[-1],
    )


def compute_feature_significance(
    counts: np.ndarray, pos_counts: np.ndarray, n_total: int, n_pos: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features associated with the label, and the log-ratio of each one's class frequencies.

    A feature occurs in ``counts`` of the ``n_total`` examples, and in ``pos_counts`` of the ``n_pos`` positive ones.
    """

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(trials, 1))
            for n in (successes, trials - successes)
        )

    alt_log_likelihood = log_likelihood(pos_counts, counts) + log_likelihood(
        n_pos - pos_counts, n_total - counts
    )
    significant = (
        2 * (alt_log_likelihood - log_likelihood(n_pos, n_total)) >= MIN_CHI_SQUARED
    )
    prior = (n_pos + 1) / (n_total + 2)
    log_ratios = np.log((pos_counts + prior) / prior) - np.log(
        (counts - pos_counts + 1 - prior) / (1 - prior)
    )
    return significant & (np.abs(log_ratios) >= np.log(MIN_RATIO)), log_ratios


def select_significant_features(
    sparse: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted column indices of the features associated with the label, and their log-ratios."""
    columns, counts = np.unique(sparse.columns, return_counts=True)
    pos_columns, pos_column_counts = np.unique(
        sparse.columns[np.repeat(labels, sparse.sizes)], return_counts=True
    )
    pos_counts = np.zeros(len(columns))
    pos_counts[np.searchsorted(columns, pos_columns)] = pos_column_counts
    significant, log_ratios = compute_feature_significance(
        counts, pos_counts, len(labels), labels.sum()
    )
    return columns[significant], log_ratios[significant]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    value, grad = objective(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(200):
        direction = -grad if history else -grad / max(np.linalg.norm(grad), 1.0)
        alphas = []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        for step, grad_diff in history[-1:]:
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (expected_decrease := -grad @ direction) > 1e-7 * (1 + value):
            new_value, new_grad = objective(x + direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction = direction / 2
        else:
            return x
        history = [*history[-9:], (direction, new_grad - grad)]
        x = x + direction
        value = new_value
        grad = new_grad
    return x

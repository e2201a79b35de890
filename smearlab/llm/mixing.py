"""Resample a corpus to target domain weights using soft domain assignments, without running Python on the executors.

A naive Bayes classifier, trained on a labelled table, gives every document a posterior over the domains. A document
sampled at rate r then adds r x tokens x posterior to each domain's expected total. Projected gradient descent finds
non-negative rates that minimise the squared error between these totals and their targets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from smearlab.llm.frames import (
    bind,
    document_key,
    sample_per_class,
    uniform_draw,
    unique_column_name,
)
from smearlab.operators.joins import broadcast_if_small
from smearlab.sources.workspace import materialize

# The classifier is broadcast, so the number of word hash buckets is chosen to cap it at this many weights.
MAX_WEIGHTS = 2**20
SMOOTHING = 0.1
UNKNOWN_DOMAIN = "unknown"


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model. ``evidence`` holds per-domain log-likelihoods for each word ``bucket`` seen in training."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    evidence: DataFrame

    def posteriors(self, documents: DataFrame) -> DataFrame:
        """Return ``key, rows, n_tokens, posteriors`` per distinct document, shuffling only one row for each."""
        words = documents.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            _tokenize("text").alias("words"),
        )
        words = words.select(
            "doc_id", "text_hash", posexplode_outer("words").alias("position", "word")
        )
        words = words.withColumn("bucket", _word_bucket(len(self.domains)))
        scored_words = words.join(broadcast(self.evidence), "bucket", "left")
        row_count = count_if(col("position") == 0)
        logits = (
            log_prior + coalesce(F.sum(col("log_likelihoods")[i]), lit(0.0)) / row_count
            for i, log_prior in enumerate(self.log_priors)
        )
        doc_logits = scored_words.groupBy("doc_id", "text_hash").agg(
            row_count.alias("rows"),
            (F.count("bucket") / row_count).cast("long").alias("n_tokens"),
            array(*logits).alias("logits"),
        )
        odds = bind(
            array_max("logits"),
            lambda max_logit: transform("logits", lambda x: exp(x - max_logit)),
        )
        posteriors = bind(
            odds,
            lambda xs: bind(
                _array_sum(xs), lambda total: transform(xs, lambda x: x / total)
            ),
        )
        key = struct("doc_id", "text_hash").alias("key")
        return doc_logits.select(
            key, "rows", "n_tokens", posteriors.alias("posteriors")
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, and the natural, target and expected token counts per domain.

    ``rates`` has the columns ``key, rows, n_tokens, posteriors, rate``.
    """

    domains: tuple[str, ...]
    rates: DataFrame
    natural_tokens: tuple[float, ...]
    target_tokens: tuple[float, ...]
    expected_tokens: tuple[float, ...]

    def plan(self, seed: int = 0) -> DataFrame:
        """Return ``doc_id, n_tokens, domain`` (the most likely one), ``posteriors, rate, copies`` per input row."""
        names = lit(list(self.domains))
        top_domain = element_at(
            names, array_position("posteriors", array_max("posteriors")).cast("int")
        )
        posterior_cols = (
            col("posteriors")[i].alias(name) for i, name in enumerate(self.domains)
        )
        return self.rates.withColumn("row", explode(sequence(lit(1), "rows"))).select(
            "key.doc_id",
            "n_tokens",
            top_domain.alias("domain"),
            struct(*posterior_cols).alias("posteriors"),
            "rate",
            _num_copies(seed).alias("copies"),
        )

    def sample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Emit the planned number of copies of each row of the fitted documents, with a 1-based ``copy`` index.

        If ``documents`` already has a ``copy`` column, the new column is prefixed with underscores.
        """
        temp_col = unique_column_name(documents, "drawn")
        copy_counts = self.rates.select(
            "key", _num_copies(seed).alias("copies")
        ).filter("copies > 0")
        copy_counts = broadcast_if_small(
            materialize(copy_counts.select(struct("key", "copies").alias(temp_col)))
        )
        copy_index = explode(sequence(lit(1), col(temp_col)["copies"]))
        sampled = documents.join(copy_counts, document_key() == col(temp_col)["key"])
        return sampled.withColumn(
            unique_column_name(documents, "copy"), copy_index
        ).drop(temp_col)


def fit_domain_classifier(
    labelled: DataFrame, label_col: str, max_examples_per_domain: int = 2_000
) -> DomainClassifier:
    """Fit a naive Bayes classifier on at most ``max_examples_per_domain`` distinct texts per value of ``label_col``.

    Priors are estimated from all rows. Rows with a null text or label are ignored; if none remain, the only domain is
    ``unknown``.
    """
    examples = labelled.select(
        "text", col(label_col).cast("string").alias("domain")
    ).dropna()
    sample = sample_per_class(examples, "domain", max_examples_per_domain)
    sizes = dict(sorted(examples.groupBy("domain").count().collect())) or {
        UNKNOWN_DOMAIN: 1
    }
    words = sample.select("domain", explode_outer(_tokenize("text")).alias("word"))
    domain_counts = array(
        *(count_if(col("domain") == domain) for domain in sizes)
    ).alias("counts")
    counts = materialize(
        words.groupBy(_word_bucket(len(sizes)).alias("bucket"))
        .agg(domain_counts)
        .dropna()
    )
    sum_exprs = (F.sum(col("counts")[i]) for i in range(len(sizes)))
    totals = [total or 0 for total in counts.agg(*sum_exprs).first()]

    # Smooth word frequencies towards the mean across domains, so that a domain with few words is not favoured.
    freqs = zip_with(
        "counts",
        lit([float(max(total, 1)) for total in totals]),
        lambda count, total: count / total,
    )
    smoothed = bind(
        _array_sum(freqs) / len(sizes),
        lambda mean: transform(
            freqs, lambda freq: log((1 - SMOOTHING) * freq + SMOOTHING * mean)
        ),
    )
    log_priors = tuple(math.log(size / sum(sizes.values())) for size in sizes.values())
    return DomainClassifier(
        tuple(sizes),
        log_priors,
        counts.select("bucket", smoothed.alias("log_likelihoods")),
    )


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-5,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates for ``documents`` (``doc_id, text``) that split ``total_tokens`` across domains by weight.

    Tokens are whitespace-delimited. The total defaults to the corpus token count, and the weights to the square roots
    of the natural shares, which upsamples small domains. A domain without a weight gets 0; a weight for a domain
    unknown to the classifier is an error. Rates are unbounded unless ``max_rate`` is set; if that makes the targets
    infeasible, the totals get as close as possible. Gradient descent stops when no domain's total changes by more than
    ``tolerance`` times the overall total.

    A null or empty text has the prior as its posterior and a rate of 0. Duplicate rows are all counted and share one
    rate. Null ids are treated like any other id, other columns are ignored, and an empty table gives an empty mixture.
    """
    domains = classifier.domains
    requested = dict.fromkeys(domains, 1.0) if weights is None else weights
    if (
        requested.keys() - set(domains)
        or sum(requested.values()) <= 0
        or min(requested.values()) < 0
    ):
        raise ValueError(
            f"weights must be non-negative, not all 0, and for domains among {domains}"
        )
    posteriors = materialize(classifier.posteriors(documents))
    steps: list[list[float]] = []
    natural = expected = _expected_tokens(
        posteriors, _sampling_rate(steps, max_rate), len(domains)
    )
    shares = (
        list(map(math.sqrt, natural))
        if weights is None
        else [weights.get(name, 0) for name in domains]
    )
    total = sum(natural) if total_tokens is None else total_tokens
    targets = tuple(total * share / (sum(shares) or 1) for share in shares)

    # Residuals are scaled by each domain's natural size, and rates by each document's token count. With this scaling
    # the gradient has a Lipschitz constant of 1, so a step size of 1 always reduces the error.
    for _ in range(max_steps):
        steps.append(
            [
                (target - current) / max(size, 1.0)
                for target, current, size in zip(targets, expected, natural)
            ]
        )
        previous, expected = expected, _expected_tokens(
            posteriors, _sampling_rate(steps, max_rate), len(domains)
        )
        if (
            max(abs(new - old) for new, old in zip(expected, previous))
            <= tolerance * total
        ):
            break
    return Mixture(
        domains,
        posteriors.withColumn("rate", _sampling_rate(steps, max_rate)),
        natural,
        targets,
        expected,
    )


def _expected_tokens(
    posteriors: DataFrame, rate: Column, n_domains: int
) -> tuple[float, ...]:
    weighted = posteriors.select(
        "posteriors", (rate * col("rows") * col("n_tokens")).alias("tokens")
    )
    totals = weighted.agg(
        *(F.sum(col("tokens") * col("posteriors")[i]) for i in range(n_domains))
    ).first()
    return tuple(total or 0.0 for total in totals)


def _sampling_rate(steps: Sequence[Sequence[float]], max_rate: float) -> Column:
    """Return a document's sampling rate after the given gradient steps.

    Each step is just one number per domain, so the steps are replayed to avoid rewriting the table.
    """

    def apply_step(rate: Column, step: Column) -> Column:
        updated = rate + _array_sum(
            zip_with(
                "posteriors", step, lambda posterior, residual: posterior * residual
            )
        )
        return least(greatest(updated, lit(0.0)), lit(float(max_rate)))

    history = array(*(lit(list(step)) for step in steps)).cast("array<array<double>>")
    return when(
        col("n_tokens") > 0, aggregate(history, lit(1.0), apply_step)
    ).otherwise(0.0)


def _num_copies(seed: int) -> Column:
    """Stochastically round the rate to an integer, preserving its expected value."""
    return floor(col("rate") + uniform_draw("key", lit(seed))).cast("int")


def _tokenize(text_col: str) -> Column:
    """Split text into lower-cased words. The array is never empty, but may start or end with an empty string."""
    return split(lower(coalesce(text_col, lit(""))), r"\s+")


def _word_bucket(n_domains: int) -> Column:
    return when(
        col("word") != "", pmod(xxhash64("word"), lit(MAX_WEIGHTS // n_domains))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)

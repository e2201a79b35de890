"""Expressions on the ``label`` and ``score`` columns of scored images. A score is the probability of label 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from smearlab.constants import LABELS, POSITIVE, THRESHOLD

PROBABILITY_EPSILON = 1e-7
NUM_GRID_THRESHOLDS = 200

# The conditions as SQL, for use inside larger formulas. NaN lies above every number, so it is not a score.
VALID_LABEL_SQL = f"label IN {LABELS}"
VALID_SCORE_SQL = "score >= 0 AND score <= 1"


def is_labelled() -> Column:
    """Whether the label is one of the two classes."""
    return expr(VALID_LABEL_SQL)


def is_scored() -> Column:
    """Whether the score is a probability."""
    return expr(VALID_SCORE_SQL)


def has_label_and_score() -> Column:
    """Whether the row can be graded."""
    return expr(f"{VALID_LABEL_SQL} AND {VALID_SCORE_SQL}")


def prediction(threshold: float = THRESHOLD) -> Column:
    """1 for a score strictly above the threshold, 0 for any other probability, and null without one."""
    return expr(f"IF({VALID_SCORE_SQL}, int(score > {float(threshold)}D), NULL)")


def cross_entropy() -> Column:
    """The row's loss, with the score clipped away from 0 and 1."""
    clipped = (
        f"least(greatest(score, {PROBABILITY_EPSILON}D), 1 - {PROBABILITY_EPSILON}D)"
    )
    return expr(f"-ln(IF(label = {POSITIVE}, {clipped}, 1 - {clipped}))")


def grid_bucket(thresholds: int = NUM_GRID_THRESHOLDS) -> Column:
    """How many inner thresholds of an even grid on [0, 1] the score strictly exceeds.

    Comparing with the nearest threshold itself is exact for scores that lie on the grid, where a product is not.
    """
    nearest = f"rint(score * {thresholds - 1})"
    return expr(
        f"greatest(int({nearest}) - int(score <= {nearest} / {thresholds - 1}), 0)"
    )

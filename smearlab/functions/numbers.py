"""Expressions for handling null and non-finite values and generating deterministic random numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, to_column(value))


def random_key(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Hash the arguments to a pseudo-random long that is stable across partitioning and task retries."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a deterministic uniform sample from [-1, 1]."""
    return random_key(seed, salt, *keys) / 2.0**63

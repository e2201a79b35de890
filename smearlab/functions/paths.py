"""Expressions on '/'-separated paths relative to the root of an image dataset."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

# File extensions accepted by the strict manifest, and those accepted case-insensitively by lenient folder loaders.
MANIFEST_SUFFIXES = (".png", ".jpg", ".jpeg")
LOADER_SUFFIXES = (*MANIFEST_SUFFIXES, ".bmp", ".ppm", ".tif", ".tiff")


def top_level_folder(path: Column) -> Column:
    """Return the path segment before the first '/', or null for a file in the root."""
    return when(path.contains("/"), substring_index(path, "/", 1))


def file_name(path: Column) -> Column:
    """Return the path segment after the last '/'."""
    return substring_index(path, "/", -1)


def is_nested(path: Column) -> Column:
    """Check whether the file is in a subfolder of a top-level folder."""
    return substring_index(path, "/", 2) != path


def is_in_folders(path: Column, folders: Sequence[str]) -> Column:
    """Check whether the file is under one of the given top-level folders. Supports Parquet predicate pushdown."""
    return reduce(operator.or_, (path.startswith(f"{folder}/") for folder in folders))


def has_suffix(
    path: Column, suffixes: Sequence[str], case_sensitive: bool = True
) -> Column:
    """Check whether the path ends in one of the suffixes, optionally ignoring ASCII case."""
    if case_sensitive:
        return reduce(operator.or_, (path.endswith(suffix) for suffix in suffixes))
    return path.rlike(rf"(?i)(?:{'|'.join(map(re.escape, suffixes))})\z")

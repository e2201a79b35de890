"""Test helpers for reading tables without Spark and comparing results."""

from datetime import UTC, datetime

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from smearlab.sources.tables import SCHEMAS
from tests.pictures import to_image_array


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key):
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_valid_images(data_dir):
    """Return the label and pixel array of each valid image, keyed by image ID."""
    return {
        row["image_id"]: (row["label"], to_image_array(image))
        for row in read_table_rows(data_dir, "image_pixels")
        if (image := row["image"])
        and None not in image.values()
        and min(image["height"], image["width"]) > 0
        and image["channels"] == 3
        and len(image["data"]) == image["height"] * image["width"] * 3
    }


def load_model_weights(data_dir):
    return {
        row["tensor"]: np.reshape(row["weights"], row["shape"])
        for row in read_table_rows(data_dir, "model_weights")
    }


def expected_validation_keys(labels):
    """Return the keys in the validation split, given a mapping from key to label."""
    keys_by_class = [
        sorted(key for key, key_label in labels.items() if key_label == label)
        for label in (0, 1)
    ]
    return {key for keys in keys_by_class for key in keys[: len(keys) // 5]}


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.array(labels)
    scores = np.array(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((np.sign(differences) + 1) / 2)) if differences.size else None


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, allowing for floating-point error from summation order."""

    def with_utc_timestamps(row):
        return {
            name: value.replace(tzinfo=UTC) if type(value) is datetime else value
            for name, value in row.items()
        }

    def sort_key(row):
        return [
            f"{value + 0:.6g}" if isinstance(value, float) else repr(value)
            for value in row.values()
        ]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-14, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(map(with_utc_timestamps, actual), key=sort_key),
        sorted(map(with_utc_timestamps, expected), key=sort_key),
    ):
        assert actual_row == {
            name: approx_if_float(value) for name, value in expected_row.items()
        }


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())

"""Tests for dataset splits, class weights, epoch batch assignment and random augmentation parameters."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from smearlab.operators import classes, pixels, splits
from smearlab.plans import archive
from smearlab.sources.outputs import OutputTable
from smearlab.sources.tables import read_table
from tests.support import collect_by_key, expected_validation_keys, read_table_rows


@pytest.fixture(scope="module")
def full_corpus(spark):
    return spark.range(9_588 + 13_779).selectExpr(
        "id", "int(id < 9588) AS label", "md5(string(id)) AS path"
    )


def sizes(split_df):
    return {
        (row.subset, row.label): row["count"]
        for row in split_df.groupBy("subset", "label").count().collect()
    }


def test_split_sizes_steps_and_class_weights_for_full_corpus(full_corpus):
    expected = {
        ("validation", 1): 1_917,
        ("validation", 0): 2_755,
        ("training", 1): 7_671,
        ("training", 0): 11_024,
    }
    assert sizes(splits.stratified_split(full_corpus, ["path"])) == expected
    for batch_size, steps in ((32, 585), (128, 147)):
        summary = collect_by_key(
            splits.split_summary(full_corpus, batch_size=batch_size), "subset"
        )
        assert (summary["training"]["images"], summary["validation"]["images"]) == (
            18_695,
            4_672,
        )
        assert summary["training"]["steps"] == steps
    weights = {
        row.label: row.weight for row in classes.class_weights(full_corpus).collect()
    }
    assert weights == pytest.approx({1: 1.218554, 0: 0.847921}, abs=1e-6)


def test_subset_sizes_are_floored_independently_without_float_error(spark):
    df = spark.range(184).selectExpr("id", "int(id < 180) AS label")
    expected = {
        ("validation", 1): 36,
        ("test", 1): 27,
        ("training", 1): 117,
        ("training", 0): 4,
    }
    assert sizes(splits.stratified_split(df, ["id"], test=0.15)) == expected
    assert (
        sizes(splits.stratified_split(df.where("id < 100"), ["id"], validation=0.29))[
            "validation", 1
        ]
        == 29
    )


def test_rejects_invalid_arguments(full_corpus):
    with pytest.raises(ValueError, match="shares"):
        splits.stratified_split(full_corpus, ["id"], validation=0.7, test=0.4)
    with pytest.raises(ValueError, match="unknown subset"):
        splits.select_subset(full_corpus, "Validation")
    with pytest.raises(ValueError, match="batch_size"):
        splits.assign_batches(full_corpus, ["id"], batch_size=0)


def test_class_weights_assume_two_classes_for_single_class_input(full_corpus):
    assert [
        tuple(row)
        for row in classes.class_weights(full_corpus.where("label = 1")).collect()
    ] == [(1, 9_588, 0.5)]


def test_shuffled_split_has_exact_sizes(spark, any_dir, small_ranges):
    labels = {
        row["image_id"]: row["label"]
        for row in read_table_rows(any_dir, "image_manifest")
        if row["label"] in (0, 1)
    }
    actual = collect_by_key(archive.shuffled_split(spark, any_dir), "image_id")
    assert {key: row["label"] for key, row in actual.items()} == labels
    validation_counts = Counter(
        row["label"] for row in actual.values() if row["subset"] == "validation"
    )
    assert validation_counts == Counter(
        labels[key] for key in expected_validation_keys(labels)
    )


def test_shuffled_split_depends_only_on_seed(full_corpus):
    def get_validation_ids(df, seed):
        return {
            row.id
            for row in splits.shuffled_split(df, "id", seed=seed)
            .where("subset = 'validation'")
            .collect()
        }

    baseline_ids = get_validation_ids(full_corpus, 42)
    assert get_validation_ids(full_corpus.repartition(3, "path"), 42) == baseline_ids
    assert len(get_validation_ids(full_corpus, 43) & baseline_ids) < 0.3 * len(
        baseline_ids
    )
    assert all(
        140 <= count <= 260
        for bucket, count in Counter(key // 1000 for key in baseline_ids).items()
        if bucket < 23
    )


def test_stored_subsets_partition_the_manifest(spark, data_dir, tmp_path):
    validation_df = archive.select_subset(spark, data_dir, str(tmp_path))
    stored_df = OutputTable(spark, f"{tmp_path}/split").read()
    training_df = splits.select_subset(stored_df, "training")
    labelled_ids = {
        row["image_id"]
        for row in read_table_rows(data_dir, "image_manifest")
        if row["label"] in (0, 1)
    }
    assert sorted(
        [
            *collect_by_key(validation_df, "image_id"),
            *collect_by_key(training_df, "image_id"),
        ]
    ) == sorted(labelled_ids)
    assert {path.name for path in tmp_path.glob("split/subset=*")} == {
        "subset=training",
        "subset=validation",
    }


def test_epoch_order_numbers_every_row_and_keeps_validation_fixed(
    spark, any_dir, small_ranges
):
    labels = {
        (row["image_path"], row["image_id"]): row["label"]
        for row in read_table_rows(any_dir, "image_manifest")
    }
    validation_ids = [
        image_id for _, image_id in sorted(expected_validation_keys(labels))
    ]
    training_ids = {
        image_id for (_, image_id), label in labels.items() if label in (0, 1)
    } - set(validation_ids)
    actual = archive.epoch_order(spark, any_dir).toPandas().sort_values("position")
    assert len(actual) == 3 * (len(training_ids) + len(validation_ids))
    assert (actual.batch_id == actual.position // 32).all()
    for (_, subset), group in actual.groupby(["epoch", "subset"]):
        assert list(group.position) == list(range(len(group)))
        assert (
            list(group.image_id) == validation_ids
            if subset == "validation"
            else set(group.image_id) == training_ids
        )


def test_training_order_is_reshuffled_deterministically_each_epoch(full_corpus):
    def get_positions(df):
        batches_df = splits.assign_epoch_batches(
            splits.stratified_split(df, ["id"]), "id", ["id"], epochs=3
        )
        return (
            batches_df.where("subset = 'training'")
            .toPandas()
            .pivot(index="id", columns="epoch", values="position")
        )

    baseline = get_positions(full_corpus)
    assert baseline.equals(get_positions(full_corpus.repartition(5, "path")))
    assert np.abs(baseline.reset_index().corr().to_numpy() - np.eye(4)).max() < 0.05


def test_augmentation_params_are_uniform_and_independent(spark, data_dir):
    params = archive.augmentation_params(spark, data_dir).toPandas()
    ranges = {
        "rotation": (-20, 20),
        "zoom_rows": (0.85, 1.15),
        "zoom_cols": (0.85, 1.15),
    }
    ranges |= dict.fromkeys(("shift_rows", "shift_cols", "shear"), (-0.2, 0.2))
    assert len(params) == 2 * len(read_table_rows(data_dir, "image_manifest"))
    for name, bounds in ranges.items():
        assert params[name].between(*bounds).all()
        assert np.histogram(params[name], 4, bounds)[0] / len(params) == pytest.approx(
            [0.25] * 4, abs=0.02
        )
    assert params.flip.mean() == pytest.approx(0.5, abs=0.02)
    series = params.pivot(index="image_id", columns="epoch").astype(float).to_numpy().T
    assert max(abs(np.corrcoef(a, b)[0, 1]) for a, b in combinations(series, 2)) < 0.07


def test_augmentation_params_do_not_depend_on_other_rows(spark, data_dir):
    subset_df = (
        read_table(spark, data_dir, "image_manifest")
        .where("label = 1")
        .selectExpr("image_id", "2 AS epoch")
    )
    subset_params_df = pixels.add_augmentation_params(
        subset_df.repartition(3), "image_id", "epoch"
    )
    assert subset_params_df.count() > 0
    assert subset_params_df.exceptAll(
        archive.augmentation_params(spark, data_dir)
    ).isEmpty()

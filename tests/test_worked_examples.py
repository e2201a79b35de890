"""Test queries and monitors against hand-computed results on a small synthetic lab dataset."""

import math
import shutil
from datetime import UTC, date, datetime

import pytest
from smearlab.sources.tables import read_table_stream
from smearlab.streaming import monitors
from tests import odd_tables
from tests.support import assert_same_rows, collect_rows

DAY_1 = datetime(2025, 1, 1, 23, tzinfo=UTC)
DAY_2 = datetime(2025, 1, 2, 1, tzinfo=UTC)
PATHS = (
    "Parasitized/a.png",
    "Parasitized/b.PNG",
    "Parasitized/x/c.png",
    "Uninfected/d.jpg",
    "Uninfected/e.jpeg",
)
EXTRA_PATHS = ("Uninfected/f.bmp", "Other/g.png", "notes/h.txt", "i.png")


def make_history_row(run_id, epoch, val_loss, val_accuracy, elapsed_s, logged_at=DAY_1):
    return (
        run_id,
        epoch,
        0.25,
        0.875,
        0.5,
        0.5,
        0.5,
        val_loss,
        val_accuracy,
        0.125,
        0.375,
        0.5,
        elapsed_s,
        logged_at,
    )


EXAMPLE_TABLES = {
    "image_files": [
        (path, 1, DAY_2 if "e.jpeg" in path else DAY_1, b"")
        for path in PATHS + EXTRA_PATHS
    ],
    "image_manifest": [
        *((image_id, f"p{image_id}", 1, 7) for image_id in range(1, 6)),
        (6, "p6", 0, 8),
        (7, "p7", 0, None),
        (8, "p8", None, 8),
    ],
    "outside_scores": [
        *(
            (1, 0.2, DAY_1),
            (1, 0.9, DAY_2),
            (2, 0.4, DAY_1),
            (2, 0.3, DAY_1),
            (2, 7.0, DAY_2),
        ),
        *((3, 0.8, None), (6, 0.6, DAY_1), (99, 0.1, DAY_1), (None, 0.5, DAY_1)),
    ],
    "run_scores": [
        *((1, 1, 1, 0.9, DAY_1), (1, 2, 1, 0.5, DAY_1), (1, 2, 1, 0.3, DAY_2)),
        *(
            (1, 6, 0, 0.6, DAY_1),
            (1, 7, 0, 0.1, DAY_2),
            (1, 99, 1, 0.2, DAY_2),
            (1, 8, None, 2.0, DAY_1),
        ),
    ],
    "epoch_scores": [
        *(
            (1, 1, "training", 1, 1, 0.75),
            (1, 1, "training", 2, 1, 0.25),
            (1, 1, "training", 6, 0, 0.25),
        ),
        *((1, 1, "validation", 7, 0, 0.5), (1, 1, "Validation", 3, 1, 0.9)),
    ],
    "train_runs": [
        (1, DAY_1, DAY_2, 6, [2], 3, 0.5, 32, 0.01),
        (2, DAY_1, None, 3, [2], None, 0.5, 32, 0.01),
        (3, DAY_1, DAY_2, None, [], None, None, 64, 0.01),
    ],
    "run_history": [
        make_history_row(1, 1, 0.5, 0.75, 10.0),
        make_history_row(1, 2, 0.125, 1.0, 99.0),
        make_history_row(1, 2, 0.75, 0.625, 20.0, DAY_2),
        make_history_row(2, 1, 0.25, 0.5, 60.0),
        make_history_row(2, 4, math.nan, None, None),
        *(make_history_row(3, epoch, 0.375, 0.5, 5.0) for epoch in range(1, 8)),
    ],
}
TRAINING_LOSS = -(2 * math.log(0.75) + math.log(0.25)) / 3
MONITOR_CASES = [
    (
        monitors.watch_class_weights,
        "image_files",
        [(0, 2, DAY_2, 0.75), (1, 1, DAY_1, 1.5)],
    ),
    (
        monitors.watch_daily_metrics,
        "run_scores",
        [
            (1, date(2025, 1, 1), 0, 1, 1, 1, 1 / 3, 0.5, 0.0),
            (1, date(2025, 1, 2), 1, 0, 2, 0, 1 / 3, 0.0, 1.0),
        ],
    ),
    (
        monitors.watch_epoch_metrics,
        "epoch_scores",
        [
            (1, 1, "training", 3, TRAINING_LOSS, 2 / 3, 0.75),
            (1, 1, "validation", 1, math.log(2), 1.0, None),
        ],
    ),
    (
        monitors.watch_best_checkpoint,
        "run_history",
        [(1, 2, 1.0, DAY_1), (2, 1, 0.5, DAY_1), (3, 1, 0.5, DAY_1)],
    ),
    (
        monitors.watch_early_stopping,
        "run_history",
        [(1, 2, None, 1), (2, 2, None, 1), (3, 7, 6, 6)],
    ),
]


@pytest.fixture(scope="module")
def lab_dir(tmp_path_factory, tiny_dir):
    return odd_tables.write(tmp_path_factory.mktemp("lab"), tiny_dir, EXAMPLE_TABLES)


def assert_rows(df, expected):
    assert_same_rows(
        collect_rows(df), [dict(zip(df.columns, row, strict=True)) for row in expected]
    )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    MONITOR_CASES,
    ids=[case[0].__name__ for case in MONITOR_CASES],
)
def test_monitor_output_is_readable_as_plain_parquet(
    spark, lab_dir, tmp_path, job, table, expected
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{lab_dir}/{table}.parquet", tmp_path / "inbox")
    job(
        read_table_stream(spark, f"{tmp_path}/inbox", table), f"{tmp_path}/out"
    ).query.awaitTermination()
    assert_rows(spark.read.parquet(f"{tmp_path}/out/table").drop("key_block"), expected)

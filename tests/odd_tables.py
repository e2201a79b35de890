"""Small synthetic edge-case tables: nulls, NaN, ties, duplicates, hot keys, unusual names and corrupt files."""

import random
import shutil
from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.pictures import to_image_struct, generate_cell_image, encode_png

NAMES = (
    "a",
    "Z",
    "_u",
    ".h",
    " s",
    "a+b",
    "5%20",
    "é",
    "é",
    "玻",
    "Ｓ",
    "🔬",
    'q"\\',
    "x:y",
    "new\nline",
)
LABELS = (0, 0, 0, 0, 1, 1, 1, None, -1, 2)
SCORES = (
    0.0,
    -0.0,
    0.05,
    0.15,
    0.35,
    0.5,
    0.55,
    1.0,
    3 / 199,
    57 / 199,
    198 / 199,
    1e-300,
    None,
    nan,
    inf,
    -0.1,
    1.1,
)
LOSSES = (0.5, 0.49995, 0.4999, 0.49985, 0.4998, 0.4997, 0.4, 0.6, None, nan, inf, -inf)


def generate_edge_case_rows():
    rng = random.Random(7)
    pixel_rng = np.random.default_rng(7)

    def random_timestamp():
        """Return a timestamp near midnight UTC, a daylight saving transition, or April 1."""
        start = rng.choice(
            [datetime(2025, 3, 9, tzinfo=UTC), datetime(2025, 4, 1, tzinfo=UTC)]
        )
        return start + timedelta(
            minutes=rng.choice([-1, 0, 150, 630]), microseconds=rng.choice([0, 999_999])
        )

    def random_score():
        return rng.choice(SCORES) if rng.random() < 0.6 else rng.random()

    def random_skewed_key(num_keys):
        return 0 if rng.random() < 0.4 else rng.randrange(num_keys)

    def random_image():
        return generate_cell_image(pixel_rng, rng.random() < 0.4, 12)[
            : rng.choice([1, 2, 9, 12]), : rng.choice([1, 7, 12])
        ]

    def random_setting(*values):
        return rng.choice([*values, *values, None, nan, inf])

    valid_png = encode_png(generate_cell_image(pixel_rng, True))
    files = {
        f"{folder}{name}{suffix}": encode_png(random_image(), filters=range(5))
        for folder in (
            "Parasitized/",
            "Uninfected/",
            "parasitized/",
            "Uninfected/deep/",
            "Uninfected_old/",
            "Ü/",
            "",
        )
        for name in NAMES
        for suffix in (
            ".png",
            rng.choice(
                [".jpg", ".jpeg", ".PNG", ".Tif", ".bmp", ".png.txt", "_png", ".png\n"]
            ),
        )
    }
    files |= {
        "Parasitized/empty.png": b"",
        "Uninfected/cut.png": valid_png[:-40],
        "Uninfected/text.jpg": b"no picture",
    }
    files |= {
        "Parasitized/.png": valid_png,
        "Parasitized/stub.jpg": b"\xff\xd8\xff",
        "notes/a.txt": b"a",
    }
    invalid_images = [
        None,
        (None, 1, 3, b"abc"),
        (1, 1, 3, None),
        (0, 0, 3, b""),
        (-1, -1, 3, b"abc"),
        (1, 3, 1, b"abc"),
    ]
    invalid_images += [(2, 2, 3, b"short"), (2**31 - 1, 2**31 - 1, 3, b"abc")]
    history = {
        (random_skewed_key(14), rng.randint(1, 30), random_timestamp()): [
            rng.choice(LOSSES) for _ in range(11)
        ]
        for _ in range(700)
    } | {(20, epoch, random_timestamp()): [nan] * 11 for epoch in range(1, 50)}
    history |= {
        (21, epoch, random_timestamp()): [1 - 4e-5 * epoch] * 11
        for epoch in range(1, 30)
    }
    history_rows = [
        (run, epoch, *metrics, timestamp)
        for (run, epoch, timestamp), metrics in history.items()
    ]
    return {
        "image_files": [
            (path, rng.choice([1, None]), random_timestamp(), content)
            for path, content in files.items()
        ],
        "image_manifest": [
            (
                index,
                rng.choice(NAMES) + rng.choice(["", "x"]),
                rng.choice(LABELS),
                rng.choice([1, 1, 2, None]),
            )
            for index in rng.sample(range(-5, 200), 180)
        ],
        "image_pixels": [
            (index, rng.choice(LABELS), image)
            for index, image in enumerate(
                [*(to_image_struct(random_image()) for _ in range(40)), *invalid_images]
            )
        ],
        "warp_settings": [
            (
                index,
                rng.choice([random_skewed_key(55)] * 9 + [None]),
                random_setting(0.0, 13.0, -90.0, 1e6),
                random_setting(0.1, -3.0),
            )
            + (
                random_setting(-0.2, 1e12),
                random_setting(0.2, 90.0),
                random_setting(0.9, 0.0, -1.0),
                random_setting(1.15, 40.0),
            )
            + (rng.choice([True, False, None]),)
            for index in range(120)
        ],
        "outside_scores": [
            (
                rng.choice([random_skewed_key(230)] * 9 + [None]),
                random_score(),
                rng.choice([random_timestamp(), random_timestamp(), None]),
            )
            for _ in range(700)
        ],
        "train_runs": [
            (
                run,
                random_timestamp(),
                rng.choice([random_timestamp()] * 5 + [None]),
                rng.choice([64, 64, 128, 22, 21, -3, None]),
            )
            + (
                rng.choice(
                    [[32, 64, 128], [32, 64, 128], [4], [], [8, None], [8, 0], None]
                ),
            )
            + (
                rng.choice([128, 128, 8, 0, None]),
                random_setting(0.5),
                rng.choice([32, 64, None]),
            )
            + (random_setting(1e-3, 1.5e-7, 1e-8, 0.0, -1.0),)
            for run in (0, *range(2, 40))
        ],
        "run_history": history_rows + history_rows[::7],
        "run_scores": [
            (
                random_skewed_key(40),
                random_skewed_key(220),
                rng.choice(LABELS),
                random_score(),
                random_timestamp(),
            )
            for _ in range(900)
        ]
        * 2,
        "epoch_scores": [
            (
                random_skewed_key(6),
                rng.randint(1, 4),
                rng.choice(
                    ["training", "training", "validation", "Training", "test", None]
                ),
            )
            + (random_skewed_key(50), rng.choice(LABELS), random_score())
            for _ in range(700)
        ],
    }


def write(output_dir, sample_dir, tables):
    """Write the tables to Parquet using the sample schemas, and copy the sample model weights and class names."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    for name in ("model_weights", "class_names"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)

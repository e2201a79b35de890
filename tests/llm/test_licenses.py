"""Tests for the license scan on synthetic files and against a brute-force reference."""

import random
import textwrap
from itertools import pairwise

import pytest

from smearlab.llm import license_templates as known
from smearlab.llm.licenses import scan_licenses
from smearlab.llm.queries import license_scan
from tests.llm.corpus import EDGE_CASE_ROWS, VERY_LONG_TEXT, generate_text, make_df
from tests.support import collect_by_key, read_table_rows

TEMPLATE_SCHEMA = "license string, text string"


def test_detects_licenses_at_every_granularity(spark):
    header = textwrap.indent(
        textwrap.fill(
            known.GNU_HEADER.format("Lesser General Public Licence", "2.1"), 50
        ),
        "# ",
    )
    bsd = f"Copyright 2020 Nobody\n\n{known.BSD_CONDITIONS} {known.BSD_THIRD_CONDITION}\n\n{known.BSD_DISCLAIMER}"
    expected_by_text = {
        f"# tool.py\n#\n{header}\n\nimport os": ["LGPL-2.1"],
        bsd: ["BSD-3-Clause"],
        f"{generate_text(1)}. RELEASED under the “MIT” licence. {generate_text(2)}": [
            "MIT"
        ],
        f"{VERY_LONG_TEXT}\r\nLicensed under CC BY-NC 4.0.\r\nAll rights reserved.": [
            "CC-BY-NC-4.0",
            known.ALL_RIGHTS_RESERVED,
        ],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "She studied at MIT and lost her license under the bridge.": [],
    }
    rows = [*enumerate(expected_by_text)] * 2 + EDGE_CASE_ROWS
    actual = scan_licenses(make_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = expected_by_text.get(dict(rows)[row.doc_id], [])
        assert (row.licenses, row.license) == (
            expected,
            expected[0] if expected else None,
        )
        assert 0.8 <= row.dice <= 1 if expected else row.dice is None


def test_detects_multi_paragraph_and_multiline_licenses_in_long_text(spark):
    clauses = known.BSD_CONDITIONS.replace(" 1. ", "\n\n1. ").replace(" 2. ", "\n\n2. ")
    bsd = f"{clauses}\n\n{known.BSD_THIRD_CONDITION}\n\n{known.BSD_DISCLAIMER}"
    expected_by_text = {
        f"{bsd}\n\n{VERY_LONG_TEXT}": ["BSD-3-Clause"],
        f"{VERY_LONG_TEXT}\nAll rights reserved.\n{bsd}\n{VERY_LONG_TEXT}": [
            "BSD-3-Clause",
            known.ALL_RIGHTS_RESERVED,
        ],
        f"{VERY_LONG_TEXT}\n{clauses}\n\n{known.BSD_DISCLAIMER}\n{known.MIT_GRANT}": [
            "BSD-2-Clause",
            "MIT",
        ],
        f"{generate_text(1)}. Released\nunder\nthe MIT\nlicence. {generate_text(2)}": [
            "MIT"
        ],
    }
    actual = sorted(
        scan_licenses(make_df(spark, [*enumerate(expected_by_text)])).collect()
    )
    assert [row[1:] for row in actual] == [
        (names[0], 1, names) for names in expected_by_text.values()
    ]


def test_repeated_lines_do_not_inflate_passage_size(spark):
    padded = known.MIT_GRANT.replace("\n", "\n" + "x\n" * 400, 1)
    assert scan_licenses(
        make_df(spark, [(1, f"{generate_text(1, 200)}\n{padded}")])
    ).first().licenses == ["MIT"]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 16))) for _ in range(220)]
    templates = [(f"L{index:02}", text) for index, text in enumerate(texts[:20])]
    invalid_templates = [(None, "a b"), ("nothing", None)]
    templates_df = make_df(spark, templates * 2 + invalid_templates, TEMPLATE_SCHEMA)
    scanned = scan_licenses(
        make_df(spark, [*enumerate(texts)]), templates_df, threshold
    )

    def dice(*pair):
        left, right = (set(pairwise(text.split())) for text in pair)
        return 2 * len(left & right) / max(len(left) + len(right), 1)

    for index, row in collect_by_key(scanned, "doc_id").items():
        name, template = max(
            templates, key=lambda template: dice(texts[index], template[1])
        )
        best_score = dice(texts[index], template)
        assert (row["license"], row["dice"]) == (
            (name, best_score) if best_score >= threshold else (None, None)
        )


def test_empty_tables(spark):
    assert scan_licenses(make_df(spark, [])).count() == 0
    assert scan_licenses(
        make_df(spark, [(1, "a b")]), make_df(spark, [], TEMPLATE_SCHEMA)
    ).first() == (1, None, None, [])


def test_detects_all_notices_in_sample_tables(spark, data_dir):
    license_by_marker = {
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0",
        "rights": known.ALL_RIGHTS_RESERVED,
        "MIT Lic": "MIT",
    }
    actual = collect_by_key(license_scan(spark, data_dir), "doc_id")
    for row in read_table_rows(data_dir, "documents"):
        assert actual[row["doc_id"]]["licenses"] == [
            name for marker, name in license_by_marker.items() if marker in row["text"]
        ]

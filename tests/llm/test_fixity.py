"""Tests for writing synthetic pages to WARC files and auditing deliberately corrupted replicas."""

import gzip
import io
import shutil

import pytest

from smearlab.llm import fixity
from smearlab.llm.warc import format_record, split_records, write_archives
from tests.llm.corpus import VERY_LONG_TEXT, generate_text, make_df

SCHEMA = "page_id bigint, url string, html string"
DATE = "2025-01-01T00:00:00Z"
PAGES = [
    (number, f"http://site.example/{number}", generate_text(number, 300))
    for number in range(120)
]
RECORDS = [format_record(*page, DATE) for page in PAGES]


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def build_replica_forest(spark, base_dir, **replicas):
    for name, files in replicas.items():
        (base_dir / name).mkdir()
        for file, records in files.items():
            (base_dir / name / file).write_bytes(b"".join(records))
    return fixity.build_forest(spark, {name: str(base_dir / name) for name in replicas})


def test_pages_round_trip_by_offset_and_replicas_have_equal_roots(spark, tmp_path):
    pages = [
        *PAGES,
        PAGES[0],
        (200, None, None),
        (None, "http://a/\r\nWARC-Type: é", ""),
        (201, "u", VERY_LONG_TEXT),
    ]
    index = write_archives(
        make_df(spark, pages, SCHEMA), f"{tmp_path}/a", DATE, max_file_bytes=40_000
    ).collect()
    assert len(index) == len(pages) and len({row.file for row in index}) > 2
    for file, offset, length, page_id in index:
        record = gzip.decompress(
            (tmp_path / "a" / file).read_bytes()[offset : offset + length]
        )
        html = next(page[2] for page in pages if page[0] == page_id) or ""
        assert record.partition(b"\r\n\r\n")[2] == html.encode() + b"\r\n\r\n"

    shutil.copytree(tmp_path / "a", tmp_path / "b")
    report = fixity.audit_replicas(spark, {name: f"{tmp_path}/{name}" for name in "ab"})
    assert set(report.select("status", "finding").collect()) == {("identical", None)}
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, pages, SCHEMA), f"{tmp_path}/a", DATE)


@pytest.mark.parametrize("compressed", [False, True])
def test_corrupt_byte_affects_only_its_own_record(compressed):
    records = [format_record(number, "u", "text", DATE) for number in range(3)]
    records = [gzip.compress(record) for record in records] if compressed else records

    def split_with_middle(middle):
        content = records[0] + middle + records[2]
        return list(split_records(io.BytesIO(content), len(content), compressed))

    intact = split_with_middle(records[1])
    for offset in range(len(records[1])):
        first, middle, last = split_with_middle(flip_bit(records[1], offset))
        assert (first, middle[:2], last) == (
            intact[0],
            intact[1][:2],
            intact[2],
        ) and middle[2] != intact[1][2]


def test_three_replica_audit_reports_damaged_replica_and_restore_source(
    spark, tmp_path
):
    intact = {
        "rot.warc": RECORDS,
        "forged.warc": RECORDS[:2],
        "cut.warc": RECORDS[:3],
        "twice.warc": RECORDS[:1] * 2,
    }
    forged = format_record(1, "http://forged.example", "other", DATE)
    forest = build_replica_forest(
        spark,
        tmp_path,
        a=intact
        | {
            "rot.warc": [*RECORDS[:77], flip_bit(RECORDS[77], 900), *RECORDS[78:]],
            "alone.warc": [],
        },
        b=intact | {"forged.warc": [RECORDS[0], forged], "twice.warc": RECORDS[:1]},
        c=intact | {"cut.warc": [RECORDS[0], RECORDS[2]]},
    )
    findings = (
        forest.findings()
        .select("file", "replica", "finding", "offset", "url", "restore_from")
        .collect()
    )
    offsets = [len(b"".join(RECORDS[:count])) for count in range(78)]
    assert set(findings) == {
        ("rot.warc", "a", "corrupt", offsets[77], PAGES[77][1], None),
        ("rot.warc", "a", "lost", offsets[77], PAGES[77][1], "b"),
        ("forged.warc", "b", "unexpected", offsets[1], "http://forged.example", None),
        ("forged.warc", "b", "lost", offsets[1], PAGES[1][1], "a"),
        ("twice.warc", "b", "lost", offsets[1], PAGES[0][1], "a"),
        ("cut.warc", "c", "lost", offsets[1], PAGES[1][1], "a"),
        ("cut.warc", "c", "moved", offsets[1], PAGES[2][1], None),
    }
    missing = forest.roots().filter("status = 'missing'").select("file", "replica")
    assert set(missing.collect()) == {("alone.warc", "b"), ("alone.warc", "c")}


def test_merkle_traversal_expands_one_branch_per_level_for_single_bit_flip(
    spark, tmp_path, monkeypatch
):
    members = [gzip.compress(record) for record in RECORDS * 12]
    intact = {"big.warc.gz": members, "small.warc.gz": members[:9]}
    forest = build_replica_forest(
        spark,
        tmp_path,
        a=intact,
        b=intact | {"big.warc.gz": [flip_bit(b"".join(members), 1_200_000)]},
    )
    branch_counts = []
    monkeypatch.setattr(
        fixity,
        "broadcast_if_small",
        lambda branches: branch_counts.append(branches.count()) or branches,
    )
    suspects = forest.suspects().collect()
    assert branch_counts == [1, 1, 1, 1] and forest.levels[0].count() > 70
    assert [row.offset <= 1_200_000 < row.offset + row.length for row in suspects] == [
        True,
        True,
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        write_archives(make_df(spark, [], SCHEMA), f"{tmp_path}/a", DATE).count() == 0
    )
    assert fixity.audit_replicas(spark, {"a": f"{tmp_path}/a"}).count() == 0

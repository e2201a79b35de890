"""Tests for output tables, scratch directories and file listing."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from smearlab.constants import CLASS_NAMES
from smearlab.sources import workspace
from smearlab.sources.folders import scan_files, with_content
from smearlab.sources.outputs import OutputTable
from tests.odd_tables import NAMES
from tests.pictures import write_tree


def pairs(spark, values):
    return spark.createDataFrame(list(values.items()), "key int, value string")


def read_contents(spark, path):
    rows = spark.read.parquet(str(path)).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_failed_write_preserves_previous_output_and_unrelated_files(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("kept")
    OutputTable(spark, str(tmp_path)).replace(pairs(spark, {1: "a", 2: "b"}))
    with pytest.raises(PySparkException):
        OutputTable(spark, str(tmp_path)).replace(
            pairs(spark, {3: "c"}).filter("assert_true(key < 0) IS NULL")
        )
    assert read_contents(spark, tmp_path) == {1: "a", 2: "b"}

    original_files = {file.name for file in tmp_path.glob("part-*")}
    table = OutputTable(spark, str(tmp_path))
    for value in "xyz":
        table.replace(pairs(spark, {4: value}))
    assert (tmp_path / "_notes.txt").read_text() == "kept"
    assert read_contents(spark, tmp_path) == {4: "z"}
    assert {
        file.name for file in (tmp_path / "_superseded").rglob("part-*")
    } == original_files


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_interrupted_write_is_committed_or_rolled_back(
    spark, tmp_path, monkeypatch, moves
):
    OutputTable(spark, str(tmp_path)).replace(
        pairs(spark, {1: "a", 2: "b"}).coalesce(1)
    )
    table = OutputTable(spark, str(tmp_path), ["key"])
    allowed_moves = iter([table._move] * moves)
    monkeypatch.setattr(table, "_move", lambda *args: next(allowed_moves)(*args))
    with pytest.raises(StopIteration):
        table.upsert(pairs(spark, {2: "c"}).coalesce(1))
    assert OutputTable(spark, str(tmp_path)).exists()
    assert read_contents(spark, tmp_path) == {1: "a", 2: "c" if moves else "b"}


def test_upsert_merges_and_deletes_by_key(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), ["key"])
    expected = {}
    for step in range(5):
        changes = (
            {step: "new", step // 2: f"changed in {step}", None: str(step)}
            if step != 2
            else {}
        )
        table.upsert(pairs(spark, changes))
        expected |= changes
        assert read_contents(spark, tmp_path) == expected
    table.upsert(
        pairs(spark, {}), removed=pairs(spark, {None: "", 1: ""}).select("key")
    )
    assert read_contents(spark, tmp_path).keys() == expected.keys() - {None, 1}


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), ["key"], partition_by="block")

    def upsert_and_list_files(values):
        table.upsert(
            pairs(spark, values).selectExpr("*", "key div 10 AS block").coalesce(1)
        )
        return set(tmp_path.glob("block=*/part-*"))

    initial_files = upsert_and_list_files({1: "a", 2: "b", 11: "c"})
    files_after_insert = upsert_and_list_files({3: "d"})
    (rewritten_file,) = files_after_insert - upsert_and_list_files({2: "e"})
    assert (
        initial_files < files_after_insert
        and rewritten_file in initial_files
        and rewritten_file.parent.name == "block=0"
    )
    assert dict(table.read().drop("block").collect()) == {
        1: "a",
        2: "e",
        3: "d",
        11: "c",
    }


def test_scratch_dir_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with workspace.scratch_folder(spark, "trial") as scratch_dir:
        assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert workspace.materialize(spark.range(5), scratch_dir).count() == 5
    assert not Path(scratch_dir).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_listing_includes_hidden_empty_and_unusually_named_files(
    spark, tmp_path, scheme
):
    class_files = {f"Parasitized/{name}.png": name.encode() for name in NAMES} | {
        "Parasitized/empty": b""
    }
    other_files = {
        "Parasitized/a/b/c.png": b"1",
        "Parasitized/folder.png/d": b"2",
        "Other/e.png": b"3",
        "f.png": b"4",
    }
    root = scheme + write_tree(tmp_path, class_files | other_files)
    class_files_df = scan_files(spark, root, CLASS_NAMES)
    assert {row.file_path: row.size_bytes for row in class_files_df.collect()} == {
        path: len(v) for path, v in class_files.items()
    }
    all_files_df = with_content(scan_files(spark, root, recursive=True))
    assert {
        row.file_path: row.content for row in all_files_df.collect()
    } == class_files | other_files


def test_chained_writes_read_previous_output_and_stop_on_failure(spark, tmp_path):
    df = spark.range(5)
    with workspace.chained_writes(spark) as write:
        for step in range(3):
            df = write(df.selectExpr("id + 10 AS id"), f"{tmp_path}/{step}")
        with pytest.raises(FileExistsError):
            write(df, f"{tmp_path}/0")
    assert sorted(row.id for row in df.collect()) == [30, 31, 32, 33, 34]

    failing_df = df.filter("assert_true(id < 0) IS NULL")
    with pytest.raises(PySparkException), workspace.chained_writes(spark) as write:
        write(failing_df, f"{tmp_path}/last")
    with pytest.raises(PySparkException), workspace.chained_writes(spark) as write:
        write(write(failing_df, f"{tmp_path}/first"), f"{tmp_path}/second")
    assert not list((tmp_path / "second").iterdir())

"""Build labelled image manifests from file listings with a root-relative ``file_path``. No files are opened."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from smearlab.constants import CLASS_NAMES
from smearlab.functions import paths
from smearlab.operators.ordering import add_row_numbers
from smearlab.sources.folders import scan_files
from smearlab.sources.workspace import materialize


@dataclass(frozen=True)
class ClassFolders:
    """Folder layout of a labelled dataset. ``names`` are the top-level folders of the negative and positive classes.

    By default an image must be directly in its folder and have a lower-case suffix; ``lenient`` disables both checks.
    """

    names: tuple[str, str] = CLASS_NAMES
    lenient: bool = False

    def scan(self, spark: SparkSession, root: str) -> DataFrame:
        """List the files in the class folders under the filesystem path ``root``."""
        return scan_files(spark, root, self.names, recursive=self.lenient)


def filter_extensions(
    files_df: DataFrame,
    suffixes: Sequence[str] = paths.MANIFEST_SUFFIXES,
    case_sensitive: bool = True,
) -> DataFrame:
    """Return the files whose names end in one of the suffixes."""
    return files_df.filter(paths.has_suffix(col("file_path"), suffixes, case_sensitive))


def class_files(
    files_df: DataFrame, classes: Sequence[str] = CLASS_NAMES, nested: bool = False
) -> DataFrame:
    """Return files directly in a class folder, or at any depth if ``nested``, with the folder as ``class_name``."""
    path = col("file_path")
    class_files_df = files_df.filter(paths.is_in_folders(path, classes)).withColumn(
        "class_name", paths.top_level_folder(path)
    )
    return class_files_df if nested else class_files_df.filter(~paths.is_nested(path))


def build_manifest(
    files_df: DataFrame, folders: ClassFolders = ClassFolders()
) -> DataFrame:
    """Return the image files in the class folders, with ``class_name`` and ``label`` columns."""
    images_df = filter_extensions(files_df, case_sensitive=not folders.lenient)
    return class_files(images_df, folders.names, nested=folders.lenient).withColumn(
        "label", _label_from_class_name(folders.names)
    )


def union_classes(files_by_label: Mapping[int, DataFrame]) -> DataFrame:
    """Label and union the listings of classes stored in separate locations. Duplicates are kept."""
    labelled_dfs = (
        files_df.withColumn("label", lit(label))
        for label, files_df in files_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def discover_classes(
    files_df: DataFrame, classes: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Return each top-level folder with the alphabetical index and image count that a folder loader would report.

    The ``label`` used by the jobs is included too, because it differs from that index for the default classes.
    """
    path = col("file_path")
    image_count = count_if(
        paths.has_suffix(path, paths.LOADER_SUFFIXES, case_sensitive=False)
    ).alias("images")
    folders_df = (
        files_df.filter(path.contains("/"))
        .groupBy(paths.top_level_folder(path).alias("class_name"))
        .agg(image_count)
    )
    indexed_df = add_row_numbers(
        materialize(folders_df), "class_index", ["class_name"], start=0
    )
    return indexed_df.select(
        "class_name",
        col("class_index").cast("int"),
        "images",
        _label_from_class_name(classes).alias("label"),
    )


def compare_listings(
    files_df: DataFrame, classes: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Report whether the strict manifest and a lenient folder loader include each file, and why they differ."""
    path = col("file_path")
    exclusion_reason = (
        when(~paths.is_in_folders(path, classes), "folder")
        .when(paths.is_nested(path), "nested")
        .when(paths.has_suffix(path, paths.MANIFEST_SUFFIXES), None)
        .when(
            paths.has_suffix(path, paths.MANIFEST_SUFFIXES, case_sensitive=False),
            "case",
        )
        .otherwise("format")
    )
    in_loader = path.contains("/") & paths.has_suffix(
        path, paths.LOADER_SUFFIXES, case_sensitive=False
    )
    return files_df.select(
        path,
        exclusion_reason.isNull().alias("in_manifest"),
        in_loader.alias("in_loader"),
        when(in_loader, exclusion_reason).alias("reason"),
    )


def _label_from_class_name(classes: Sequence[str]) -> Column:
    return coalesce(
        *(when(col("class_name") == name, label) for label, name in enumerate(classes))
    )

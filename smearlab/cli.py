"""Command line for the jobs that start from a real folder of pictures."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from smearlab.constants import CLASS_NAMES
from smearlab.jobs.ingest import refresh_folder, validate_files
from smearlab.jobs.screen import screen_files
from smearlab.jobs.train import train_on_folder
from smearlab.ml.model import CellClassifierModel
from smearlab.ml.settings import TrainingSettings
from smearlab.operators.listing import ClassFolders
from smearlab.plans.corpus import profile_folder
from smearlab.session import get_session
from smearlab.sources.folders import scan_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary rows as JSON lines."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("smearlab").setLevel(logging.INFO)
    try:
        summary = options.run(
            SparkSession.getActiveSession() or get_session(options.master), options
        ).collect()
    except (FileNotFoundError, ValueError, ArithmeticError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    for row in summary:
        print(json.dumps(row.asDict()))


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return profile_folder(spark, options.root, _get_class_folders(options))


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = _get_class_folders(options)
    return (
        validate_files(folders.scan(spark, options.root), options.output, folders)
        .groupBy("status")
        .count()
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = _get_class_folders(options)
    return (
        refresh_folder(spark, options.root, options.output, folders)
        .groupBy("class_name")
        .count()
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = TrainingSettings().changed(
        **{name: getattr(options, name) for name in TrainingSettings().flat()}
    )
    return train_on_folder(
        spark,
        options.root,
        options.output,
        settings,
        _get_class_folders(options),
        options.resume,
    )


def _screen(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model = CellClassifierModel.load(options.model)
    files_df = scan_files(spark, options.root, recursive=True)
    return (
        screen_files(files_df, model, options.output)
        .groupBy("decoded", "prediction")
        .count()
    )


def _get_class_folders(options: argparse.Namespace) -> ClassFolders:
    return ClassFolders(tuple(options.classes), options.lenient)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smearlab", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for name, handler, help_text in (
        (
            "profile",
            _profile,
            "count the pictures of both classes and derive their weights",
        ),
        ("validate", _validate, "find the picture files that do not decode"),
        ("ingest", _ingest, "decode new and changed pictures into a table"),
        ("train", _train, "train, evaluate and report"),
        ("screen", _screen, "store a model's verdict on every picture of a tree"),
    ):
        commands[name] = command = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "root", help="folder of pictures that all executors can read"
        )
        if name != "profile":
            command.add_argument("output", help="folder for the results")
        if name != "screen":
            command.add_argument(
                "--classes",
                nargs=2,
                default=CLASS_NAMES,
                metavar=("NEGATIVE", "POSITIVE"),
            )
            command.add_argument(
                "--lenient",
                action="store_true",
                help="also take sub-folders and upper-case suffixes",
            )
    commands["screen"].add_argument(
        "--model", required=True, help="folder of a saved model"
    )

    train = commands["train"]
    for name, default in TrainingSettings().flat().items():
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": float if isinstance(default, float) else int}
            kwargs["nargs"] = "+" if isinstance(default, tuple) else None
        train.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )
    train.add_argument(
        "--resume",
        action="store_true",
        help="go on from the state saved in the output folder",
    )
    return parser

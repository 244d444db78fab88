"""Run a batch job from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderlens.errors import OrderLensError
from orderlens.jobs.feature_tables import run_train_and_score
from orderlens.jobs.file_load import run_workbook_load
from orderlens.jobs.load import LoadOptions, run_load
from orderlens.jobs.score import ScoringOptions, run_scoring
from orderlens.jobs.source_loads import run_source_loads
from orderlens.jobs.train import TrainingOptions, run_training
from orderlens.session import build_session
from orderlens.settings import (
    TRAINING_SHIFT_DAYS,
    BoostingConfig,
    SegmentThresholds,
    WindowConfig,
)

logger = logging.getLogger("orderlens")


def _load(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load a Parquet source into the warehouse and the daily sales table."""
    return run_load(spark, args.source, args.storage, _build_load_options(args))


def _load_workbooks(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load every shop's newest workbook into one warehouse."""
    return run_workbook_load(
        spark, args.drop_folder, args.storage, _build_load_options(args)
    )


def _load_per_source(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load every new workbook into its own shop's warehouse."""
    runs_df = run_source_loads(
        spark, args.drop_folder, args.storage, args.look_back_days
    )
    return dict(runs_df.groupBy("status").count().collect())


def _train(spark: SparkSession, args: argparse.Namespace) -> object:
    """Train a repeat-purchase model and register it."""
    options = TrainingOptions(
        BoostingConfig(trees=args.trees),
        None if args.no_gate else args.gate,
        args.threshold,
    )
    run = run_training(
        spark, args.warehouse, args.storage, _build_windows(args), options
    )
    return f"model {run.model_id}: hold-out AUC {run.candidate.roc_auc}, {'active' if run.passed else 'rejected'}"


def _score(spark: SparkSession, args: argparse.Namespace) -> object:
    """Score the current customers with the active model and test for drift."""
    options = ScoringOptions(
        SegmentThresholds(args.high, args.medium), args.drift_threshold
    )
    return run_scoring(
        spark, args.warehouse, args.storage, _build_windows(args), options, args.run_id
    )


def _train_and_score(spark: SparkSession, args: argparse.Namespace) -> object:
    """Rebuild the feature tables, fit an ungated model on them and score the same customers."""
    boosting = BoostingConfig(trees=args.trees)
    thresholds = SegmentThresholds(args.high, args.medium)
    return f"run {run_train_and_score(spark, args.warehouse, args.storage, _build_windows(args), boosting, thresholds)}"


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        args.feed,
        args.look_back_days,
        args.strict,
        args.rebuild,
        run_table=args.run_table,
    )


def _build_windows(args: argparse.Namespace) -> WindowConfig:
    windows = WindowConfig(
        args.f_start,
        args.f_end,
        args.t_start,
        args.t_end,
        recency_from=args.recency_from,
    )
    return windows.shifted(args.shift)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: object, input_arg: str) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        cmd.add_argument(input_arg, help="location to read")
        cmd.add_argument(
            "storage",
            help="location below which tables, models and run records are kept",
        )
        cmd.set_defaults(job=job)
        return cmd

    def add_option(
        parsers: Sequence[argparse.ArgumentParser],
        flag: str,
        default: object,
        help_text: str,
    ) -> None:
        for cmd in parsers:
            if default is False:
                cmd.add_argument(flag, action="store_true", help=help_text)
            else:
                cmd.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"{help_text} (default: {default})",
                )

    load_parsers = [
        add_command("load", _load, "source"),
        add_command("load-workbooks", _load_workbooks, "drop_folder"),
    ]
    per_source = add_command("load-sources", _load_per_source, "drop_folder")
    add_option(
        [*load_parsers, per_source],
        "--look-back-days",
        LoadOptions.look_back_days,
        "days in which changes are noticed",
    )
    add_option(
        load_parsers,
        "--feed",
        LoadOptions.feed,
        "name under which the runs are recorded",
    )
    for cmd in load_parsers:
        cmd.add_argument(
            "--run-table", help="location of a run table that several feeds share"
        )
    add_option(
        load_parsers,
        "--strict",
        False,
        "fail on undated or oversized lines instead of quarantining them",
    )
    add_option(load_parsers, "--rebuild", False, "rebuild even if history is unchanged")

    train = add_command("train", _train, "warehouse")
    score = add_command("score", _score, "warehouse")
    train_and_score = add_command("train-and-score", _train_and_score, "warehouse")
    model_parsers = [train, score, train_and_score]
    add_option(
        model_parsers,
        "--f-start",
        WindowConfig.f_start,
        "start of the feature window, in days before the newest line",
    )
    add_option(
        model_parsers, "--f-end", WindowConfig.f_end, "end of the feature window"
    )
    add_option(
        [train, train_and_score],
        "--t-start",
        WindowConfig.t_start,
        "start of the label window",
    )
    add_option(
        [train, train_and_score],
        "--t-end",
        WindowConfig.t_end,
        "end of the label window",
    )
    add_option(
        [train], "--shift", TRAINING_SHIFT_DAYS, "days by which the windows move back"
    )
    add_option(
        [score, train_and_score], "--shift", 0, "days by which the windows move back"
    )
    add_option(
        [train],
        "--recency-from",
        "anchor",
        "count recency up to the 'anchor' or the 'cutoff'",
    )
    add_option(
        [train, train_and_score],
        "--trees",
        BoostingConfig.trees,
        "number of boosted trees",
    )
    add_option(
        [train],
        "--gate",
        TrainingOptions.gate,
        "hold-out AUC that makes the model active",
    )
    add_option([train], "--no-gate", False, "make the model active whatever its AUC")
    add_option(
        [train],
        "--threshold",
        TrainingOptions.threshold,
        "probability from which the prediction is 1",
    )
    add_option(
        [score, train_and_score],
        "--high",
        SegmentThresholds.high,
        "lowest probability of the high segment",
    )
    add_option(
        [score, train_and_score],
        "--medium",
        SegmentThresholds.medium,
        "lowest probability of the medium segment",
    )
    add_option(
        [score],
        "--drift-threshold",
        ScoringOptions.drift_threshold,
        "change in percent that counts as drift",
    )
    score.add_argument(
        "--run-id", type=int, help="id of a run to retry; by default the next one"
    )
    score.set_defaults(
        t_start=WindowConfig.t_start,
        t_end=WindowConfig.t_end,
        recency_from=WindowConfig.recency_from,
    )
    train_and_score.set_defaults(recency_from="cutoff")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and print its result. Return 1 on ``OrderLensError`` or ``ValueError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        print(args.job(build_session(), args))
    except (OrderLensError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0

"""Command-line interface with one subcommand per job. Each prints the first rows of its result."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.adaptive_search import PASS_ALLOWANCE, TRIALS
from tillwise.models.learners import NoUsableReportError
from tillwise.models.random_search import GRID_TRIALS
from tillwise.operators.labels import DEFAULT_WINDOW, LabelWindow
from tillwise.operators.sampling import FOLDS
from tillwise.plans.baseline import run_baseline
from tillwise.plans.comparison import run_comparison
from tillwise.plans.customer_totals import run_merge
from tillwise.plans.exploration import run_exploration
from tillwise.plans.ingestion import run_ingestion
from tillwise.plans.live import STREAMS, run_stream
from tillwise.plans.netting import run_netting
from tillwise.plans.retraining import run_retraining
from tillwise.plans.scoring import run_scoring
from tillwise.plans.segmentation import run_segmentation
from tillwise.plans.tuning import run_tuning
from tillwise.session import build_session

COMMAND_HELP = {
    "load": "load CSV sheets into a typed snapshot and quarantine the rest",
    "explore": "profile new invoice lines",
    "baseline": "fit and compare the baseline models on the 12 base features",
    "tune": "search for the best model, try a stack, and save the winner",
    "compare": "set the saved winner against the baselines",
    "retrain": "tune, then compare the winner in the report just written",
    "segment": "put every labelled customer in a campaign segment",
    "score": "score all customers as of the latest line",
    "net-sales": "take each cancellation off the sale that it reverses",
    "merge": "add a load of lines to the stored customer totals",
    "stream": "keep a table current as files arrive",
}

# Argument definitions for all jobs. Each argparse dest matches the job's parameter name.
ARGUMENTS = {
    "source": {"help": "CSV files, or a .parquet table of their numbered rows"},
    "lines_path": {
        "help": "Parquet invoice lines, or the snapshot that the load job wrote"
    },
    "reports_path": {"help": "search reports: JSON files, or a .parquet table of them"},
    "stream": {"help": "which table to keep current", "choices": STREAMS},
    "arrivals_path": {"help": "the folder in which Parquet files arrive"},
    "load_id": {"help": "a name for this load; a name seen before is skipped"},
    "output": {"help": "the folder for this job's tables and reports"},
    "--refresh": {
        "help": "rebuild the snapshot even if it is intact",
        "action": "store_true",
    },
    "--trials": {"help": "settings to try (default: %(default)s)", "type": int},
    "--folds": {
        "help": "folds of cross-validation (default: %(default)s)",
        "type": int,
    },
    "--allowance": {
        "help": "passes by which a family may outspend another, or inf (default: %(default)s)",
        "type": float,
        "default": PASS_ALLOWANCE,
    },
    "--base-only": {
        "help": "use 12 features, not 30",
        "dest": "enriched",
        "action": "store_false",
    },
    "--cutoff": {
        "help": "where history ends (default: %(default)s)",
        "type": datetime.fromisoformat,
        "default": DEFAULT_WINDOW.cutoff,
    },
    "--horizon-days": {
        "help": "length of the label window (default: %(default)s)",
        "type": int,
        "default": DEFAULT_WINDOW.horizon_days,
    },
    "--cap": {
        "help": "drop lines with more revenue than this (default: none)",
        "type": Decimal,
    },
    "--history": {
        "help": "Parquet lines that show the known customers",
        "dest": "history_path",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute' (default: catch up, stop)"
    },
    "--files-per-batch": {"help": "the most files in one micro-batch", "type": int},
    "--format": {
        "help": "of the arriving files (default: %(default)s)",
        "dest": "file_format",
        "choices": ("parquet", "json"),
        "default": "parquet",
    },
}
WINDOW_OPTIONS = ("--cutoff", "--horizon-days")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Repurchase analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable[..., DataFrame], *arguments: str, **defaults
    ) -> None:
        command = commands.add_parser(
            name, help=COMMAND_HELP[name], description=COMMAND_HELP[name]
        )
        for argument in arguments:
            command.add_argument(argument, **ARGUMENTS[argument])
        command.set_defaults(job=job, **defaults)

    model_args = ("output", "--refresh", *WINDOW_OPTIONS)
    budget_args = ("--trials", "--folds", "--allowance")
    tuning_args = (*budget_args, "--base-only")
    stream_args = (
        "--cap",
        "--history",
        "--every",
        "--files-per-batch",
        "--format",
        *WINDOW_OPTIONS,
    )
    add_command("load", run_ingestion, "source", "output", "--refresh")
    add_command("explore", run_exploration, "lines_path", "output")
    add_command(
        "baseline",
        run_baseline,
        "lines_path",
        *model_args,
        "--trials",
        trials=GRID_TRIALS
    )
    add_command(
        "tune",
        run_tuning,
        "lines_path",
        *model_args,
        *tuning_args,
        trials=TRIALS,
        folds=FOLDS
    )
    add_command("compare", run_comparison, "lines_path", "reports_path", *model_args)
    add_command(
        "retrain",
        run_retraining,
        "lines_path",
        *model_args,
        *budget_args,
        trials=TRIALS,
        folds=FOLDS
    )
    add_command(
        "segment",
        run_segmentation,
        "lines_path",
        "reports_path",
        "output",
        *WINDOW_OPTIONS
    )
    add_command("score", run_scoring, "lines_path", "output", *WINDOW_OPTIONS)
    add_command("net-sales", run_netting, "lines_path", "output")
    add_command("merge", run_merge, "lines_path", "load_id", "output")
    add_command("stream", run_stream, "stream", "arrivals_path", "output", *stream_args)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    if "cutoff" in options:
        options["window"] = LabelWindow(
            options.pop("cutoff"), options.pop("horizon_days")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        job(spark or build_session(), **options).show(truncate=40)
    except NoUsableReportError as error:
        raise SystemExit(str(error)) from error

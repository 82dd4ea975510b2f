"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiercast.functions.dates import Period
from tiercast.jobs import (
    backtest,
    diagnostics,
    incremental,
    ingestion,
    scoring,
    segmentation,
    training,
)
from tiercast.models.catalogue import MODELS
from tiercast.operators.rfm import Settings
from tiercast.plans.catalogue import QUERIES, store_query
from tiercast.runtime import session_builder
from tiercast.streaming import order_lines, requests, segments, workbooks
from tiercast.streaming.files import MicroBatchConfig

JOBS: dict[str, Callable] = {
    "query": store_query,
    "import-lines": ingestion.import_order_lines,
    "load-exports": ingestion.load_exports,
    "load-export-files": ingestion.load_export_files,
    "ingest-workbooks": ingestion.ingest_workbooks,
    "clean": ingestion.store_clean_lines,
    "slice-markets": ingestion.store_market_slices,
    "segments": segmentation.store_segments,
    "segment-export-files": segmentation.segment_export_files,
    "centres": segmentation.store_centres,
    "training-set": segmentation.store_training_set,
    "diagnostics": diagnostics.store_diagnostics,
    "compare-settings": segmentation.compare_settings,
    "monthly-report": segmentation.store_monthly_report,
    "snapshots": segmentation.store_snapshots,
    "compare-models": training.store_comparison,
    "train": training.train_model,
    "train-per-market": training.train_market_models,
    "backtest": backtest.backtest_versions,
    "analyse-workbooks": training.analyse_workbooks,
    "score": scoring.score_requests,
    "forecast": scoring.forecast_tiers,
    "forecast-per-market": scoring.forecast_market_tiers,
    "merge-loads": incremental.merge_loads,
    "stream-clean": order_lines.start_cleaning,
    "stream-order-totals": order_lines.start_order_totals,
    "stream-monthly-revenue": order_lines.start_monthly_revenue,
    "stream-segments": segments.start_customer_segments,
    "stream-workbooks": workbooks.start_workbook_upserts,
    "watch-workbooks": workbooks.start_watching_workbooks,
    "stream-score": requests.start_scoring,
}


def _parse_named_settings(text: str) -> tuple[str, Settings]:
    name, _, settings = text.rpartition("=")
    return name or settings, Settings.parse(settings)


_PERIOD_OPTION = {"type": Period.parse, "metavar": "START/END"}
_OPTIONS = {
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {
        "help": "the folder with order_lines.parquet and the other input tables"
    },
    "source": {"help": "the input file, folder or glob"},
    "file_format": {
        "choices": ["parquet", "orc", "csv", "json"],
        "help": "the format of the files",
    },
    "output": {"help": "the folder that gets the job's tables"},
    "checkpoint": {"help": "the stream's own folder, from which it resumes"},
    "model_folder": {"help": "the folder of the saved model"},
    "centres": {"help": "a stored table of cluster centres"},
    "key": {"choices": ["customer_id", "order_id"], "help": "what is analysed"},
    "market": {"help": "only this market, spelt exactly"},
    "markets": {"nargs": "+", "help": "the markets, spelt exactly"},
    "feature_period": {
        **_PERIOD_OPTION,
        "help": "the period that the features describe, END excluded; else all history",
    },
    "label_period": {
        **_PERIOD_OPTION,
        "help": "the period whose revenue is the lifetime value, END excluded",
    },
    "period": {
        **_PERIOD_OPTION,
        "help": "the period of the orders to use, END excluded",
    },
    "months": {
        **_PERIOD_OPTION,
        "help": "rewrite only these whole months, END excluded",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the dates as of which to report",
    },
    "cutoffs": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the dates that part features from labels",
    },
    "settings": {
        "type": Settings.parse,
        "metavar": "R,F,M/MID,HIGH/TIERS",
        "help": "clusters per measure, segment thresholds and number of tiers (default: %(default)s)",
    },
    "named_settings": {
        "type": _parse_named_settings,
        "nargs": "+",
        "metavar": "NAME=R,F,M/MID,HIGH/TIERS",
    },
    "loaded_at": {
        "type": datetime.fromisoformat,
        "help": "the time of this load, to be repeated on a rerun; else now",
    },
    "model_version": {"help": "the name of the model's version; else the newest"},
    "loaded_before": {
        "type": date.fromisoformat,
        "help": "use only the lines loaded before this date",
    },
    "loaded_until": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "the last load time of each batch",
    },
    "model_name": {
        "choices": list(MODELS),
        "help": "the kind of model (default: %(default)s)",
    },
    "export_format": {
        "choices": list(ingestion.EXPORT_PARSERS),
        "help": "which exports to load",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on an unreadable time instead of setting the row aside",
    },
    "xlsx_files": {
        "action": "store_true",
        "help": "the source is a folder of .xlsx files, not a table of them",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="tiercast", description="Customer segmentation and lifetime-value jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "pace":
        subparser.add_argument(
            "--interval",
            help="keep running, with a batch every e.g. '1 minute'; else stop when done",
        )
        subparser.add_argument(
            "--max-files", type=int, help="the most files in one batch"
        )
        return
    option_kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **option_kwargs,
        **_OPTIONS[parameter.name],
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job, awaiting termination if it starts a streaming query."""
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("job")
    if "interval" in arguments:
        arguments["pace"] = MicroBatchConfig(
            arguments.pop("interval"), arguments.pop("max_files")
        )
    result = JOBS[name](
        spark or session_builder(f"tiercast {name}").getOrCreate(), **arguments
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()

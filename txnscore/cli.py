"""Run a job that reads from an input path and writes to an output directory."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from textwrap import TextWrapper

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnscore.models.learners import LEARNERS
from txnscore.models.registry import PRODUCTION, ModelNotFoundError, ModelRegistry
from txnscore.models.store import ModelStore
from txnscore.operators.cleaning import apply_time_pattern
from txnscore.operators.clustering import N_CLUSTERS, SEED
from txnscore.operators.labels import with_row_ids
from txnscore.plans import scoring, training_set
from txnscore.plans.backtest import run_backtest
from txnscore.plans.chain import run_pipeline
from txnscore.plans.cleaning import run_bulk_cleaning, run_cleaning, run_file_check
from txnscore.plans.customer_table import CustomerTable
from txnscore.plans.drift import run_drift_report
from txnscore.plans.exploration import run_exploration
from txnscore.plans.features import run_features, run_workbook_features
from txnscore.plans.training import run_training
from txnscore.queries.catalog import get_all_queries
from txnscore.schema import DELIVERY_TYPES, FEED_TYPES, REQUEST_TYPES, ROW_ID_COL
from txnscore.scratch import cleanup_scratch_dir, materialize
from txnscore.session import build_session
from txnscore.sources.locations import (
    detect_format,
    read_delivered_files,
    read_requests,
    read_rows,
)
from txnscore.sources.run_table import RunTable
from txnscore.sources.tables import read_stream, write_table
from txnscore.streaming import requests, transactions

log = logging.getLogger(__name__)


def check_files(spark: SparkSession, args: Namespace) -> None:
    """Report which input CSV files or workbooks would be rejected, and infer their column types."""
    run_file_check(
        read_delivered_files(spark, args.input), args.output, args.time_pattern
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw CSV files."""
    run_cleaning(
        read_delivered_files(spark, args.input),
        args.output,
        _input_types(args),
        args.time_pattern,
    )


def clean_bulk(spark: SparkSession, args: Namespace) -> None:
    """Clean one table of any size: Parquet, or CSV files with a common header. An invalid timestamp fails the job."""
    run_bulk_cleaning(_read_input_rows(spark, args), args.output, args.time_pattern)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Profile transactions and write summary tables for charting."""
    run_exploration(_read_transactions(spark, args), args.output)


def features(spark: SparkSession, args: Namespace) -> None:
    """Add calendar, customer and RFM features to transactions or workbooks, and write a feature report."""
    is_xlsx = detect_format(spark, args.input) == "xlsx"
    df = (
        read_delivered_files(spark, args.input)
        if is_xlsx
        else _read_input_rows(spark, args)
    )
    if "xlsx_bytes" in df.columns:
        run_workbook_features(
            df, args.output, _input_types(args), args.snapshot, args.time_pattern
        )
    else:
        run_features(df, args.output, args.snapshot, args.time_pattern)


def label(spark: SparkSession, args: Namespace) -> None:
    """Cluster customers on RFM and flag the least engaged cluster as high risk."""
    df = _read_transactions(spark, args)
    training_set.run_labelling(
        df, args.output, args.clusters, args.reproducible, args.snapshot, args.seed
    )


def build_training_set(spark: SparkSession, args: Namespace) -> None:
    """Add features and a label to every transaction, using proxy labels from clustering if none are supplied."""
    df = _read_transactions(spark, args)
    if args.labels:
        training_set.run_training_frame(
            df, read_rows(spark, args.labels), args.output, args.snapshot
        )
    else:
        training_set.run_training_set(
            df, args.output, args.clusters, args.snapshot, args.seed
        )


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Build the training set as of a past snapshot, and compare the proxy label with later customer activity."""
    run_backtest(
        _read_transactions(spark, args),
        args.output,
        args.snapshot,
        args.clusters,
        args.seed,
    )


def preprocess(spark: SparkSession, args: Namespace) -> None:
    """Fit imputation, scaling and one-hot encoding on transaction features."""
    training_set.run_preprocessing(_read_transactions(spark, args), args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Tune, evaluate and store a model from labelled feature rows."""
    df = _read_input_rows(spark, args)
    if ROW_ID_COL not in df.columns:
        df = materialize(with_row_ids(df))
    learner = LEARNERS[args.model_type]
    run_training(
        df,
        replace(learner, features=df.columns) if args.all_columns else learner,
        args.output,
    )


def promote(spark: SparkSession, args: Namespace) -> None:
    """Promote a stored model version to a stage. Scoring uses the Production version."""
    ModelStore(spark, args.store).promote(args.name, args.version, args.stage)


def record_runs(spark: SparkSession, args: Namespace) -> None:
    """Record externally reported training runs in a results table."""
    RunTable(spark, args.output).record_reported(read_rows(spark, args.input))


def score_requests(spark: SparkSession, args: Namespace) -> None:
    """Validate and score requests that contain a customer's transaction history as JSON."""
    requests_df = read_requests(spark, args.input)
    model_source = _load_model_source(spark, args)
    scoring.run_request_scoring(
        requests_df, model_source, args.model_name, args.output, args.aligned
    )


def explain(spark: SparkSession, args: Namespace) -> None:
    """Rank the contributing factors for each request flagged by the production model."""
    scoring.run_explanation(
        read_requests(spark, args.input),
        _load_model_source(spark, args),
        args.model_name,
        args.output,
    )


def drift(spark: SparkSession, args: Namespace) -> None:
    """Measure transaction feature drift against a training file."""
    run_drift_report(
        read_rows(spark, args.training_file),
        _read_transactions(spark, args),
        args.output,
    )


def score_customers(spark: SparkSession, args: Namespace) -> None:
    """Score every customer from their transactions."""
    scoring.run_customer_scoring(
        _read_transactions(spark, args),
        _load_model_source(spark, args),
        args.model_name,
        args.output,
    )


def merge_load(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load of transactions into the customer feature table."""
    CustomerTable(spark, args.output).merge_load(
        _read_transactions(spark, args), args.load_name
    )


def chain(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from raw CSV files to customer scores, resuming where an earlier run stopped."""
    files_df = read_delivered_files(spark, args.input)
    run_pipeline(
        files_df, args.output, types=_input_types(args), time_pattern=args.time_pattern
    )


def stream_cleaning(spark: SparkSession, args: Namespace) -> None:
    """Clean a stream of transactions."""
    transactions.start_cleaning(
        _read_input_stream(spark, args, FEED_TYPES), args.output, args.interval
    ).awaitTermination()


def stream_rfm(spark: SparkSession, args: Namespace) -> None:
    """Update each customer's RFM features from a stream of transactions."""
    transactions.start_rfm(
        _read_input_stream(spark, args, FEED_TYPES), args.output, args.interval
    ).awaitTermination()


def stream_scoring(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of requests."""
    _run_request_stream(requests.start_scoring, spark, args)


def stream_monitoring(spark: SparkSession, args: Namespace) -> None:
    """Count received, rejected and flagged requests per hour."""
    _run_request_stream(requests.start_monitoring, spark, args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables, and write a Parquet table named after the query."""
    write_table(
        get_all_queries()[args.query](spark, args.input), args.output, args.query
    )


ARGUMENTS = {
    "query": {
        "choices": list(get_all_queries()),
        "metavar": "query",
        "help": "one of the queries below",
    },
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder to write into"},
    "store": {"help": "the 'models' folder of a training job"},
    "name": {"help": "name of the model"},
    "version": {"type": int, "help": "version of the model"},
    "training_file": {
        "help": "the labelled feature rows that the model was trained on"
    },
    "snapshot": {
        "type": datetime.fromisoformat,
        "help": "the moment that divides history from what came later",
    },
    "--snapshot": {
        "type": datetime.fromisoformat,
        "help": "measure recency then (default: a day after the last row)",
    },
    "--seed": {
        "type": int,
        "default": SEED,
        "help": "seed of the clustering (default: %(default)s)",
    },
    "--time-pattern": {
        "help": "Spark datetime pattern of the times, e.g. 'MM/dd/yyyy HH:mm' (default: ISO text)"
    },
    "--stage": {"default": PRODUCTION, "help": "default: %(default)s"},
    "--text-countries": {
        "action": "store_true",
        "help": "delivered files code countries with letters, not numbers",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no field holds a line break, so CSV files can be split",
    },
    "--clusters": {
        "type": int,
        "default": N_CLUSTERS,
        "help": "number of clusters (default: %(default)s)",
    },
    "--reproducible": {
        "action": "store_true",
        "help": "start from fixed customers instead of random ones",
    },
    "--labels": {"help": "table of customer_id and is_high_risk"},
    "--model-type": {
        "choices": list(LEARNERS),
        "default": scoring.DEFAULT_MODEL,
        "help": "default: %(default)s",
    },
    "--all-columns": {
        "action": "store_true",
        "help": "use every column but row_id, customer_id and the label",
    },
    "--store": {"help": "load the model from the 'models' folder of a training job"},
    "--registry": {"help": "load the model from a Parquet table of published models"},
    "--model-name": {"default": scoring.DEFAULT_MODEL, "help": "default: %(default)s"},
    "--aligned": {
        "action": "store_true",
        "help": "compute recency and deviation as training does",
    },
    "--load-name": {
        "required": True,
        "help": "name by which a repeated load is recognised",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, e.g. '30 seconds' (default: catch up and stop)"
    },
    "--forget-after": {
        "help": "recognise a repeated request for this long, e.g. '30 days' (default: for good)"
    },
    "--batch-bytes": {
        "type": int,
        "help": "take about this much input per batch (default: all that has arrived)",
    },
}

_PATH_ARGS = ("input", "output")
_FILE_ARGS = (*_PATH_ARGS, "--time-pattern")
_FEED_ARGS = (*_FILE_ARGS, "--single-line")
_CLUSTERING_ARGS = ("--clusters", "--seed")
_MODEL_ARGS = ("--store", "--registry", "--model-name")
_STREAMING_ARGS = ("--interval", "--batch-bytes")

COMMANDS = {
    check_files: _FILE_ARGS,
    clean: (*_FILE_ARGS, "--text-countries"),
    clean_bulk: _FEED_ARGS,
    explore: _FEED_ARGS,
    features: (*_FEED_ARGS, "--text-countries", "--snapshot"),
    label: (*_FEED_ARGS, *_CLUSTERING_ARGS, "--snapshot", "--reproducible"),
    build_training_set: (*_FEED_ARGS, *_CLUSTERING_ARGS, "--snapshot", "--labels"),
    backtest: (*_FEED_ARGS, "snapshot", *_CLUSTERING_ARGS),
    preprocess: _FEED_ARGS,
    train: (*_PATH_ARGS, "--single-line", "--model-type", "--all-columns"),
    promote: ("store", "name", "version", "--stage"),
    record_runs: _PATH_ARGS,
    score_requests: (*_PATH_ARGS, *_MODEL_ARGS, "--aligned"),
    explain: (*_PATH_ARGS, *_MODEL_ARGS),
    drift: ("training_file", *_FEED_ARGS),
    score_customers: (*_FEED_ARGS, *_MODEL_ARGS),
    merge_load: (*_FEED_ARGS, "--load-name"),
    chain: (*_FILE_ARGS, "--text-countries"),
    stream_cleaning: (*_PATH_ARGS, *_STREAMING_ARGS),
    stream_rfm: (*_PATH_ARGS, *_STREAMING_ARGS),
    stream_scoring: (
        *_PATH_ARGS,
        *_MODEL_ARGS,
        "--aligned",
        "--forget-after",
        *_STREAMING_ARGS,
    ),
    stream_monitoring: (
        *_PATH_ARGS,
        *_MODEL_ARGS,
        "--aligned",
        "--forget-after",
        *_STREAMING_ARGS,
    ),
    query: ("query", *_PATH_ARGS),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. The result's ``command`` attribute is the subcommand handler."""
    parser = argparse.ArgumentParser(prog="txnscore", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, or all local cores)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        if command is query:
            subparser.epilog, subparser.formatter_class = (
                _format_query_list(),
                argparse.RawDescriptionHelpFormatter,
            )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("txnscore").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        try:
            args.command(spark, args)
        except (ValueError, FileNotFoundError, ModelNotFoundError) as error:
            log.error("%s", error)
            return 1
        finally:
            cleanup_scratch_dir(spark)
    return 0


def _read_input_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_rows(spark, args.input, not args.single_line)


def _read_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    return apply_time_pattern(_read_input_rows(spark, args), args.time_pattern)


def _input_types(args: Namespace) -> dict[str, str]:
    return DELIVERY_TYPES | ({"country_code": "string"} if args.text_countries else {})


def _read_input_stream(
    spark: SparkSession, args: Namespace, column_types: dict[str, str]
) -> DataFrame:
    return read_stream(spark, args.input, column_types, args.batch_bytes)


def _load_model_source(spark: SparkSession, args: Namespace) -> scoring.ModelSource:
    if bool(args.store) == bool(args.registry):
        raise ValueError("Say where the model is, with either --store or --registry")
    return (
        ModelStore(spark, args.store)
        if args.store
        else ModelRegistry(spark.read.parquet(args.registry))
    )


def _run_request_stream(
    start_query: Callable[..., StreamingQuery], spark: SparkSession, args: Namespace
) -> None:
    stream_df = _read_input_stream(spark, args, REQUEST_TYPES)
    model = _load_model_source(spark, args).load(args.model_name)
    start_query(
        stream_df, model, args.output, args.interval, args.aligned, args.forget_after
    ).awaitTermination()


def _format_query_list() -> str:
    wrapper = TextWrapper(100, initial_indent="  ", subsequent_indent="      ")
    return "\n".join(
        [
            "queries:",
            *(
                wrapper.fill(f"{name}: {query_fn.__doc__}")
                for name, query_fn in get_all_queries().items()
            ),
        ]
    )

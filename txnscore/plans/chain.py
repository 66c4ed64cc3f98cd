"""Resumable end-to-end pipeline, from input CSV files to a risk score for every customer."""

import hashlib
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.risk import PUBLISHED_DECIMALS
from txnscore.models.learners import STANDARD_FOREST, Learner
from txnscore.models.store import ModelStore
from txnscore.plans.cleaning import run_cleaning
from txnscore.plans.training import MODELS_FOLDER, run_training
from txnscore.plans.training_set import run_training_set
from txnscore.schema import (
    CUSTOMER_COL,
    DELIVERY_TYPES,
    LABEL_COL,
    RFM_COLUMNS,
    TIME_COL,
)
from txnscore.sources.tables import write_table
from txnscore.storage import (
    exists,
    join_path,
    list_names,
    write_text_atomically,
    read_text,
)

log = logging.getLogger(__name__)

_RECORD_KEYS = ("file_id", "row_no")


def run_pipeline(
    csv_files: DataFrame,
    output_folder: str,
    learner: Learner = STANDARD_FOREST,
    types: Mapping[str, str] = DELIVERY_TYPES,
    time_pattern: str | None = None,
) -> DataFrame:
    """Clean, label, train and score. Return ``customer_scores``: RFM, cluster, proxy label and probability.

    Stages exchange data only through the output folder, and each writes a completion marker in ``finished``. A rerun
    with the same input files and settings resumes after the last completed stage. Otherwise, all stages run again.
    """
    spark = csv_files.sparkSession
    settings = (
        learner.name,
        learner.candidates,
        learner.features,
        learner.seed,
        dict(types),
        time_pattern,
    )
    run_id = _resolve_run_id(csv_files, settings, output_folder)
    marker_folder = join_path(output_folder, "finished", run_id)

    def read_output(name: str) -> DataFrame:
        return spark.read.parquet(join_path(output_folder, name))

    def clean() -> None:
        write_table(
            run_cleaning(csv_files, output_folder, types, time_pattern),
            output_folder,
            "transactions",
        )

    def label() -> None:
        run_training_set(read_output("transactions"), output_folder)

    def train() -> str:
        return str(
            run_training(
                read_output("training_set"),
                learner,
                output_folder,
                _RECORD_KEYS,
                run_id,
            ).model.version
        )

    def score(version: int) -> None:
        model = ModelStore(spark, join_path(output_folder, MODELS_FOLDER)).load(
            learner.name, version
        )
        probability = F.round("probability", PUBLISHED_DECIMALS).alias(
            "risk_probability"
        )
        scores = model.predict(_get_latest_records(read_output("training_set")))
        write_table(
            scores.select(
                CUSTOMER_COL, *RFM_COLUMNS, "cluster_id", LABEL_COL, probability
            ),
            output_folder,
            "customer_scores",
        )

    _run_stage_once(spark, marker_folder, "clean", clean)
    _run_stage_once(spark, marker_folder, "label", label)
    version = int(_run_stage_once(spark, marker_folder, "train", train))
    _run_stage_once(spark, marker_folder, "score", lambda: score(version))
    return read_output("customer_scores")


def _resolve_run_id(csv_files: DataFrame, settings: tuple, output_folder: str) -> str:
    """Return a run ID (sequence number and input hash). Runs overwrite the outputs, so only the latest can resume."""
    spark = csv_files.sparkSession
    runs_folder = join_path(output_folder, "finished")
    fingerprint = csv_files.agg(
        F.count("*"), F.sum(F.xxhash64("file_id", "csv_text").cast("decimal(38)"))
    ).first()
    digest = hashlib.sha256(repr((*fingerprint, *settings)).encode()).hexdigest()[:32]
    run_ids = [name for name in list_names(spark, runs_folder) if name[0].isdigit()]
    if run_ids and run_ids[-1].endswith(digest):
        return run_ids[-1]
    run_id = f"{len(run_ids):06d}-{digest}"
    write_text_atomically(spark, join_path(runs_folder, run_id, "start"))
    return run_id


def _run_stage_once(
    spark: SparkSession,
    marker_folder: str,
    stage: str,
    stage_fn: Callable[[], str | None],
) -> str:
    """Run a stage unless it has already completed, and return the result stored in its marker file."""
    marker_path = join_path(marker_folder, stage)
    if exists(spark, marker_path):
        log.info("Stage %s finished in an earlier run and is skipped", stage)
    else:
        write_text_atomically(spark, marker_path, stage_fn() or "")
    return read_text(spark, marker_path)


def _get_latest_records(training_set: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("*"), F.struct(TIME_COL, *_RECORD_KEYS)).alias("latest")
    return (
        training_set.filter(F.col(CUSTOMER_COL).isNotNull())
        .groupBy(CUSTOMER_COL)
        .agg(latest)
        .select("latest.*")
    )

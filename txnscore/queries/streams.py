"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.models.registry import ModelRegistry
from txnscore.models.risk_model import RiskModel
from txnscore.plans.scoring import DEFAULT_MODEL
from txnscore.schema import FEED_TYPES, REQUEST_TYPES
from txnscore.scratch import new_scratch_path
from txnscore.sources.tables import read_stream, read_table, get_table_path
from txnscore.streaming import requests, transactions


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream and return the cleaned transactions with calendar features."""
    output_dir = new_scratch_path(spark, "cleaning-stream")
    transactions.start_cleaning(
        _read_transaction_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return transactions.read_cleaned(spark, output_dir)


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the RFM stream and return each customer's current RFM."""
    output_dir = new_scratch_path(spark, "rfm-stream")
    transactions.start_rfm(
        _read_transaction_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return transactions.read_rfm(spark, output_dir)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream with the production model and return its responses."""
    output_dir = new_scratch_path(spark, "scoring-stream")
    requests.start_scoring(
        _read_request_stream(spark, data_dir),
        _load_production_model(spark, data_dir),
        output_dir,
    ).awaitTermination()
    return requests.read_responses(spark, output_dir)


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of received, rejected and flagged requests, with their mean risk."""
    output_dir = new_scratch_path(spark, "monitoring-stream")
    requests.start_monitoring(
        _read_request_stream(spark, data_dir),
        _load_production_model(spark, data_dir),
        output_dir,
    ).awaitTermination()
    return requests.read_hourly_outcomes(spark, output_dir)


def _read_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, get_table_path(data_dir, "raw_transactions"), FEED_TYPES)


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, get_table_path(data_dir, "scoring_requests"), REQUEST_TYPES
    )


def _load_production_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return ModelRegistry(read_table(spark, data_dir, "model_registry")).load(
        DEFAULT_MODEL
    )

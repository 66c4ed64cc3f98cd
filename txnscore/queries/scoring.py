"""Queries that score requests, feature rows and customers with stored models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.risk import is_flagged
from txnscore.models.learners import LEARNERS, LOGISTIC_REGRESSION
from txnscore.models.registry import PRODUCTION, ModelRegistry
from txnscore.models.risk_model import predict_with_models
from txnscore.models.store import ModelStore
from txnscore.operators.copies import deduplicate
from txnscore.operators.histories import flatten_histories
from txnscore.plans import scoring
from txnscore.plans.chain import run_pipeline
from txnscore.plans.training import MODELS_FOLDER, run_training
from txnscore.schema import MODEL_FEATURES, ROW_ID_COL
from txnscore.scratch import new_scratch_path
from txnscore.sources.requests import parse_requests
from txnscore.sources.tables import read_table
from txnscore.storage import join_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request and report any rejection reason. Write valid and invalid requests separately."""
    return scoring.run_request_validation(
        _read_requests(spark, data_dir), new_scratch_path(spark, "validation")
    )


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid requests and flatten each to one typed row per transaction, in the order sent."""
    valid_requests = parse_requests(_read_requests(spark, data_dir)).filter("accepted")
    return flatten_histories(deduplicate(valid_requests, "request_id"))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the single feature row used to score each valid request."""
    features_df = scoring.build_distinct_request_features(
        _read_requests(spark, data_dir)
    )
    return features_df.filter("accepted").select("request_id", *MODEL_FEATURES)


def score_requests(
    spark: SparkSession, data_dir: str, model_name: str = scoring.DEFAULT_MODEL
) -> DataFrame:
    """Run the scoring job and return the production model's probability and decision for each valid request."""
    requests = _read_requests(spark, data_dir)
    registry = _load_registry(spark, data_dir)
    return scoring.run_request_scoring(
        requests, registry, model_name, new_scratch_path(spark, "scoring")
    )


def explain_risk_decisions(
    spark: SparkSession, data_dir: str, model_name: str = scoring.DEFAULT_MODEL
) -> DataFrame:
    """Run the explanation job and return the feature contributions and ranked reasons for each flagged request."""
    requests = _read_requests(spark, data_dir)
    registry = _load_registry(spark, data_dir)
    explanations = scoring.run_explanation(
        requests, registry, model_name, new_scratch_path(spark, "explanations")
    )
    return explanations.drop("model_name", "model_version")


def train_promote_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and promote a logistic regression model, then score requests using the training feature definitions."""
    output_folder = new_scratch_path(spark, "release")
    learner = replace(LOGISTIC_REGRESSION, candidates=[{"C": 1}])
    model = run_training(
        read_table(spark, data_dir, "model_ready"), learner, output_folder
    ).model
    store = ModelStore(spark, join_path(output_folder, MODELS_FOLDER))
    store.promote(model.name, model.version)
    return scoring.run_request_scoring(
        _read_requests(spark, data_dir), store, model.name, output_folder, aligned=True
    )


def serving_skew(
    spark: SparkSession, data_dir: str, model_name: str = scoring.DEFAULT_MODEL
) -> DataFrame:
    """Measure training-serving skew as the change in each request's score under the training feature definitions."""
    return scoring.compute_serving_skew(
        _read_requests(spark, data_dir),
        _load_registry(spark, data_dir).load(model_name),
    )


def score_customers(
    spark: SparkSession, data_dir: str, model_name: str = scoring.DEFAULT_MODEL
) -> DataFrame:
    """Return the production model's probability and decision for each customer in the transaction feed."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    registry = _load_registry(spark, data_dir)
    return scoring.run_customer_scoring(
        transactions, registry, model_name, new_scratch_path(spark, "customer-scores")
    )


def apply_preprocessor(
    spark: SparkSession, data_dir: str, model_name: str = scoring.DEFAULT_MODEL
) -> DataFrame:
    """Encode the training data with the production model's preprocessor, in long format (one row per feature)."""
    preprocessor = _load_registry(spark, data_dir).load(model_name).preprocessor
    return preprocessor.encode_long(
        read_table(spark, data_dir, "model_ready"), [ROW_ID_COL]
    )


def predict_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class and probability of every training row with each production model."""
    models = list(
        _load_registry(spark, data_dir).load_all(PRODUCTION, expected=LEARNERS).values()
    )
    return predict_with_models(
        read_table(spark, data_dir, "model_ready"), models, [ROW_ID_COL]
    ).select(
        F.get(F.lit([model.name for model in models]), "model_no").alias("model_name"),
        ROW_ID_COL,
        F.get(F.lit([model.version for model in models]), "model_no").alias(
            "model_version"
        ),
        "probability",
        is_flagged("probability").cast("int").alias("predicted"),
    )


def files_to_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the input CSV files: cleaning, labelling, training and customer scoring."""
    return run_pipeline(
        read_table(spark, data_dir, "csv_files"), new_scratch_path(spark, "chain")
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def _load_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    return ModelRegistry(read_table(spark, data_dir, "model_registry"))

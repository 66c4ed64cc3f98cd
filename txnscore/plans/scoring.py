"""Scoring jobs for requests that include their own transaction history, and for the entire customer base."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.risk import decision_columns, is_flagged
from txnscore.models.registry import ModelRegistry
from txnscore.models.risk_model import RiskModel, predict_with_models
from txnscore.models.store import ModelStore
from txnscore.operators.copies import deduplicate
from txnscore.operators.customers import build_scoring_features
from txnscore.operators.histories import align_with_training, with_request_features
from txnscore.operators.metrics import METRICS, RATES, evaluate
from txnscore.schema import CUSTOMER_COL, LABEL_COL, MODEL_FEATURES
from txnscore.scratch import materialize
from txnscore.session import create_local_table
from txnscore.sizing import spread
from txnscore.sources.requests import parse_requests
from txnscore.sources.tables import write_table, write_tables

ModelSource = ModelRegistry | ModelStore

DEFAULT_MODEL = "random_forest"
REJECT_COLUMNS = ("request_id", "received_at", "reason", "request_body")

# Probability changes below this threshold are treated as rounding noise.
MIN_FEATURE_EFFECT = 1e-9


def build_distinct_request_features(
    requests: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Validate batch or streaming requests and build one feature row per distinct request.

    To minimize the shuffle, deduplication runs after feature extraction and only rejected requests keep their body.
    """
    features_df = with_request_features(parse_requests(requests))
    rejected_body = F.when(~F.col("accepted"), F.col("request_body"))
    return deduplicate(
        features_df.withColumn("request_body", rejected_body),
        "request_id",
        watermark_delay,
    )


def compute_request_outcomes(
    requests: DataFrame,
    model: RiskModel,
    aligned: bool = False,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Return the unrounded ``probability`` or the rejection reason for each distinct batch or streaming request.

    With ``aligned``, recency and standard deviation are computed as in training; see ``align_with_training``.
    ``watermark_delay`` is passed to ``deduplicate``.
    """
    features_df = build_distinct_request_features(requests, watermark_delay)
    return model.predict(
        align_with_training(features_df) if aligned else features_df
    ).select(
        *REJECT_COLUMNS,
        F.lit(model.version).cast("int").alias("model_version"),
        F.when(F.col("accepted"), F.col("probability")).alias("probability"),
        "accepted",
    )


def select_responses(outcomes: DataFrame) -> DataFrame:
    """Select the responses to accepted requests from the output of ``compute_request_outcomes``."""
    accepted_df = outcomes.filter("accepted")
    return accepted_df.select(
        "request_id", "received_at", "model_version", *decision_columns("probability")
    )


def select_rejects(outcomes: DataFrame) -> DataFrame:
    """Select rejected requests, with their reason and body, from the output of ``compute_request_outcomes``."""
    return outcomes.filter("NOT accepted").select(*REJECT_COLUMNS)


def run_request_scoring(
    requests: DataFrame,
    model_source: ModelSource,
    model_name: str,
    output_folder: str,
    aligned: bool = False,
) -> DataFrame:
    """Score requests with the named production model. Write ``responses`` and ``rejects`` as Parquet."""
    outcomes = materialize(
        compute_request_outcomes(requests, model_source.load(model_name), aligned)
    )
    write_tables(
        {"responses": select_responses(outcomes), "rejects": select_rejects(outcomes)},
        output_folder,
    )
    return outcomes.select("request_id", "accepted", *decision_columns("probability"))


def run_explanation(
    requests: DataFrame, model_source: ModelSource, model_name: str, output_folder: str
) -> DataFrame:
    """Explain each flagged request using leave-one-out feature ablation. Write ``explanations`` as Parquet.

    A feature counts as a reason if removing it lowers the probability. ``reason_rank`` 1 marks the largest decrease.
    """
    model = model_source.load(model_name)
    keys = ["request_id", "received_at"]
    scored_df = model.predict(
        build_distinct_request_features(requests).filter("accepted")
    )
    flagged_df = materialize(
        scored_df.select(*keys, *MODEL_FEATURES, "probability")
    ).filter(is_flagged("probability"))
    ablation_df = flagged_df.withColumn(
        "feature", F.explode(F.lit(list(MODEL_FEATURES)))
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("probability_without", "feature")
    )
    explanations_df = model.predict(
        ablation_df, "probability_without", without=F.col("feature")
    ).select(
        "request_id",
        "feature",
        "probability",
        "probability_without",
        F.when(
            F.col("probability") - F.col("probability_without") > MIN_FEATURE_EFFECT,
            rank,
        ).alias("reason_rank"),
        F.lit(model.name).alias("model_name"),
        F.lit(model.version).alias("model_version"),
    )
    return write_table(explanations_df, output_folder, "explanations")


def run_request_validation(requests: DataFrame, output_folder: str) -> DataFrame:
    """Validate distinct requests, write ``accepted`` and ``rejects`` as Parquet, and return each validation result."""
    validated_df = materialize(
        deduplicate(parse_requests(requests).drop("entries"), "request_id")
    )
    accepted_df = validated_df.filter("accepted").select(*requests.columns)
    write_tables(
        {"accepted": accepted_df, "rejects": select_rejects(validated_df)},
        output_folder,
    )
    return validated_df.select("request_id", "accepted", "reason")


def run_customer_scoring(
    transactions: DataFrame,
    model_source: ModelSource,
    model_name: str,
    output_folder: str,
) -> DataFrame:
    """Score every customer on their full history with the production model. Write ``customer_scores`` as Parquet."""
    scored_df = model_source.load(model_name).predict(
        build_scoring_features(transactions)
    )
    return write_table(
        scored_df.select(CUSTOMER_COL, *decision_columns("probability")),
        output_folder,
        "customer_scores",
    )


def compute_serving_skew(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Measure training-serving skew by scoring each accepted request with both sets of feature definitions."""
    served_df = model.predict(
        build_distinct_request_features(requests).filter("accepted"),
        "probability_served",
    )
    return model.predict(align_with_training(served_df), "probability_aligned").select(
        "request_id",
        F.col("recency").alias("true_recency"),
        "probability_served",
        "probability_aligned",
        (is_flagged("probability_served") != is_flagged("probability_aligned")).alias(
            "decision_changed"
        ),
    )


def compare_models(
    labelled_df: DataFrame, models: Mapping[int, RiskModel]
) -> DataFrame:
    """Evaluate several models, keyed by ID, on the same labelled rows in one scan."""
    metadata_df = create_local_table(
        labelled_df.sparkSession,
        [
            (i, model_id, model.name, model.version, model.stage)
            for i, (model_id, model) in enumerate(models.items())
        ],
        "model_no int, model_id bigint, model_name string, model_version int, stage string",
    )
    metrics_df = evaluate(
        predict_with_models(spread(labelled_df), list(models.values()), [LABEL_COL]),
        ["model_no"],
    )
    n_rows = (F.col("n_positive") + F.col("n_negative")).alias("n_rows")
    comparison_df = metadata_df.join(metrics_df, "model_no", "left").select(
        *metadata_df.columns[1:], n_rows, *METRICS
    )
    return comparison_df.fillna(0, ["n_rows", *RATES])

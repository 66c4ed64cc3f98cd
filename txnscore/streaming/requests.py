"""Streaming jobs that score requests and aggregate hourly monitoring metrics.

Both use the same expressions as the batch job. They keep request IDs in state to deduplicate requests, however late
a duplicate arrives. ``forget_after`` bounds that state (see ``deduplicate``); whether to use it must be decided when
a stream first starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnscore.functions.risk import decision_columns, is_flagged
from txnscore.functions.times import hour_start
from txnscore.models.risk_model import RiskModel
from txnscore.plans.scoring import (
    select_rejects,
    compute_request_outcomes,
    select_responses,
)
from txnscore.schema import REQUEST_TYPES
from txnscore.streaming.sinks import (
    read_append_sink,
    read_upsert_sink,
    start_append_sink,
    start_upsert_sink,
)

_OUTCOME_TYPES = REQUEST_TYPES | {
    "reason": "string",
    "model_version": "int",
    "probability": "double",
    "accepted": "boolean",
}
_HOURLY_TYPES = {
    "hour_start": "timestamp_ntz",
    "n_requests": "bigint",
    "n_rejected": "bigint",
    "n_high_risk": "bigint",
    "mean_probability": "double",
}


def start_scoring(
    requests: DataFrame,
    model: RiskModel,
    output_folder: str,
    interval: str | None = None,
    aligned: bool = False,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start or resume scoring requests. Invalid requests are recorded without failing the query."""
    outcomes_df = compute_request_outcomes(requests, model, aligned, forget_after)
    return start_append_sink(
        outcomes_df.select("*", *decision_columns("probability")),
        output_folder,
        "accepted",
        interval,
    )


def read_responses(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the scoring responses committed so far."""
    return select_responses(read_append_sink(spark, output_folder, _OUTCOME_TYPES))


def read_rejects(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the requests rejected so far, each with its rejection reason and body."""
    return select_rejects(read_append_sink(spark, output_folder, _OUTCOME_TYPES))


def start_monitoring(
    requests: DataFrame,
    model: RiskModel,
    output_folder: str,
    interval: str | None = None,
    aligned: bool = False,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start or resume counting total, rejected and high-risk requests per hour of ``received_at``."""
    outcomes_df = compute_request_outcomes(requests, model, aligned, forget_after)
    hourly_df = outcomes_df.groupBy(hour_start("received_at").alias("hour_start")).agg(
        F.count("*").alias("n_requests"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.count_if(is_flagged("probability")).alias("n_high_risk"),
        F.avg("probability").alias("mean_probability"),
    )
    return start_upsert_sink(hourly_df, output_folder, ["hour_start"], interval)


def read_hourly_outcomes(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the current hourly metrics."""
    return read_upsert_sink(spark, output_folder, _HOURLY_TYPES, ["hour_start"])

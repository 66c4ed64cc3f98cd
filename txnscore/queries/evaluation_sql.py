"""DuckDB reference SQL for the evaluation and training run reports."""

from txnscore.operators.metrics import RATES
from txnscore.operators.runs import METRIC_NAMES, PARAMETER_NAMES
from txnscore.queries.scoring_sql import prediction_ctes_sql
from txnscore.queries.shared_sql import finite_or_null_sql

_VALID_SCORES_CTE = "scores AS (SELECT * FROM holdout_scores WHERE is_high_risk IS NOT NULL AND isfinite(probability))"


def _classification_metrics_sql(threshold: str) -> str:
    return f"""
    count(*) FILTER (is_high_risk = 1 AND probability > {threshold}) AS tp,
    count(*) FILTER (is_high_risk = 0 AND probability > {threshold}) AS fp,
    count(*) FILTER (is_high_risk = 0 AND probability <= {threshold}) AS tn,
    count(*) FILTER (is_high_risk = 1 AND probability <= {threshold}) AS fn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""


def _rank_sum_auc_sql(group_key: str) -> str:
    return f"""
    SELECT {group_key}, count(*) FILTER (is_high_risk = 1) AS n_positive, count(*) FILTER (is_high_risk = 0) AS n_negative,
           (sum(mid_rank * is_high_risk) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mid_rank
          FROM scores WINDOW ranking AS (PARTITION BY {group_key} ORDER BY probability))
    GROUP BY {group_key}"""


def _run_param_sql(name_expr: str) -> str:
    return f"list_filter(params, lambda entry: entry.param = {name_expr})[-1].setting"


def _run_metric_sql(name: str) -> str:
    return finite_or_null_sql(
        f"(list_filter(run_metrics, lambda entry: entry.metric = '{name}')[-1].score)"
    )


CLASSIFICATION_METRICS = f"WITH {_VALID_SCORES_CTE} SELECT evaluation_id, {_classification_metrics_sql('0.5')} FROM scores GROUP BY evaluation_id"

THRESHOLD_SWEEP = f"""
WITH {_VALID_SCORES_CTE}
SELECT evaluation_id, threshold_pct, {_classification_metrics_sql("threshold_pct / 100")}
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM scores)
GROUP BY evaluation_id, threshold_pct"""

ROC_AUC = f"WITH {_VALID_SCORES_CTE} {_rank_sum_auc_sql('evaluation_id')}"

STORED_MODEL_METRICS = f"""
WITH RECURSIVE {prediction_ctes_sql("model_ready", "row_id", "true")},
scores AS (SELECT model_id, is_high_risk, probability FROM predictions JOIN model_ready ON row_key = row_id)
SELECT model_id, model_name, model_version, stage, coalesce(n_positive + n_negative, 0) AS n_rows,
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in RATES)}, roc_auc
FROM models
LEFT JOIN (SELECT model_id, {_classification_metrics_sql("0.5")} FROM scores GROUP BY model_id) USING (model_id)
LEFT JOIN ({_rank_sum_auc_sql("model_id")}) USING (model_id)"""

RECORDED_RUNS = f"""
SELECT run_id, model_name, started_at,
       row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS model_version,
       {", ".join(f"{_run_param_sql(repr(name))} AS {column}" for column, name in PARAMETER_NAMES.items())},
       {", ".join(f"{_run_metric_sql(name)} AS {column}" for column, name in METRIC_NAMES.items())}
FROM (SELECT DISTINCT * FROM training_runs)"""

RUN_COMPARISON = f"""
WITH runs AS (
    SELECT run_id, model_name, started_at, {_run_metric_sql("roc_auc")} AS score,
           coalesce(array_to_string(list_transform(
               list_sort(list_distinct(list_transform(params, lambda entry: entry.param))),
               lambda chosen: chosen || '=' || {_run_param_sql("chosen")}), ','), '') AS settings
    FROM (SELECT DISTINCT * FROM training_runs))
SELECT model_name, settings, count(*) AS n_runs, count(score) AS n_scored, avg(score) AS mean_auc,
       max(score) AS best_auc,
       first(run_id ORDER BY score DESC, started_at, run_id) FILTER (score IS NOT NULL) AS best_run_id
FROM runs GROUP BY model_name, settings"""

"""Logistic regression that minimises ``C * summed log loss + squared weights / 2``, with an unpenalised intercept.

With this objective and unscaled indicator features, MLlib's solver needs 100 to 300 passes over the data for each
value of C. Newton's method needs about ten, shared across all values of C: tasks compute partial sums of the loss,
gradient and Hessian, Spark aggregates them, and each step solves one small linear system. The Hessian grows
quadratically with the number of features, so wide models fall back to MLlib.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.expressions import typed_literal, sql_double
from txnscore.models.batches import dense_blocks
from txnscore.models.preprocessor import Preprocessor
from txnscore.schema import LABEL_COL
from txnscore.scratch import cached
from txnscore.session import create_local_table

MAX_NEWTON_WIDTH = 500
MAX_NEWTON_PASSES = 200
MAX_MLLIB_PASSES = 2000

# Relative convergence tolerance: stop when another step would reduce the objective by less than this fraction.
TOLERANCE = 1e-10


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression model with one weight per feature slot."""

    intercept: float
    weights: np.ndarray

    def probability(self, preprocessor: Preprocessor) -> Column:
        """Return the class 1 probability for each encoded row."""
        numeric_columns = preprocessor.number_columns
        numeric_terms = [
            f"{sql_double(self.weights[slot.slot])} * {name}"
            for name, slot in numeric_columns.items()
        ]
        weights = typed_literal(self.weights.tolist(), "array<double>")
        zero = F.lit(0.0)
        categorical_terms = [
            F.coalesce(F.get(weights, name), zero)
            for name in preprocessor.category_columns
        ]
        margin = sum(
            categorical_terms,
            F.expr(" + ".join([sql_double(self.intercept), *numeric_terms])),
        )
        return 1 / (1 + F.exp(-margin))

    def terms(self, preprocessor: Preprocessor) -> DataFrame:
        """Return the weights by ``term``: ``intercept``, a numeric feature's name, or ``feature=category``."""
        weight = F.get(typed_literal(self.weights.tolist(), "array<double>"), "slot")
        weights_df = preprocessor.table.select(
            F.concat_ws("=", "feature", "category").alias("term"),
            weight.alias("weight"),
        )
        intercept_df = create_local_table(
            weights_df.sparkSession,
            [("intercept", self.intercept)],
            "term string, weight double",
        )
        return intercept_df.union(weights_df)


def fit_logistic(
    train_df: DataFrame, preprocessor: Preprocessor, c_values: Sequence[float]
) -> list[Logistic]:
    """Fit one model per value of C to labelled rows. A larger C means less regularisation."""
    if min(c_values) <= 0:
        raise ValueError(f"C must be positive, not {min(c_values)}")
    if preprocessor.width > MAX_NEWTON_WIDTH:
        return _fit_with_mllib(preprocessor.vectorize(train_df, [LABEL_COL]), c_values)
    with cached(
        preprocessor.encode(train_df).select(
            *preprocessor.sparse_row(), F.col(LABEL_COL).cast("double")
        )
    ) as encoded_df:
        return _fit_with_newton(encoded_df, preprocessor.width, c_values)


def _fit_with_mllib(vectors_df: DataFrame, c_values: Sequence[float]) -> list[Logistic]:
    estimator = LogisticRegression(
        labelCol=LABEL_COL,
        standardization=False,
        maxIter=MAX_MLLIB_PASSES,
        tol=TOLERANCE,
    )
    with cached(vectors_df):
        n_rows = vectors_df.count()
        models = [
            estimator.fit(vectors_df, {estimator.regParam: 1 / (c_value * n_rows)})
            for c_value in c_values
        ]
    if any(model.summary.totalIterations >= MAX_MLLIB_PASSES for model in models):
        raise RuntimeError(
            f"Logistic regression did not converge in {MAX_MLLIB_PASSES} passes"
        )
    return [Logistic(model.intercept, model.coefficients.toArray()) for model in models]


class _NewtonSearch:
    """Newton solver state for one value of C. ``point`` holds the intercept followed by the weights."""

    def __init__(self, c_value: float, width: int):
        self.c_value = c_value
        self.penalised = np.append(0.0, np.ones(width))
        self.point = self.best_point = np.zeros(width + 1)
        self.best_objective = np.inf
        self.converged = False

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Take a Newton step, or backtrack if the objective increased.

        The arguments are the log loss, its gradient and its Hessian (``curvature``) at the current point.
        """
        objective = self.c_value * loss + self.point[1:] @ self.point[1:] / 2
        tolerance = TOLERANCE * max(objective, self.c_value)
        if objective > self.best_objective + tolerance:
            self.point = (self.point + self.best_point) / 2
            return
        objective_gradient = self.c_value * gradient + self.penalised * self.point
        step = np.linalg.solve(
            self.c_value * curvature + np.diag(self.penalised), objective_gradient
        )
        self.best_point, self.best_objective = self.point, objective
        self.point = self.point - step
        self.converged = objective_gradient @ step / 2 <= tolerance


def _fit_with_newton(
    encoded_df: DataFrame, width: int, c_values: Sequence[float]
) -> list[Logistic]:
    solvers = [_NewtonSearch(c_value, width) for c_value in c_values]
    for _ in range(MAX_NEWTON_PASSES):
        active_solvers = [solver for solver in solvers if not solver.converged]
        if not active_solvers:
            return [
                Logistic(float(solver.point[0]), solver.point[1:]) for solver in solvers
            ]
        totals = _log_loss_totals(
            encoded_df, np.array([solver.point for solver in active_solvers])
        )
        for solver, total in zip(active_solvers, totals, strict=True):
            solver.advance(
                loss=total[0, 0],
                gradient=total[1],
                curvature=total[2:] + np.triu(total[2:], 1).T,
            )
    raise RuntimeError(
        f"Logistic regression did not converge in {MAX_NEWTON_PASSES} passes"
    )


def _log_loss_totals(encoded_df: DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Aggregate the log loss, gradient and Hessian for multiple coefficient vectors in one pass.

    In each result matrix, row 0 starts with the loss, row 1 is the gradient and the rest is the Hessian's upper triangle.
    """
    n_models, n_params = coefficients.shape
    shape = (n_models, n_params + 2, n_params)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            for row_slice, features in dense_blocks(
                batch["slot"], batch["encoded"], n_params - 1
            ):
                y = batch[LABEL_COL].to_numpy()[row_slice]
                x = np.vstack([np.ones(len(y)), features])
                for total, margin in zip(totals, coefficients @ x, strict=True):
                    loss_if_negative = np.logaddexp(0, margin)
                    loss_if_positive = np.logaddexp(0, -margin)
                    weighted_x = x * np.exp(-(loss_if_negative + loss_if_positive) / 2)
                    total[0, 0] += np.where(
                        y == 1, loss_if_positive, loss_if_negative
                    ).sum()
                    total[1] += x @ (np.exp(-loss_if_positive) - y)
                    total[2:] += np.triu(weighted_x @ weighted_x.T)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict(
            {"place": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    partial_totals_df = encoded_df.mapInArrow(
        aggregate_partition, "place bigint, total double"
    )
    aggregated = (
        partial_totals_df.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[aggregated["place"].to_numpy()] = aggregated["total"].to_numpy()
    return totals

"""A registry of externally trained models, backed by a table with one row per model version.

A row identifies the model (``model_id``, ``model_name``, ``model_version``, ``stage``) and stores its preprocessor as
a list of ``slots``, plus either ``intercept`` and ``weights`` or the ``nodes`` of a forest.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.models.forest import Forest
from txnscore.models.logistic import Logistic
from txnscore.models.preprocessor import Preprocessor, FeatureSlot
from txnscore.models.risk_model import RiskModel
from txnscore.schema import require_columns

PRODUCTION = "Production"

_COLUMNS = (
    "model_id",
    "model_name",
    "model_version",
    "stage",
    "slots",
    "intercept",
    "weights",
    "nodes",
)


class ModelNotFoundError(LookupError):
    """No stored model matches the requested name, version or stage."""


class ModelRegistry:
    """Read-only access to a table of published models."""

    def __init__(self, table: DataFrame):
        require_columns(table, _COLUMNS, "A model registry")
        self._table = table.select(*_COLUMNS)

    def load(
        self, name: str, version: int | None = None, stage: str = PRODUCTION
    ) -> RiskModel:
        """Load the given model version, or the latest version in ``stage`` if none is given."""
        condition = (
            F.col("stage") == stage
            if version is None
            else F.col("model_version") == version
        )
        matching_df = self._table.filter((F.col("model_name") == name) & condition)
        models = self._read(matching_df.orderBy(F.desc("model_version")).limit(1))
        if not models:
            raise ModelNotFoundError(
                f"The registry has no model {name!r} at {stage if version is None else version!r}"
            )
        return next(iter(models.values()))

    def load_all(
        self, stage: str | None = None, expected: Iterable[str] = ()
    ) -> dict[int, RiskModel]:
        """Load all models keyed by ``model_id``, optionally filtered by stage. Every ``expected`` name must be present."""
        matching_df = (
            self._table
            if stage is None
            else self._table.filter(F.col("stage") == stage)
        )
        models = self._read(matching_df)
        missing_names = set(expected) - {model.name for model in models.values()}
        if missing_names:
            raise ModelNotFoundError(
                f"The registry has no model {min(missing_names)!r} at {stage or 'any stage'!r}"
            )
        return models

    def _read(self, df: DataFrame) -> dict[int, RiskModel]:
        table, models = df.toArrow(), {}
        for row, nodes in zip(
            table.drop_columns("nodes").to_pylist(), table["nodes"], strict=True
        ):
            if not row["slots"]:
                raise ModelNotFoundError(
                    f"Model {row['model_name']!r} {row['model_version']} has no preprocessor"
                )
            slots = [
                FeatureSlot(index, **fields)
                for index, fields in enumerate(row["slots"])
            ]
            if nodes.values:
                classifier = Forest.from_nodes(
                    df.sparkSession, pa.Table.from_struct_array(nodes.values)
                )
            else:
                classifier = Logistic(
                    row["intercept"], np.array(row["weights"], dtype=float)
                )
            preprocessor = Preprocessor.from_slots(df.sparkSession, slots)
            models[row["model_id"]] = RiskModel(
                preprocessor,
                classifier,
                row["model_name"],
                row["model_version"],
                row["stage"],
            )
        return models

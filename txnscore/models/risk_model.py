"""A preprocessor bundled with a classifier, so that scoring always uses the same encoding as training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.models.forest import Forest
from txnscore.models.logistic import Logistic
from txnscore.models.preprocessor import Preprocessor

Classifier = Logistic | Forest


@dataclass(frozen=True)
class RiskModel:
    """A model that scores unencoded feature rows. Stored models also have a name, a version and an optional stage."""

    preprocessor: Preprocessor
    classifier: Classifier
    name: str | None = None
    version: int | None = None
    stage: str | None = None

    def predict(
        self,
        df: DataFrame,
        output_col: str = "probability",
        without: Column | None = None,
    ) -> DataFrame:
        """Add the class 1 probability to a batch or streaming DataFrame, masking any feature named by ``without``."""
        encoded_df = self.preprocessor.encode(df)
        if without is not None:
            encoded_df = self.preprocessor.withhold(encoded_df, without)
        probability = self.classifier.probability(self.preprocessor)
        return self.preprocessor.drop_encoding(
            encoded_df.withColumn(output_col, probability)
        )


def predict_with_models(
    df: DataFrame, models: Sequence[RiskModel], keep: Sequence[str]
) -> DataFrame:
    """Apply several models in one scan. Return the ``keep`` columns, a zero-based ``model_no`` and ``probability``."""
    output_cols = [f"_probability_{index}" for index in range(len(models))]
    # Encode once per preprocessor, as several models may share one.
    for preprocessor in {
        id(model.preprocessor): model.preprocessor for model in models
    }.values():
        probabilities = {
            output_col: model.classifier.probability(preprocessor)
            for output_col, model in zip(output_cols, models, strict=True)
            if model.preprocessor is preprocessor
        }
        df = preprocessor.drop_encoding(
            preprocessor.encode(df).withColumns(probabilities)
        )
    return df.select(
        *keep,
        F.posexplode(F.array(*output_cols).cast("array<double>")).alias(
            "model_no", "probability"
        ),
    )

"""Feature preprocessing: median imputation, standardisation and one-hot encoding.

A model has one input, or *slot*, per numeric feature and per category. Each feature of a row sets at most one slot,
so an encoded row needs just one column per feature: the scaled value, or the slot index of its category.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.expressions import typed_literal, sql_double
from txnscore.operators.joins import count_rows_by_key, lookup_join
from txnscore.operators.ranking import ROW_INDEX, with_row_index
from txnscore.operators.statistics import ColumnSummary, Values, summarize
from txnscore.schema import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    get_present_columns,
    quoted,
    require_columns,
)
from txnscore.scratch import materialize
from txnscore.session import run_concurrently, create_local_table

MISSING_CATEGORY = "missing"
MEDIAN = 0.5
SLOT_SCHEMA = "slot int, feature string, category string, fill_with double, center double, spread double"

# Up to this many categories are inlined as literals in the query plan. Larger vocabularies use a lookup join.
MAX_INLINE_CATEGORIES = 1000


class FeatureSlot(NamedTuple):
    """One model input: a category indicator, or a numeric feature with its imputation and scaling parameters."""

    slot: int
    feature: str
    category: str | None = None
    fill_with: float | None = None
    center: float | None = None
    spread: float | None = None


@dataclass(frozen=True)
class Preprocessor:
    """A fitted feature encoder. ``table`` lists every slot and is the only state that needs to be saved."""

    table: DataFrame
    numeric: Sequence[FeatureSlot]
    category_counts: dict[str, int]
    inline_categories: Sequence[FeatureSlot] | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> "Preprocessor":
        """Fit exact medians, scaling parameters and vocabularies, skipping features that are not in ``df``.

        Numeric features take the first slots; those with no finite values are dropped. The categories of each
        categorical feature follow in code point order.
        """
        spark = df.sparkSession
        numeric = get_present_columns(df, numeric, "Preprocessing")
        categorical = get_present_columns(df, categorical, "Preprocessing")
        categories = _distinct_categories(df, categorical)
        summaries, n_rows, first_categories = run_concurrently(
            spark,
            [
                lambda: summarize(Values(df, numeric), [MEDIAN]),
                df.count,
                lambda: categories.head(MAX_INLINE_CATEGORIES + 1),
            ],
        )
        valid_numeric = [name for name in numeric if name in summaries]
        slots = [
            _fit_numeric_slot(slot, name, summaries[name], n_rows)
            for slot, name in enumerate(valid_numeric)
        ]
        if len(first_categories) <= MAX_INLINE_CATEGORIES:
            indexed = enumerate(sorted(first_categories), start=len(slots))
            return cls.from_slots(
                spark,
                slots
                + [
                    FeatureSlot(slot, row.feature, row.category)
                    for slot, row in indexed
                ],
            )
        indicators = with_row_index(categories, ["feature_no", "category"]).select(
            (F.col(ROW_INDEX) + len(slots)).cast("int").alias("slot"),
            "feature",
            "category",
        )
        slots_df = create_local_table(spark, slots, SLOT_SCHEMA).unionByName(
            indicators, allowMissingColumns=True
        )
        return cls.from_table(materialize(slots_df))

    @classmethod
    def from_slots(
        cls, spark: SparkSession, slots: Iterable[FeatureSlot]
    ) -> "Preprocessor":
        """Build a preprocessor from a complete set of slots."""
        slots = sorted(slots)
        indicators = [slot for slot in slots if slot.category is not None]
        return cls(
            table=create_local_table(spark, slots, SLOT_SCHEMA),
            numeric=[slot for slot in slots if slot.category is None],
            category_counts=dict(Counter(slot.feature for slot in indicators)),
            inline_categories=(
                indicators if len(indicators) <= MAX_INLINE_CATEGORIES else None
            ),
        )

    @classmethod
    def from_table(cls, slots_df: DataFrame) -> "Preprocessor":
        """Build a preprocessor from a saved slot table."""
        require_columns(slots_df, FeatureSlot._fields, "A stored preprocessor")
        slots_df = slots_df.select(*FeatureSlot._fields)
        first_slots = slots_df.head(MAX_INLINE_CATEGORIES + 1)
        if len(first_slots) <= MAX_INLINE_CATEGORIES:
            return cls.from_slots(
                slots_df.sparkSession, map(FeatureSlot._make, first_slots)
            )
        is_numeric = F.col("category").isNull()
        vocab_sizes = (
            slots_df.filter(~is_numeric)
            .groupBy("feature")
            .agg(F.count("*"), F.min("slot").alias("first_slot"))
        )
        return cls(
            table=slots_df,
            numeric=sorted(
                map(FeatureSlot._make, slots_df.filter(is_numeric).collect())
            ),
            category_counts={
                feature: count
                for feature, count, _ in vocab_sizes.orderBy("first_slot").collect()
            },
            inline_categories=None,
        )

    @property
    def features(self) -> list[str]:
        """The names of the encoded features, numeric features first."""
        return [*(slot.feature for slot in self.numeric), *self.category_counts]

    @property
    def width(self) -> int:
        """The number of slots."""
        return len(self.numeric) + sum(self.category_counts.values())

    @property
    def number_columns(self) -> dict[str, FeatureSlot]:
        """A mapping from each scaled numeric column to its slot."""
        return {f"_number_{slot.slot}": slot for slot in self.numeric}

    @property
    def category_columns(self) -> dict[str, str]:
        """A mapping from each encoded category column to its feature. The column holds a slot, or null if unseen."""
        return {
            f"_category_{index}": feature
            for index, feature in enumerate(self.category_counts)
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``number_columns`` and ``category_columns``."""
        require_columns(df, self.features, "Encoding for this model")
        numeric_exprs = {
            name: F.expr(_scaled_sql(slot))
            for name, slot in self.number_columns.items()
        }
        if self.inline_categories is None:
            return self._join_categories(df).withColumns(numeric_exprs)
        category_exprs = {
            name: self._look_up(feature)
            for name, feature in self.category_columns.items()
        }
        return df.withColumns(numeric_exprs | category_exprs)

    def withhold(self, encoded_df: DataFrame, feature: Column) -> DataFrame:
        """Mask the ``feature`` named in each row: impute it if numeric, or clear its indicator if categorical."""
        numeric_exprs = {
            name: F.when(
                feature == slot.feature, (slot.fill_with - slot.center) / slot.spread
            ).otherwise(F.col(name))
            for name, slot in self.number_columns.items()
        }
        category_exprs = {
            name: F.when(feature != source, F.col(name))
            for name, source in self.category_columns.items()
        }
        return encoded_df.withColumns(numeric_exprs | category_exprs)

    def drop_encoding(self, encoded_df: DataFrame) -> DataFrame:
        """Drop the columns added by ``encode``."""
        return encoded_df.drop(*self.number_columns, *self.category_columns)

    def sparse_row(self) -> tuple[Column, Column]:
        """Return parallel arrays of indices (``slot``) and values (``encoded``), with one element per feature."""
        slots = [*(str(slot.slot) for slot in self.numeric), *self.category_columns]
        values = [
            *self.number_columns,
            *(f"double({name} IS NOT NULL)" for name in self.category_columns),
        ]
        return (
            F.expr(f"array({', '.join(slots)})::array<int> AS slot"),
            F.expr(f"array({', '.join(values)})::array<double> AS encoded"),
        )

    def encode_long(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Encode in long format, one row per key and ``feature``. Unseen categories get a null ``slot`` and value 0."""
        features = typed_literal(self.features, "array<string>").alias("feature")
        arrays_df = self.encode(df).select(*keys, features, *self.sparse_row())
        return arrays_df.select(
            *keys, F.inline(F.arrays_zip("feature", "slot", "encoded"))
        )

    def vectorize(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``features``, a Spark ML vector in slot order."""
        index_exprs, first_slot = {}, len(self.numeric)
        for name, count in zip(
            self.category_columns, self.category_counts.values(), strict=True
        ):
            # Unseen categories map to an extra level, which the encoder drops. Declaring the cardinality avoids a scan.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
            index_exprs[name] = F.coalesce(
                F.col(name) - first_slot, F.lit(count)
            ).alias(name, metadata=metadata)
            first_slot += count
        encoded_df = self.encode(df).select(
            *keep, *self.number_columns, *index_exprs.values()
        )
        one_hot_cols = [f"{name}_indicators" for name in index_exprs]
        if index_exprs:
            encoded_df = (
                OneHotEncoder(inputCols=list(index_exprs), outputCols=one_hot_cols)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        assembled_df = VectorAssembler(
            inputCols=[*self.number_columns, *one_hot_cols], outputCol="features"
        ).transform(encoded_df)
        # Mark indicators as binary: trees find numeric split thresholds from a sample, which could miss a rare category.
        slots_by_type = {
            "numeric": range(len(self.numeric)),
            "binary": range(len(self.numeric), self.width),
        }
        attributes = {
            attr_type: [{"idx": slot} for slot in slots]
            for attr_type, slots in slots_by_type.items()
            if slots
        }
        metadata = {"ml_attr": {"num_attrs": self.width, "attrs": attributes}}
        return assembled_df.select(
            *keep, F.col("features").alias("features", metadata=metadata)
        )

    def _look_up(self, feature: str) -> Column:
        slot_by_category = {
            slot.category: slot.slot
            for slot in self.inline_categories
            if slot.feature == feature
        }
        return typed_literal(slot_by_category, "map<string, int>")[
            _category_or_missing(feature)
        ]

    def _join_categories(self, df: DataFrame) -> DataFrame:
        joined_df = df
        for name, feature in self.category_columns.items():
            vocabulary = self.table.filter(F.col("feature") == feature).selectExpr(
                "category AS _key", f"slot AS {name}"
            )
            keyed_df = joined_df.withColumn("_key", _category_or_missing(feature))
            if df.isStreaming:
                joined_df = keyed_df.join(vocabulary, "_key", "left")
            else:
                key_counts = count_rows_by_key(
                    df.select(_category_or_missing(feature).alias("_key")), "_key"
                )
                joined_df = lookup_join(keyed_df, vocabulary, "_key", key_counts)
        return joined_df.drop("_key")


def _category_or_missing(feature: str) -> Column:
    return F.coalesce(F.col(quoted(feature)).cast("string"), F.lit(MISSING_CATEGORY))


def _distinct_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    categories = F.array(*map(_category_or_missing, features)).cast("array<string>")
    distinct_df = df.select(
        F.posexplode(categories).alias("feature_no", "category")
    ).distinct()
    return distinct_df.withColumn(
        "feature", F.get(F.lit(list(features)).cast("array<string>"), "feature_no")
    )


def _fit_numeric_slot(
    slot: int, feature: str, summary: ColumnSummary, n_rows: int
) -> FeatureSlot:
    """Derive the post-imputation mean and population standard deviation from the pre-imputation summary."""
    median = summary.quantiles[MEDIAN]
    n_imputed = n_rows - summary.count
    delta = median - summary.mean
    squared_deviations = (
        summary.squared_deviations + delta * delta * summary.count * n_imputed / n_rows
    )
    stddev = math.sqrt(squared_deviations / n_rows)
    return FeatureSlot(
        slot,
        feature,
        None,
        median,
        summary.mean + delta * n_imputed / n_rows,
        stddev or 1.0,
    )


def _scaled_sql(slot: FeatureSlot) -> str:
    value = f"double({quoted(slot.feature)})"
    imputed = f"if(abs({value}) < double('inf'), {value}, {sql_double(slot.fill_with)})"
    return f"({imputed} - {sql_double(slot.center)}) / {sql_double(slot.spread)}"

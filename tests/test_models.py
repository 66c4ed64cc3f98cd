"""Tests for preprocessing, classifiers and the model registry."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.support import assert_same_rows, to_tuples
from txnscore.models import preprocessor
from txnscore.models.forest import Forest
from txnscore.models.preprocessor import Preprocessor
from txnscore.models.registry import ModelNotFoundError, ModelRegistry
from txnscore.plans.scoring import compare_models
from txnscore.schema import LABEL_COL
from txnscore.session import create_local_table
from txnscore.sources.tables import read_table


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows labelled by a numeric-categorical interaction that a linear model cannot learn."""
    columns = [
        "id",
        "hash(id) % 100 AS x",
        "hash(id, 1) AS noise",
        "if(id % 2 = 0, 'a', 'b') AS c",
    ]
    df = spark.range(3000).selectExpr(*columns)
    return df.selectExpr("*", f"int((x > 0) = (c = 'a')) AS {LABEL_COL}")


def test_preprocessor_imputes_scales_and_one_hot_encodes(spark):
    schema = "id int, x double, nothing double, flat double, c string"
    train_values = [
        (1.0, "b"),
        (2.0, "missing"),
        (3.0, None),
        (10.0, ""),
        (math.inf, "B"),
    ]
    train_df = create_local_table(
        spark, [(0, x, math.nan, 0.1, c) for x, c in train_values], schema
    )
    fitted = Preprocessor.fit(train_df, ["x", "nothing", "absent", "flat"], ["c"])
    std = float(np.std([1, 2, 3, 10, 2.5]))
    one_hot_slots = [
        (slot, "c", category, None, None, None)
        for slot, category in enumerate(["", "B", "b", "missing"], 2)
    ]
    assert_same_rows(
        fitted.table,
        [
            (0, "x", None, 2.5, 3.7, std),
            (1, "flat", None, 0.1, 0.1, 1.0),
            *one_hot_slots,
        ],
    )

    test_df = create_local_table(
        spark, [(0, None, 5.0, 0.1, None), (1, 3.7, None, None, "unseen")], schema
    )
    assert_same_rows(
        fitted.encode_long(test_df, ["id"]).filter("feature != 'flat'"),
        [
            (0, "x", 0, -1.2 / std),
            (0, "c", 5, 1.0),
            (1, "x", 0, 0.0),
            (1, "c", None, 0.0),
        ],
    )
    vectors = [
        row.features.toArray() for row in fitted.vectorize(test_df, []).collect()
    ]
    assert np.allclose(vectors, [[-1.2 / std, 0, 0, 0, 0, 1], [0] * 6])


def test_high_cardinality_categories_are_joined_instead_of_inlined(spark):
    size = preprocessor.MAX_INLINE_CATEGORIES + 200
    df = spark.range(size).selectExpr(
        "id", "lpad(string(id), 5, '0') AS wide", "if(id = 0, NULL, 'a') AS narrow"
    )
    fitted = Preprocessor.fit(df, ["id"], ["wide", "narrow"])
    assert fitted.inline_categories is None and fitted.width == size + 3
    expected = [(n, [0, n + 1, size + 1 + (n == 0)]) for n in range(size)]
    assert_same_rows(fitted.encode(df).select("id", fitted.sparse_row()[0]), expected)


def test_forest_accepts_unordered_nodes_and_rejects_invalid_trees(spark):
    def make_node(node_no, slot=None, low=None, high=None, risk=None):
        base_fields = {"tree_no": 5, "node_no": node_no, "slot": slot, "threshold": 2.0}
        return base_fields | {"low_node": low, "high_node": high, "leaf_risk": risk}

    nodes = [make_node(9, risk=0.25), make_node(0, 0, 9, 4), make_node(4, risk=0.75)]
    encoder = Preprocessor.from_slots(
        spark, [preprocessor.FeatureSlot(0, "id", None, 0.0, 0.0, 1.0)]
    )
    probability = Forest.from_nodes(spark, pa.Table.from_pylist(nodes)).probability(
        encoder
    )
    assert to_tuples(encoder.encode(spark.range(2, 4)).select(probability)) == [
        (0.25,),
        (0.75,),
    ]
    with pytest.raises(ValueError, match="does not exist"):
        Forest.from_nodes(spark, pa.Table.from_pylist(nodes[:2]))
    with pytest.raises(ValueError, match="not form trees"):
        Forest.from_nodes(
            spark, pa.Table.from_pylist([*nodes[:2], make_node(4, 0, 0, 9)])
        )


def test_registry_error_names_missing_model(spark, small_data_dir):
    registry_df = read_table(spark, small_data_dir, "model_registry")
    assert ModelRegistry(registry_df).load("random_forest", version=1).version == 1
    registry_without_forests = ModelRegistry(
        registry_df.filter("model_name != 'random_forest'")
    )
    with pytest.raises(ModelNotFoundError, match="random_forest.*Production"):
        registry_without_forests.load("random_forest")
    with pytest.raises(ModelNotFoundError, match="random_forest"):
        registry_without_forests.load_all("Production", expected=["random_forest"])


def test_compare_models_handles_many_models(spark, small_data_dir):
    model_df = (
        read_table(spark, small_data_dir, "model_registry")
        .filter("model_name = 'logistic_regression'")
        .limit(1)
    )
    single_feature_df = model_df.withColumns(
        {name: F.slice(name, 1, 1) for name in ("slots", "weights")}
    )
    registry = ModelRegistry(
        single_feature_df.withColumn(
            "model_id", F.explode(F.sequence(F.lit(1), F.lit(101)))
        )
    )
    results = compare_models(
        read_table(spark, small_data_dir, "model_ready"), registry.load_all()
    ).collect()
    assert (
        sorted(row.model_id for row in results) == [*range(1, 102)]
        and len({row.roc_auc for row in results}) == 1
    )

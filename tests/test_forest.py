"""Test that fitted isolation trees satisfy their invariants and scores match a plain tree traversal."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count_distinct, explode
from tillwatch.operators.features import FEATURES
from tillwatch.plans.models import AnomalyModel


def get_sample_ids(tree: dict) -> list[str]:
    return [member_id for node in tree.values() for member_id in node.member_ids or []]


def walk_tree(
    tree: dict,
    values: np.ndarray,
    row_indices: np.ndarray,
    node_id: int = 0,
    depth: int = 0,
):
    """Yield every node with its depth and the indices of the rows that reach it."""
    node = tree[node_id]
    yield node, depth, row_indices
    if node.feature:
        left_mask = values[row_indices, FEATURES.index(node.feature)] <= node.split
        yield from walk_tree(
            tree, values, row_indices[left_mask], node.left_id, depth + 1
        )
        yield from walk_tree(
            tree, values, row_indices[~left_mask], node.right_id, depth + 1
        )


def make_single_feature_df(spark, values):
    rows = [(f"T{i}", value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, "transaction_id string, x double")


def test_subsamples_of_large_table_are_uniform_and_independent(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS transaction_id", "double(id) AS x"
    )
    samples_df = AnomalyModel.fit(df, features=["x"]).forest.select(
        "tree_id", explode("member_ids").alias("id")
    )
    [(pair_count, distinct_id_count, mean_id)] = samples_df.agg(
        count_distinct("tree_id", "id"),
        count_distinct("id"),
        avg(col("id").cast("int")),
    ).collect()
    assert pair_count == 500 * 256
    assert distinct_id_count == pytest.approx(
        300_000 * (1 - (1 - 256 / 300_000) ** 500), rel=0.005
    )
    assert mean_id == pytest.approx(150_000, rel=0.01)

"""Scoring with models stored as rows of single-split trees.

A version's log-odds of fraud is the sum of one value per tree.  The trees of one version are
few and do not grow with the payments, so they become one column expression, and scoring is a
plain projection without Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, functions as F


def trees_of(model_trees: DataFrame, version: str) -> list[Row]:
    """The trees of a version in their order; a version without trees cannot score."""
    trees = model_trees.where(F.col("model_version") == version).orderBy("tree_no", "tree_id").collect()
    if not trees:
        raise ValueError(f"no stored trees for model version {version!r}")
    return trees


def _value_sql(tree: Row) -> str:
    """What a tree adds for a row: one value at or below its split, one above it, and one where
    the feature is missing, that is NULL or NaN."""
    x = f"CAST(`{tree['feature']}` AS DOUBLE)"
    number = lambda name: f"{float(tree[name])!r}D"
    return (f"CASE WHEN {x} IS NULL OR isnan({x}) THEN {number('missing_value')} "
            f"WHEN {x} <= {number('split_value')} THEN {number('low_value')} ELSE {number('high_value')} END")


def log_odds(trees: Iterable[Row]) -> Column:
    """The sum of all trees' values, to 12 decimals, so that equal sums of different values tie.

    It is written as SQL text, which reaches Spark in one call however many trees there are.
    """
    return F.expr(f"round({' + '.join(map(_value_sql, trees))}, 12)")


def probability(odds: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def feature_effects(trees: Iterable[Row]) -> dict[str, Column]:
    """Per feature that the trees look at, the sum of those trees' values."""
    by_feature: dict[str, list[Row]] = {}
    for tree in trees:
        by_feature.setdefault(tree["feature"], []).append(tree)
    return {feature: log_odds(own) for feature, own in sorted(by_feature.items())}


__all__ = ["feature_effects", "log_odds", "probability", "trees_of"]

"""Helpers for comparing Spark results against DuckDB and against each other."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("activity_log", "activity_feed", "activity_lines", "past_predictions")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, in a deterministic order based on their values."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, to_sorted_rows(expected))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Sequence[tuple]) -> None:
    """Assert that rows match, ignoring row order and float rounding."""
    actual = to_sorted_rows(actual)
    assert len(actual) == len(expected)
    for left, right in zip(actual, sorted(expected, key=_sort_key)):
        assert left == right or all(
            _is_close(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> tuple[str, list[str]]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def roc_area(labels, scores) -> float:
    """Compute ROC AUC from the ranks of the scores."""
    ranks = pd.Series(np.asarray(scores)).rank()
    is_positive = np.asarray(labels) == 1
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def best_single_feature_auc(labels, features: np.ndarray) -> float:
    """Return the highest ROC AUC of any single feature, ranked ascending or descending."""
    return max(0.5 + abs(roc_area(labels, column) - 0.5) for column in features.T)

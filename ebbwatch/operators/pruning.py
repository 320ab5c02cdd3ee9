"""Data skipping filters that limit a scan to the key ranges a join can match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import integer_divide

_MAX_RANGES = 64


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate from a few ranges that cover every value of an integer column in `df`.

    When pushed down, it lets Parquet use min/max statistics to skip files and row groups.
    `df` is read twice.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return F.lit(False)
    bucket = integer_divide(column, (max_value - min_value) // _MAX_RANGES + 1)
    ranges = (
        df.dropna(subset=[column])
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (
        f"{column} >= {low} AND {column} <= {high}" for _, low, high in ranges
    )
    return F.expr(" OR ".join(predicates))

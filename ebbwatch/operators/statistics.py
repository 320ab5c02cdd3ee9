"""Column statistics: correlations and z-scores."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import sums
from ebbwatch.sources.tables import create_small_df
from ebbwatch.sources.workspace import materialize


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of columns, weighted by the `weight` column.

    The correlation is null if either column is constant. Values are mean-centred before
    multiplication for numerical stability on columns with large values and low variance.
    """
    aggregated = materialize(df.groupBy(*columns).agg(*sums("weight")))
    total_weight, means, has_variance = aggregated.selectExpr(
        "ifnull(sum(weight), 0)",
        f"array({', '.join(f'sum(double({c}) * weight) / sum(weight)' for c in columns)})",
        f"array({', '.join(f'min({c}) < max({c})' for c in columns)})",
    ).first()

    centred = F.array(
        *(F.col(name) - (mean or 0.0) for name, mean in zip(columns, means))
    )
    cross_products = ", ".join(
        f"sum(weight * value * centred[{j}])" for j in range(len(columns))
    )
    comoments = dict(
        aggregated.select("weight", centred.alias("centred"))
        .selectExpr("*", "posexplode(centred) AS (position, value)")
        .groupBy("position")
        .agg(F.expr(f"array({cross_products})"))
        .collect()
    )

    def compute_correlation(i: int, j: int) -> float | None:
        if not (has_variance[i] and has_variance[j]):
            return None
        return max(
            -1.0, min(1.0, comoments[i][j] / (comoments[i][i] * comoments[j][j]) ** 0.5)
        )

    return create_small_df(
        df.sparkSession,
        [
            (a, b, total_weight, compute_correlation(i, j))
            for (i, a), (j, b) in combinations(enumerate(columns), 2)
        ],
        "column_a string, column_b string, n bigint, correlation double",
    )


def add_log_scores(
    df: DataFrame, columns: Sequence[str], output_col: str = "point"
) -> DataFrame:
    """Add an array column with the z-score of ln(1 + x) for each input column.

    Constant columns get a score of 0. `df` is read twice.
    """
    moments = df.selectExpr(
        *(
            f"struct(avg(log1p({c})), stddev_pop(log1p({c})), min({c}) < max({c}))"
            for c in columns
        )
    ).first()
    z_scores = (
        (F.log1p(column) - mean) / stddev if has_variance else F.lit(0.0)
        for column, (mean, stddev, has_variance) in zip(columns, moments)
    )
    return df.withColumn(output_col, F.array(*z_scores))

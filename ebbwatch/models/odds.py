"""Churn odds ratios for user engagement features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ebbwatch.operators.statistics import add_log_scores
from ebbwatch.schema import USER_FEATURES
from ebbwatch.sources.tables import create_small_df
from ebbwatch.sources.workspace import materialize


def compute_odds_ratios(users: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Compute the churn odds ratio per standard deviation of each log-transformed feature.

    The ratios come from a single logistic regression, so each controls for the other features.
    `l2_penalty` times the sum of squared coefficients is added to the mean log loss, which gives a
    unique solution even with collinear features. Ratios are null unless both classes are present.
    """
    users = materialize(users.select("label", *USER_FEATURES))
    n_users, n_churned = users.selectExpr("count(*)", "count_if(label = 1)").first()
    terms = (*USER_FEATURES, "intercept")
    ratios = [None] * len(terms)
    if 0 < n_churned < n_users:
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, maxIter=500, tol=1e-12
        )
        scaled_df = add_log_scores(users, USER_FEATURES)
        model = estimator.fit(
            scaled_df.select("label", array_to_vector("point").alias("features"))
        )
        ratios = [
            math.exp(coef) for coef in (*model.coefficients.toArray(), model.intercept)
        ]
    return create_small_df(
        users.sparkSession,
        [(term, ratio, n_users) for term, ratio in zip(terms, ratios)],
        "term string, odds_ratio double, n_users bigint",
    )

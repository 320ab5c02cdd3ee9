"""Tests that seeded results are independent of shuffle partition count and input file splits."""

import pytest

from ebbwatch.models import classifiers
from ebbwatch.models.examples import build_weighted_examples
from ebbwatch.plans.event_model import predict_churn, study_models
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.sessions import configured

FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.files.maxPartitionBytes": "300000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def assert_partitioning_invariant(spark, compute) -> None:
    with configured(spark, FEW_PARTITIONS_CONF):
        expected = to_sorted_rows(compute())
    with configured(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(compute(), expected)


@pytest.mark.parametrize("name", ["random_forest", "boosted_trees"])
def test_tree_models_are_reproducible_on_multi_partition_input(spark, name):
    feature_exprs = ", ".join(
        f"pmod(xxhash64(id, {k}), 100000) / 100000" for k in range(5)
    )
    df = spark.range(60_000).selectExpr(
        "id", f"array({feature_exprs}) AS features", "1L AS weight"
    )
    df = df.selectExpr(
        "*", "double(features[0] + features[1] > 2 * features[4]) AS label"
    )

    def fit_and_score():
        model = classifiers.fit(
            classifiers.BASELINES[name](), build_weighted_examples(df, width=5)
        )
        return classifiers.score(model, df.filter("id < 2000")).select(
            "id", "probability"
        )

    assert_partitioning_invariant(spark, fit_and_score)

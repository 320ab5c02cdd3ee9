"""Tests that approximate queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ebbwatch.operators import reach
from ebbwatch.queries import history, users
from ebbwatch.schema import USER_FEATURES
from tests.builders import START_TS
from tests.comparing import assert_same_table, to_sorted_rows, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sketches_are_exact_below_capacity(spark, data_dir):
    for query, exact_sql in (
        (history.approx_page_reach, history.EXACT_PAGE_REACH_SQL),
        (history.approx_rolling_active_users, history.EXACT_ROLLING_ACTIVE_USERS_SQL),
    ):
        assert_same_table(query(spark, data_dir), run_sql(exact_sql, data_dir))


def test_saturated_sketches_are_within_tolerance_and_ignore_duplicates_and_partitioning(
    spark,
):
    events = spark.range(300_000).selectExpr(
        "int(id % 200000) AS user_id",
        "id AS session_id",
        "'Home' AS page",
        f"{START_TS} + id div 100000 * 86400000 AS ts",
    )
    duplicated_events = events.union(events).repartition(3)
    expected = {
        reach.page_reach: [(200_000, 300_000)],
        reach.rolling_active_users: [
            (100_000,) * 3,
            *[(100_000, 200_000, 200_000)] * 2,
        ],
    }
    for estimator, exact_counts in expected.items():
        estimates = to_sorted_rows(estimator(events).drop("n_events"))
        assert [row[1:] for row in estimates] == [
            pytest.approx(row, rel=0.03) for row in exact_counts
        ]
        assert (
            to_sorted_rows(estimator(duplicated_events).drop("n_events")) == estimates
        )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    features = run_sql(users.USER_FEATURES_BEFORE_CHURN_SQL, data_dir).to_pandas()
    estimates = users.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == features.label.nunique() * len(USER_FEATURES) * 6
    for row in estimates:
        values = sorted(features[row.feature][features.label == row.label])
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        tolerance = 0.005 * len(values) + 1
        assert row.n_users == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percent * len(values) / 100
            <= max_rank + tolerance
        )

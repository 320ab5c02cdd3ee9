"""Tests for weekly snapshots and the churn forecast built on them."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ebbwatch.functions.times import DAY_MS
from ebbwatch.operators.users import weekly_snapshots
from ebbwatch.plans.forecast import forecast_churn
from ebbwatch.queries.users import WEEKLY_CHURN_SNAPSHOTS_SQL, churn_forecast_job
from ebbwatch.schema import USER_FEATURES
from ebbwatch.sources.tables import read_log, table_path
from tests.builders import START_TS, make_event, make_events_df
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    best_single_feature_auc,
    roc_area,
    run_sql,
)


def monday(week: int) -> date:
    return date(2025, 3, 3) + timedelta(weeks=week)


def test_weekly_snapshots_match_hand_computed_values(spark):
    log = [
        make_event(1, user_id="1", ts=START_TS),
        make_event(2, user_id="1", ts=START_TS + 41 * DAY_MS),
        make_event(3, user_id="2", ts=START_TS + 7 * DAY_MS - 1),
        make_event(4, "Submit Downgrade", "2", ts=START_TS + 21 * DAY_MS),
    ]
    snapshots = weekly_snapshots(make_events_df(spark, log))
    assert_same_rows(
        snapshots.select(
            "as_of", "user_id", "label", "num_songs", "tenure_days", "idle_days"
        ),
        [
            *((monday(week), 1, 0, 1, 7 * week, 7 * week) for week in (1, 2, 3, 4)),
            (monday(6), 1, None, 1, 42, 1),
            (monday(1), 2, 0, 1, 1, 1),
            (monday(2), 2, 1, 1, 8, 8),
            (monday(3), 2, 1, 1, 15, 15),
        ],
    )


def test_forecast_ranks_churners_first_and_reports_weekly_auc(
    spark, large_dir, tmp_path
):
    result = forecast_churn(spark, table_path(large_dir, "activity_log"), str(tmp_path))
    snapshots = run_sql(WEEKLY_CHURN_SNAPSHOTS_SQL, large_dir).to_pandas()
    forecasts = (
        result.rows.toArrow()
        .to_pandas()
        .merge(snapshots, on=["as_of", "user_id", "label"])
    )
    assert len(forecasts) == len(snapshots) == result.rows.count()
    for as_of, week in forecasts.groupby("as_of"):
        train = snapshots[snapshots.as_of <= as_of - timedelta(14)]
        assert set(week.n_train) == {len(train)}
        assert set(week.probability.notna()) == {train.label.nunique() == 2}

    labeled = forecasts.dropna(subset=["label", "probability"])
    features = labeled[
        ["active_days", *USER_FEATURES, "tenure_days", "idle_days"]
    ].to_numpy(float)
    assert labeled.label.sum() >= 500
    best_feature_auc = best_single_feature_auc(labeled.label, features)
    assert roc_area(labeled.label, labeled.probability) > best_feature_auc - 0.03

    aucs = {
        day: roc_area(week.label, week.probability)
        for day, week in labeled.groupby("as_of")
    }
    reported = {
        record["as_of"]: record["roc_area"]
        for record in result.report["weekly_quality"]
    }
    assert reported == pytest.approx(aucs)
    top_scores = (
        forecasts[forecasts.as_of == forecasts.as_of.max()]
        .probability.nlargest(25)
        .tolist()
    )
    assert [
        record["probability"] for record in result.report["likeliest_churn"]
    ] == top_scores


def test_future_events_do_not_leak_into_forecast(spark, tiny_dir, tmp_path):
    def run_forecast(n_days: int):
        log = read_log(spark, tiny_dir).where(F.col("ts") < START_TS + n_days * DAY_MS)
        log.write.parquet(f"{tmp_path}/log{n_days}")
        df = forecast_churn(
            spark, f"{tmp_path}/log{n_days}", f"{tmp_path}/out{n_days}"
        ).rows
        return df.where(F.col("as_of") == monday(4)).drop("label")

    forecast_at_cutoff = run_forecast(28)
    assert not forecast_at_cutoff.where("probability IS NOT NULL").isEmpty()
    assert_same_table(forecast_at_cutoff, run_forecast(34))


def test_empty_log_produces_no_forecasts(spark, empty_dir):
    assert churn_forecast_job(spark, empty_dir).count() == 0

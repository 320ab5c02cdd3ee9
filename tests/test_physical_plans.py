"""Tests for the physical plan properties that determine job cost on large logs."""

import re

import pytest

from ebbwatch.operators import users
from ebbwatch.operators.cleaning import prepare_events
from ebbwatch.operators.encoding import ModelInput
from ebbwatch.operators.journeys import tier_spells
from ebbwatch.plans.event_model import Experiment
from ebbwatch.queries import catalog
from ebbwatch.sources import json_lines
from ebbwatch.sources.tables import read_log
from ebbwatch.sources.workspace import spill
from tests.builders import START_TS, make_event, make_events_df
from tests.comparing import assert_same_rows

QUERIES = catalog()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["songs_per_hour"](spark, tiny_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan


def test_churn_filter_is_pushed_down_as_page_filter(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["label_churn_events"](spark, tiny_dir).filter("churn = 1"))
    assert "In(page, [Cancellation Confirmation,Submit Downgrade])" in plan


@pytest.mark.parametrize(
    "name",
    [
        "label_churn_events",
        "parse_user_agents",
        "event_regions",
        "event_time_parts",
        "sample_events",
    ],
)
def test_row_level_transforms_run_in_one_stage(spark, tiny_dir, plan_of, name):
    operators = parse_plan_operators(plan_of(QUERIES[name](spark, tiny_dir)))
    assert set(operators) <= {"Scan", "ColumnarToRow", "Filter", "Project"}


def test_user_features_use_one_scan_of_three_columns(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["user_engagement_features"](spark, tiny_dir))
    assert parse_plan_operators(plan).count("Scan") == 1
    assert "ReadSchema: struct<page:string,session_id:bigint,user_id:string>" in plan
    assert "Join" not in plan


def test_latest_event_is_selected_without_sorting(spark, plan_of, monkeypatch):
    plans = []

    def explain_and_spill(df, purpose):
        plans.append(plan_of(df))
        return spill(df, purpose)

    monkeypatch.setattr(users, "spill", explain_and_spill)
    log = [
        make_event(2**63 - 1, ts=START_TS, level="z"),
        make_event(-(2**63), ts=START_TS + 1, level="latest"),
        make_event(0, ts=START_TS + 1, level="z") | {"event_id": None},
        make_event(2**63 - 2, user_id="2", ts=10**13 - 1, level="z"),
        make_event(2**63 - 1, user_id="2", ts=10**13 - 1, level=None),
    ]
    features = users.features_before_churn(make_events_df(spark, log))
    actual = features.select("user_id", "level", "active_days", "songs_persession")
    assert_same_rows(actual, [(1, "latest", 1, 3.0), (2, None, 1, 2.0)])
    (events_plan,) = plans
    assert not {"Sort", "SortAggregate"} & set(parse_plan_operators(events_plan))


def test_filter_does_not_duplicate_json_parsing(spark, tmp_path, plan_of):
    (tmp_path / "day.json").write_text("{}\n")
    plays = json_lines.read_events(spark, str(tmp_path)).filter(
        "page = 'NextSong' AND ts > 0"
    )
    assert plan_of(plays).count("from_json(") == 1


def test_top_predictions_are_limited_before_shuffle(spark, tiny_dir, plan_of):
    operators = parse_plan_operators(
        plan_of(QUERIES["top_churn_predictions"](spark, tiny_dir))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_small_lookups_are_broadcast_and_only_churn_rows_are_shuffled(
    spark, tiny_dir, plan_of
):
    operators = parse_plan_operators(
        plan_of(QUERIES["model_input_rows"](spark, tiny_dir))
    )
    assert {name for name in operators if "Join" in name} == {"BroadcastHashJoin"}
    assert operators.count("Exchange") == 1


def test_split_hash_is_computed_only_for_engaged_user_events(
    spark, planted_dir, plan_of
):
    experiment = Experiment.prepare(prepare_events(read_log(spark, planted_dir)))
    plan = plan_of(experiment.tally("train"))
    assert plan.index(") BroadcastHashJoin") < plan.index("md5(")


def test_lookups_above_threshold_are_not_broadcast(
    spark, as_if_large, awkward_dir, plan_of
):
    plan = plan_of(
        ModelInput.build(prepare_events(read_log(spark, awkward_dir))).events
    )
    assert "Broadcast" not in plan
    assert "_salt" in plan


@pytest.mark.parametrize(
    "operator, most_passes",
    [(lambda events: ModelInput.build(events).rows(), 4), (tier_spells, 2)],
    ids=["model rows", "tier spells"],
)
def test_large_input_plans_have_bounded_scan_count(
    spark, as_if_large, awkward_dir, operator, most_passes
):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    log = read_log(spark, awkward_dir)
    operator(prepare_events(log.mapInArrow(count_scan, log.schema))).collect()
    assert 0 < scan_count.value <= most_passes

"""Tests for the report queries against hand-computed results for a small event log."""

from datetime import date

import pytest

from ebbwatch.functions.times import DAY_MS
from ebbwatch.queries import catalog
from ebbwatch.schema import ACTION_PAGES, CANCELLATION, DOWNGRADE
from tests.builders import START_TS, make_event, to_datetime, write_tables
from tests.comparing import assert_same_rows

QUERIES = catalog()
MARCH_3, MARCH_4, MARCH_10, MARCH_17 = (date(2025, 3, day) for day in (3, 4, 10, 17))


def ts_at(day: int, minute: int = 0) -> int:
    return START_TS + day * DAY_MS + minute * 60_000


# Three synthetic users. The first cancels after two weeks, the second is retained, and the third
# downgrades without visiting the downgrade page. The last event is anonymous and has no timestamp.
_FIRST_USER = {
    "user_id": "1",
    "location": "Ash, MA",
    "user_agent": "Sail/5 (Alder; x) Kite/1.0",
}
_SECOND_USER = {"user_id": "2", "gender": "M", "level": "free", "location": "Fir, WA"}
_THIRD_USER = {
    "user_id": "3",
    "gender": None,
    "location": "Nowhere",
    "user_agent": "plain",
}
EVENT_LOG = [
    make_event(1, "NextSong", **_FIRST_USER, ts=ts_at(0), level="free", length=100.0),
    make_event(2, "NextSong", **_FIRST_USER, ts=ts_at(0, 2), level="free", length=-1.0),
    make_event(3, "Roll Advert", **_FIRST_USER, ts=ts_at(0, 4)),
    make_event(4, "NextSong", **_FIRST_USER, ts=ts_at(14), session_id=2, length=50.5),
    make_event(5, "Cancel", **_FIRST_USER, ts=ts_at(14, 1), session_id=2, status=307),
    make_event(6, CANCELLATION, **_FIRST_USER, ts=ts_at(14, 3), session_id=2),
    make_event(7, "NextSong", **_SECOND_USER, ts=ts_at(1, 60), length=30.0),
    make_event(8, "Save Settings", **_SECOND_USER, ts=ts_at(7), session_id=2),
    make_event(9, "Error", **_THIRD_USER, ts=ts_at(7), status=404),
    make_event(10, DOWNGRADE, **_THIRD_USER, ts=ts_at(7, 720)),
    make_event(11, "NextSong", "", ts=None, status=None),
]
FEED_EVENTS = [make_event(12, level="trial", received_at=to_datetime(START_TS))] * 2
PREDICTIONS = [
    {
        "event_id": event_id,
        "run_name": "a",
        "label": label,
        "probability": [1 - score, score],
    }
    for event_id, (label, score) in enumerate(
        [(1, 0.9), (0, 0.9), (1, 0.6), (0, 0.2), (0, 0.1)]
    )
]

# Maps each query name to a (filter condition, expected rows) pair.
EXPECTED = {
    "session_summary": (
        "user_id IN (1, 3)",
        [
            (1, 1, 3, 2, 1, 0, 100.0, False, ts_at(0), ts_at(0, 4), "Roll Advert"),
            (1, 2, 3, 1, 0, 0, 50.5, True, ts_at(14), ts_at(14, 3), CANCELLATION),
            (3, 1, 2, 0, 0, 1, 0.0, True, ts_at(7), ts_at(7, 720), DOWNGRADE),
        ],
    ),
    "daily_activity": (
        "true",
        [
            (MARCH_3, 1, 1, 1, 0, 0, 1, 2, 0.0),
            (MARCH_4, 1, 1, 0, 0, 0, 1, 1, 0.0),
            (MARCH_10, 2, 1, 1, 0, 1, 2, 0, 0.5),
            (MARCH_17, 1, 0, 1, 1, 0, 1, 1, 1.0),
        ],
    ),
    "weekly_user_engagement": (
        "user_id = 1",
        [
            (1, MARCH_3, 1, 2, 0, 0, 1, None, None, False),
            (1, MARCH_10, 0, 0, 0, 0, 0, 2.0, 0.0, False),
            (1, MARCH_17, 1, 1, 0, 0, 0, 1.0, 1.0, True),
        ],
    ),
    "tier_spells": (
        "true",
        [
            (1, 1, "free", ts_at(0), ts_at(0, 4), 2, 2),
            (1, 2, "paid", ts_at(0, 4), None, 4, 1),
            (2, 1, "free", ts_at(1, 60), None, 2, 1),
            (3, 1, "paid", ts_at(7), None, 2, 0),
        ],
    ),
    "churn_funnel": (
        "true",
        [
            ("cancel", 1, 1, 1, 1, 0, 1.0, 120.0),
            ("downgrade", 0, 0, 0, 0, 1, None, None),
        ],
    ),
    "pages_before_churn": (
        "true",
        [
            ("NextSong", 4, 1, 1, (1 / 4) / (3 / 8)),
            ("Cancel", 1, 1, 1, 8 / 3),
            ("Error", 1, 1, 1, 8 / 3),
            ("Roll Advert", 1, 0, 0, 0.0),
            ("Save Settings", 1, 0, 0, 0.0),
        ],
    ),
    "weekly_retention": (
        "true",
        [
            (MARCH_3, 0, 2, 2, 1.0, 0),
            (MARCH_3, 1, 2, 1, 0.5, 0),
            (MARCH_3, 2, 2, 1, 0.5, 1),
            (MARCH_10, 0, 1, 1, 1.0, 1),
            (MARCH_10, 1, 1, 0, 0.0, 1),
        ],
    ),
    "churn_survival_curve": (
        "true",
        [
            ("free", 5, 2, 0, 1, 1.0),
            ("free", 14, 1, 1, 0, 0.0),
            ("paid", 0, 1, 1, 0, 0.0),
        ],
    ),
    "user_churn_labels": (
        "true",
        [
            (
                1,
                1,
                1,
                0,
                ts_at(0),
                ts_at(14, 3),
                ts_at(14, 3),
                CANCELLATION,
                14 + 3 / 1440,
            ),
            (2, 0, 0, 0, ts_at(1, 60), ts_at(7), None, None, 6 - 1 / 24),
            (3, 1, 0, 1, ts_at(7), ts_at(7, 720), ts_at(7, 720), DOWNGRADE, 0.5),
        ],
    ),
    "user_features_before_churn": (
        "true",
        [
            (
                1,
                1,
                "F",
                "paid",
                "Alder",
                "Kite",
                "Northeast",
                2,
                0,
                3,
                0,
                1,
                0,
                0,
                0,
                0,
                1.5,
            ),
            (
                2,
                0,
                "M",
                "free",
                "Undefined",
                "Undefined",
                "West",
                2,
                1,
                1,
                0,
                0,
                0,
                0,
                0,
                0,
                1.0,
            ),
            (3, 1, "U", "paid", "", "Undefined", None, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0.0),
        ],
    ),
    "churned_vs_stayed": (
        "action IN ('num_songs', 'errors_pages')",
        [
            (0, "num_songs", 1, 1, 1.0, 1.0, 0.5, 100.0),
            (0, "errors_pages", 1, 0, 0.0, 0.0, 0.0, 0.0),
            (1, "num_songs", 2, 3, 1.5, 1.5, 1.0, 100.0),
            (1, "errors_pages", 2, 1, 0.5, 0.5, 1 / 3, 100 / 3),
        ],
    ),
    "churn_rate_by_segment": (
        "dimension IN ('all', 'level', 'region')",
        [
            ("all", "all", 3, 2, 2 / 3, 1.0),
            ("level", "free", 1, 0, 0.0, 0.0),
            ("level", "paid", 2, 2, 1.0, 1.5),
            ("region", "Northeast", 1, 1, 1.0, 1.5),
            ("region", "Undefined", 1, 1, 1.0, 1.5),
            ("region", "West", 1, 0, 0.0, 0.0),
        ],
    ),
    "churn_by_action_rate": (
        "action IN ('num_advertisement', 'errors_pages')",
        [
            ("num_advertisement", 0, 1, 0, 0.0),
            ("num_advertisement", 20, 1, 1, 1.0),
            ("errors_pages", 0, 2, 1, 0.5),
        ],
    ),
    "lift_by_decile": (
        "true",
        [
            ("a", 1, 2, 1, 0.9, 0.5, 1.25, 0.5),
            ("a", 5, 1, 1, 0.6, 1.0, 2.5, 1.0),
            ("a", 7, 1, 0, 0.2, 0.0, 0.0, 1.0),
            ("a", 9, 1, 0, 0.1, 0.0, 0.0, 1.0),
        ],
    ),
    "engaged_cohort_attrition": (
        "step IN (0, 1, 2, 8)",
        [
            (0, "any", 3, 2, 10, 0),
            (1, "Save Settings", 1, 0, 2, 2),
            (2, "Thumbs Up", 0, 0, 0, 1),
            (8, "NextSong", 0, 0, 0, 0),
        ],
    ),
    "category_drift": (
        "field IN ('gender', 'level')",
        [
            ("gender", "F", 7, 1, 7 / 11, 1.0, "both", 4 / 11),
            ("gender", "M", 2, 0, 2 / 11, 0.0, "gone", 4 / 11),
            ("gender", "U", 2, 0, 2 / 11, 0.0, "gone", 4 / 11),
            ("level", "free", 4, 0, 4 / 11, 0.0, "gone", 1.0),
            ("level", "paid", 7, 0, 7 / 11, 0.0, "gone", 1.0),
            ("level", "trial", 0, 1, 0.0, 1.0, "new", 1.0),
        ],
    ),
    "activity_profile_report": (
        "section IN ('churn', 'gender_raw', 'level')",
        [
            ("churn", 1, "0", 9, 9 / 11),
            ("churn", 2, "1", 2, 2 / 11),
            ("gender_raw", 1, "F", 7, 7 / 11),
            ("gender_raw", 2, "M", 2, 2 / 11),
            ("gender_raw", 3, None, 2, 2 / 11),
            ("level", 1, "paid", 7, 7 / 11),
            ("level", 2, "free", 4, 4 / 11),
        ],
    ),
    # With nine non-churn events and two churn events, each churn event is counted four times.
    "device_distribution": (
        "section != 'browser_raw'",
        [
            ("browser", 1, "Kite", 9),
            ("browser", 2, "Undefined", 8),
            ("os", 1, "Alder", 9),
            ("os", 2, "", 5),
            ("os", 3, "Undefined", 3),
        ],
    ),
    "top_locations": (
        "true",
        [(1, "Ash, MA", 9), (2, "Nowhere", 5), (3, "Fir, WA", 2), (4, None, 1)],
    ),
    "distinct_states": ("true", [(1, None), (2, " MA"), (3, " WA")]),
    "songs_per_hour": ("true", [(0, 3), (1, 1), (None, 1)]),
    "songs_per_weekday": ("true", [(2, "Mon", 3), (3, "Tue", 1), (None, None, 1)]),
    "failures_by_device": (
        "true",
        [
            ("Alder", "Kite", 6, 1, 0, 1 / 6, 0, 1, 0),
            ("Undefined", "Undefined", 3, 0, 0, 0.0, 0, 1, 0),
            ("", "Undefined", 2, 0, 1, 0.5, 1, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        EVENT_LOG,
        FEED_EVENTS,
        predictions=PREDICTIONS,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, worked_dir, name):
    condition, expected_rows = EXPECTED[name]
    assert_same_rows(QUERIES[name](spark, worked_dir).filter(condition), expected_rows)


def test_feature_correlations_match_hand_computed_values(spark, tmp_path):
    # Two users visit all eight action pages, then one churns. Oversampling that event gives 16 rows
    # with label 1, all among that user's 24 of the 32 rows, so the correlation is 1 / sqrt(3).
    visits = [(page, user_id) for user_id in "12" for page in ACTION_PAGES.values()] + [
        (DOWNGRADE, "1")
    ]
    data_dir = write_tables(
        tmp_path,
        [make_event(event_id, *visit) for event_id, visit in enumerate(visits)],
    )
    correlations_df = QUERIES["feature_correlations"](spark, data_dir)
    assert correlations_df.count() == 120
    assert_same_rows(correlations_df.dropna(), [("label", "num_songs", 32, 3**-0.5)])

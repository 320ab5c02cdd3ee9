"""Tests for column expressions against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ebbwatch.functions import devices, places, times
from ebbwatch.functions.draws import hash_percent_bucket
from ebbwatch.functions.events import is_churn, parse_user_id
from ebbwatch.sources.tables import create_small_df


def evaluate(spark, schema: str, values, *columns) -> dict:
    """Map each input value to its result, or to a tuple of results for multiple expressions."""
    df = create_small_df(spark, [(value,) for value in values], schema)
    rows = df.select("*", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_parses_user_id(spark):
    expected = {
        "7": 7,
        " 7 ": 7,
        "\t007\n": 7,
        "+7": 7,
        "-7": -7,
        "2147483647": 2**31 - 1,
    }
    expected |= dict.fromkeys(
        [None, "", " ", "7.5", "7.", "1e1", "7 7", "x", "2147483648", "٧"]
    )
    assert evaluate(spark, "user_id string", expected, parse_user_id()) == expected


def test_churn_pages_match_exactly(spark):
    expected = {"Cancellation Confirmation": True, "Submit Downgrade": True}
    expected |= dict.fromkeys(
        [None, "Downgrade", "submit downgrade", "Submit Downgrade "], False
    )
    assert evaluate(spark, "page string", expected, is_churn()) == expected


def test_churn_pages_are_configurable(spark):
    expected = {"Close Account": True, "Submit Downgrade": False}
    assert (
        evaluate(spark, "page string", expected, is_churn(["Close Account"]))
        == expected
    )


def test_parses_os_and_browser_from_user_agent(spark):
    expected = {
        '"Sail/5.0 (Alder NT 6.1) Kite/36.0.1985.143 Skiff/537.36"': ("Alder", "Skiff"),
        "Sail/5.0 (Z11; Birch x86_64) Ember/31.0": ("Z11", "Ember"),
        "Sail/5.0 (compatible; Old 10.0; Tine/6.0)": ("compatible", "Undefined"),
        "Sail/5.0 (Système 4) Écume/3.1": ("", "Undefined"),
        "fetch/8.0": ("", "Undefined"),
        "": ("", "Undefined"),
        None: ("Undefined", "Undefined"),
    }
    columns = devices.device_columns().values()
    assert evaluate(spark, "user_agent string", expected, *columns) == expected


def test_extracts_state_and_region_from_location(spark):
    expected = {
        "Ash, MA": (" MA", "Northeast"),
        "Oak-Elm, KY-IN": (" KY-IN", "South"),
        "Ash,WA ": ("WA ", "West"),
        "Ash, Elm County, IL": (" Elm County", None),
        "Ash, ma": (" ma", None),
        "Ash,": ("", None),
        "Nowhere": (None, None),
        None: (None, None),
    }
    state = places.extract_state_field()
    region = places.census_region(places.extract_state_code(state))
    assert evaluate(spark, "location string", expected, state, region) == expected


def test_all_states_and_dc_map_to_exactly_one_region():
    codes = " ".join(places.CENSUS_REGIONS.values()).split()
    assert len(codes) == len(set(codes)) == 51


@pytest.mark.usefixtures("foreign_session")
def test_time_parts_are_utc(spark):
    expected = {
        1_704_585_599_999: (13, "2024-01-06 23:59:59", 7, 23),
        1_704_585_600_000: (13, "2024-01-07 00:00:00", 1, 0),
        1_741_487_400_000: (13, "2025-03-09 02:30:00", 1, 2),
        1_704_585_600: (10, "1970-01-20 17:29:45", 3, 17),
        0: (1, "1970-01-01 00:00:00", 5, 0),
        253_402_300_799_999: (15, "9999-12-31 23:59:59", 6, 23),
        253_402_300_800_000: (15, None, None, None),
        -1: (2, None, None, None),
        None: (None, None, None, None),
    }
    columns = (
        times.digit_count(),
        times.format_datetime(),
        times.day_of_week(),
        times.hour_of_day(),
    )
    assert evaluate(spark, "ts bigint", expected, *columns) == expected


def test_weeks_start_on_monday(spark):
    expected = {
        1_740_959_999_999: date(2025, 2, 24),
        1_740_960_000_000: date(2025, 3, 3),
    }
    assert (
        evaluate(spark, "ts bigint", expected, times.week_start(times.epoch_week()))
        == expected
    )


def test_percent_bucket_matches_documented_hash(spark):
    assert evaluate(spark, "key int", [7], hash_percent_bucket(1234, F.col("key"))) == {
        7: 99
    }

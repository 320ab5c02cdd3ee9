"""Test data builders. All users, lines and predictions are synthetic, including corrupt ones."""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.times import DAY_MS, HOUR_MS
from ebbwatch.operators.cleaning import prepare_events
from ebbwatch.schema import ACTION_PAGES, CHURN_PAGES, EVENT_COLUMNS
from ebbwatch.sources.json_lines import JSON_KEYS

# Monday 2025-03-03 00:00:00 UTC.
START_TS = 1_740_960_000_000

_TYPES = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
LOG_SCHEMA = pa.schema(
    [
        ("event_id", pa.int64()),
        *((name, _TYPES[dtype]) for name, dtype in EVENT_COLUMNS.items()),
    ]
)
FEED_SCHEMA = LOG_SCHEMA.append(pa.field("received_at", pa.timestamp("us")))
LINE_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
)
PREDICTION_SCHEMA = pa.schema(
    {
        "event_id": pa.int64(),
        "run_name": pa.string(),
        "label": pa.float64(),
        "raw_prediction": pa.list_(pa.float64()),
        "probability": pa.list_(pa.float64()),
        "prediction": pa.float64(),
    }
)


def make_event(
    event_id: int, page: str = "NextSong", user_id: str = "1", **overrides
) -> dict:
    """Build an event from default values and the given column overrides."""
    defaults = {
        "gender": "F",
        "level": "paid",
        "session_id": 1,
        "status": 200,
        "ts": START_TS + event_id,
    }
    return {
        **defaults,
        "event_id": event_id,
        "page": page,
        "user_id": user_id,
        **overrides,
    }


def to_datetime(ts: int, microseconds: int = 0) -> datetime:
    """Convert epoch milliseconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(milliseconds=ts, microseconds=microseconds)


def make_df(
    spark: SparkSession, rows: Sequence[dict], schema: pa.Schema = LOG_SCHEMA
) -> DataFrame:
    """Build a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def make_events_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame of prepared events from raw log rows."""
    return prepare_events(make_df(spark, rows))


def write_rows(path: Path, rows: Sequence[dict], schema: pa.Schema) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, log=(), feed=(), lines=(), predictions=()) -> str:
    """Write the four input tables to `folder`. Omitted tables are written empty."""
    write_rows(folder / "activity_log.parquet", log, LOG_SCHEMA)
    write_rows(folder / "activity_feed.parquet", feed, FEED_SCHEMA)
    write_rows(folder / "activity_lines.parquet", lines, LINE_SCHEMA)
    write_rows(folder / "past_predictions.parquet", predictions, PREDICTION_SCHEMA)
    return str(folder)


_NAN, _INF = float("nan"), float("inf")

# Per column: (typical values, edge cases). Edge cases are sampled with probability 1/7.
_VALUES = {
    "auth": (["Logged In"], [None, "", " ", "\t", "Guest"]),
    "gender": (["F", "M"], [None, "", "f", "U", "é", "é", "～", "\U0001f3b5"]),
    "length": ([200.5, 31.25], [None, 0.0, -0.0, -1.0, _NAN, _INF]),
    "level": (["free", "paid"], [None, "Paid", "", "Undefined"]),
    "location": (
        ["Ash, MA", "Oak-Elm, KY-IN", "Fir, WA", "Yew, IL"],
        [
            None,
            "",
            "Nowhere",
            "Ash,",
            ",",
            "A, B, TX",
            "A,  NY ",
            "A, ny",
            "A,\tNY",
            "A, -NY",
        ],
    ),
    "page": (
        [*ACTION_PAGES.values(), *["NextSong"] * 8, "Home", "Cancel", "Downgrade"],
        [
            *CHURN_PAGES * 3,
            None,
            "",
            "nextsong",
            "NextSong ",
            "submit downgrade",
            "Undefined",
        ],
    ),
    "session_id": ([1, 2, 3], [None, 0, -1, 2**63 - 1]),
    "song": (["One", "Two"], [None, "", 'a "b" \\ \t', " ", "歌" * 3000]),
    "status": ([200, 307], [None, 404, -1]),
    "user_agent": (
        [
            '"Sail/5.0 (Alder NT 6.1) Kite/36.0.1 Skiff/537.36"',
            "Sail/5.0 (Z11; rv:31) Ember/31.0",
        ],
        [
            None,
            "",
            "fetch/8.0",
            "Sail (Système 4) Écume/3.1",
            "Sail (Undefined x) Undefined/1.0",
            "Sail (Birch\x0bx)\x0bKite/1 2",
            "Sail (Birch; x) Kite/123\n",
            "Sail (Birch; x) Kite/1\n2",
        ],
    ),
    "user_id": (
        [*["7"] * 8, *map(str, range(10, 26))],
        [
            None,
            "",
            " ",
            "\t7\n",
            "007",
            "+7",
            "-7",
            "7.5",
            "1e1",
            "٧",
            "\x007",
            "x",
            "2147483648",
        ],
    ),
}
_LOYAL_USERS = [str(user_id) for user_id in range(19, 26)]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    START_TS // 1000,
    10**12 - 1,
    10**13,
    253_402_300_800_000,
    2**63 - 1,
]

# Deliberately malformed or unusual JSON lines.
_EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    "{}",
    ' {"page":"Home"} ',
    '{"page":\r"Home"}',
    '{"page":"Ho',
    '{"page":"Home"} trailing',
    '{"page":"Home"}{"page":"Help"}',
    '{"page":"Home"},{"page":"Help"}',
    '{"a":1}],"items":[{"page":"X"}',
    '{"a":1}],"items":[{"seal":"0"},{"page":"X"}',
    '[{"page":"Home"}]',
    "{'page':'Home'}",
    "null",
    "17",
    "restarted",
    '{"ts":"soon"}',
    '{"ts":"17"}',
    '{"ts":1.5}',
    '{"status":true}',
    '{"sessionId":9223372036854775808}',
    '{"length":"NaN"}',
    '{"length":3,"userId":12,"song":true,"auth":[1,2]}',
    '{"Page":"Home","PAGE":null,"client":{"page":"Error"},"seal":"x","fault":1}',
    '{"p\\u0061ge":"H\\u00f6me","tags":[],"":1,"ratio":1,"wide":18446744073709551616}',
    '{"ratio":0.5,"flag":false}',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small tables with many nulls, ties, duplicates, boundary values and one hot user id."""
    rng = random.Random(seed)
    log = _make_edge_case_events(rng, range(-5, 1500))
    log.append(make_event(1500, "Submit Downgrade", "99"))

    feed = _make_edge_case_events(
        rng, [*rng.sample(range(1500), 150), *range(2000, 2600)], days=2
    )
    feed.append(make_event(1500, "Home", "98", level="trial", gender="X"))
    for row in feed:
        sent_ts = (
            row["ts"]
            if row["ts"] and abs(row["ts"] - START_TS) < 9 * DAY_MS
            else START_TS
        )
        row["received_at"] = to_datetime(
            sent_ts + rng.choice([0, 0, DAY_MS]), rng.choice([0, 1])
        )
    feed += rng.choices(feed, k=30) + [feed[200]] * 300
    rng.shuffle(feed)

    return {
        "log": log,
        "feed": feed,
        "lines": _as_lines(rng, log[:700]),
        "predictions": _make_edge_case_predictions(rng),
    }


def make_churn_signal_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Build the edge-case tables plus 300 users whose thumbs-down counts correlate with churn."""
    rng = random.Random(seed)
    tables = make_edge_case_tables()
    event_ids = count(10_000)
    for user_id in range(1000, 1300):
        is_at_risk = user_id % 3 == 0
        frequent_pages = ["NextSong"] * 3 + [
            "Thumbs Down" if is_at_risk else "Thumbs Up"
        ]
        pages = [
            *ACTION_PAGES.values(),
            *rng.choices(frequent_pages, k=rng.randrange(15, 30)),
        ]
        if rng.random() < (0.95 if is_at_risk else 0.02):
            pages.append(rng.choice(CHURN_PAGES))
        first_ts = START_TS + rng.randrange(30 * DAY_MS)
        for minute, page in enumerate(pages):
            tables["log"].append(
                make_event(
                    next(event_ids), page, str(user_id), ts=first_ts + 60_000 * minute
                )
            )
        tables["feed"].append(
            make_event(
                next(event_ids), "Home", str(user_id), received_at=to_datetime(START_TS)
            )
        )
    return {**tables, "lines": _as_lines(rng, tables["log"])}


def _as_lines(rng: random.Random, log: Sequence[dict]) -> list[dict]:
    json_lines = [
        json.dumps({JSON_KEYS.get(name, name): row.get(name) for name in EVENT_COLUMNS})
        for row in log
        if row.get("length") not in (_NAN, _INF)
    ]
    file_names = ["a.json", "b c+d%20=é.json"]
    lines = [
        (rng.choice(file_names), text) for text in json_lines + _EDGE_CASE_LINES * 2
    ] + [("blank.json", "")]
    return [
        {"line_id": line_id, "file_name": file_name, "line_text": text}
        for line_id, (file_name, text) in enumerate(lines)
    ]


def _make_edge_case_events(
    rng: random.Random, event_ids: Sequence[int], days: int = 60
) -> list[dict]:
    rows = []
    for event_id in event_ids:
        if rows and rng.random() < 0.05:
            rows.append({**rng.choice(rows), "event_id": event_id})
            continue
        row = {
            name: rng.choice(pools[rng.random() < 1 / 7])
            for name, pools in _VALUES.items()
        }
        if row["user_id"] in _LOYAL_USERS and row["page"] in CHURN_PAGES:
            row["page"] = "Thumbs Up"
        day = rng.choice([0, 0, 1, 1, 6, 7, 8, 29, 50]) % days
        ts = (
            START_TS
            + day * DAY_MS
            + rng.choice([0, 1, 2, 23]) * HOUR_MS
            + rng.choice([-1, 0, 0, 1])
        )
        row["ts"] = rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else ts
        rows.append({**row, "event_id": event_id})
    return rows


def _make_edge_case_predictions(rng: random.Random) -> list[dict]:
    scores = [
        0.0,
        -0.0,
        1.0,
        0.07,
        0.29,
        0.57,
        0.5700000000000001,
        0.995,
        1e-300,
        1.5,
        -0.1,
        _NAN,
    ]
    labels_by_run = {
        "mixed": [0.0, 1.0, None, 2.0],
        "no churn": [0.0],
        "all churn": [1.0],
        "blind": [None],
    }
    rows = []
    for event_id in range(400):
        run_name = rng.choice(list(labels_by_run))
        score = rng.choice([rng.choice(scores), rng.random()])
        probabilities = rng.choice(
            [*[[1 - score, score]] * 12, None, [], [score], [score, None]]
        )
        row = {
            "event_id": event_id,
            "run_name": run_name,
            "label": rng.choice(labels_by_run[run_name]),
            "raw_prediction": probabilities,
            "probability": probabilities,
            "prediction": rng.choice([0.0, 0.0, 1.0, None, 0.5]),
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows

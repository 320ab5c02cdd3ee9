"""Feature engineering for the event model, with one query per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import encoding, engagement, resampling
from ebbwatch.operators.cleaning import prepare_events
from ebbwatch.operators.encoding import ModelInput
from ebbwatch.operators.resampling import ClassBalance
from ebbwatch.operators.skew import Lookup
from ebbwatch.operators.statistics import correlations
from ebbwatch.plans.event_model import feature_dataset
from ebbwatch.plans.ingest import replay_delivery
from ebbwatch.queries import shared_sql as sql
from ebbwatch.schema import FEATURES, USER_FEATURES
from ebbwatch.sources.tables import read_line_archive, read_log
from ebbwatch.sources.workspace import create_scratch_folder

_WITH_MODEL_ROWS = f"WITH {sql.LOG_EVENTS}, {sql.MODEL_ROWS}"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_events(read_log(spark, data_dir))


def resample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance and the row counts before and after oversampling."""
    return resampling.resample_summary(_events(spark, data_dir))


RESAMPLE_SUMMARY_SQL = f"""{_WITH_MODEL_ROWS}
SELECT *, (SELECT count(*) FROM activity_log) AS n_before,
    (SELECT count(*) FROM oversampled) AS n_after,
    (SELECT count(*) FROM oversampled WHERE churn = 0) AS n_class0,
    (SELECT count(*) FROM oversampled WHERE churn = 1) AS n_class1
FROM imbalance
"""


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by replicating each churn event according to the imbalance ratio."""
    events = _events(spark, data_dir)
    return resampling.oversample(events, ClassBalance.measure(events))


OVERSAMPLE_MINORITY_SQL = f"""{_WITH_MODEL_ROWS}
SELECT event_id, replica, {sql.STORED_COLUMNS}, churn FROM oversampled
"""


def user_engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine engagement features per user from the oversampled log."""
    events = _events(spark, data_dir)
    return engagement.engagement_features(events, ClassBalance.measure(events))


USER_ENGAGEMENT_FEATURES_SQL = f"{_WITH_MODEL_ROWS} SELECT * FROM engagement"


def fully_engaged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the event model's cohort: users who visited all eight feature pages."""
    return engagement.select_fully_engaged_users(_events(spark, data_dir))


FULLY_ENGAGED_USERS_SQL = f"""{_WITH_MODEL_ROWS}
SELECT user_id, count(*) AS n_events, count(*) FILTER (churn = 1) AS n_churn_events
FROM described JOIN engaged USING (user_id) GROUP BY user_id
"""


def engaged_cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, churned users and events remaining after each feature page filter."""
    return engagement.cohort_attrition(_events(spark, data_dir))


ENGAGED_COHORT_ATTRITION_SQL = f"""
WITH {sql.LOG_EVENTS},
steps AS (
    SELECT range::INTEGER AS step, ['Save Settings', 'Thumbs Up', 'Roll Advert', 'Thumbs Down',
        'Add to Playlist', 'Add Friend', 'Error', 'NextSong'][1:range] AS required
    FROM range(9)),
visitors AS (
    SELECT user_id, list(DISTINCT page) AS visited, max(churn) AS churned, count(*) AS n
    FROM described WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT step, coalesce(required[-1], 'any') AS required_page, count(user_id) AS n_users,
    count(*) FILTER (churned = 1) AS n_churners, coalesce(sum(n), 0)::BIGINT AS n_events,
    coalesce(lag(n_users) OVER (ORDER BY step) - n_users, 0) AS users_lost
FROM steps LEFT JOIN visitors ON list_has_all(visited, required) GROUP BY step, required
"""


def attach_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fully engaged user's nine features to their oversampled events."""
    events = _events(spark, data_dir)
    balance = ClassBalance.measure(events)
    user_lookup = Lookup.compute(engagement.engagement_features(events, balance))
    enriched = resampling.oversample(
        engagement.attach_user_features(events, user_lookup), balance
    )
    return enriched.select(
        "event_id", "replica", "user_id", "page", "churn", *USER_FEATURES
    )


ATTACH_USER_FEATURES_SQL = f"""{_WITH_MODEL_ROWS}
SELECT event_id, replica, user_id, page, churn, {sql.USER_FEATURE_COLUMNS} FROM attached
"""


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the value-to-index dictionaries for gender, tier, OS and browser."""
    events = _events(spark, data_dir)
    return encoding.build_event_dictionary_entries(events, ClassBalance.measure(events))


CATEGORY_DICTIONARIES_SQL = f"{_WITH_MODEL_ROWS} SELECT * FROM dictionaries"


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and 15 features for each oversampled event from a fully engaged user."""
    return ModelInput.build(_events(spark, data_dir)).rows()


MODEL_INPUT_ROWS_SQL = f"{_WITH_MODEL_ROWS} SELECT * FROM model_rows"


def normalized_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize each row's 15 features to produce the classifier input."""
    vectors = encoding.add_vectors(model_input_rows(spark, data_dir))
    return vectors.selectExpr(
        "event_id", "replica", "label", *encoding.unpacked_features()
    )


NORMALIZED_FEATURE_VECTORS_SQL = f"""{_WITH_MODEL_ROWS}
SELECT event_id, replica, label, {sql.UNIT_COLUMNS} FROM vectors
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80:20 train/test split that is deterministic across runs and clusters."""
    splits = resampling.assign_splits(attach_user_features(spark, data_dir))
    return splits.selectExpr("event_id", "replica", "double(churn) AS label", "part")


TRAIN_TEST_SPLIT_SQL = (
    f"{_WITH_MODEL_ROWS} SELECT event_id, replica, label, part FROM vectors"
)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise label and feature correlations to detect redundancy or label leakage."""
    weighted_rows = ModelInput.build(_events(spark, data_dir)).weighted_rows()
    return correlations(weighted_rows, ["label", *FEATURES])


FEATURE_CORRELATIONS_SQL = f"""{_WITH_MODEL_ROWS},
names AS (SELECT unnest(['label'] || {sql.FEATURE_NAMES}) AS name, unnest(range(1, 17)) AS i),
numbers AS (SELECT [label] || raw AS x FROM vectors)
SELECT a.name AS column_a, b.name AS column_b, count(x) AS n,
    if(min(x[a.i]) < max(x[a.i]) AND min(x[b.i]) < max(x[b.i]), corr(x[a.i], x[b.i]), NULL)
        AS correlation
FROM names a JOIN names b ON a.i < b.i LEFT JOIN numbers ON true GROUP BY a.name, b.name
"""


def export_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature dataset from the JSON log and export it as JSON files."""
    features = feature_dataset(
        spark, replay_delivery(read_line_archive(spark, data_dir))
    )
    output_dir = create_scratch_folder(spark, "features")
    features.write.json(output_dir, mode="overwrite")
    exported = spark.read.schema(features.schema).json(output_dir)
    return exported.selectExpr("label", *FEATURES, *encoding.unpacked_features())


EXPORT_FEATURE_DATASET_SQL = f"""
WITH {sql.LINE_EVENTS}, {sql.MODEL_ROWS}
SELECT label, {sql.FEATURE_COLUMNS}, {sql.UNIT_COLUMNS} FROM vectors
"""

"""A fitted classifier bundled with the feature encoder used to train it."""

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.models.classifiers import score
from ebbwatch.operators.cleaning import deduplicate_events, filter_user_events
from ebbwatch.operators.encoding import (
    FeatureEncoder,
    add_vectors,
    collect_equivalent_events,
)

_SCORE_COLUMNS = ("user_id", "known_user", "label", "probability", "prediction")


@dataclass(frozen=True)
class ChurnScorer:
    """An encoder and model for scoring new events without the training log or refitting."""

    encoder: FeatureEncoder
    model: Model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnScorer":
        """Load a scorer written by `save`."""
        (model,) = PipelineModel.load(f"{path}/model").stages
        return cls(FeatureEncoder.load(spark, path), model)

    def save(self, path: str) -> None:
        """Write the encoder's dictionaries, user features and the classifier to a new directory."""
        self.encoder.save(path)
        # A PipelineModel records the classifier's type, so `load` works for any classifier.
        PipelineModel([self.model]).save(f"{path}/model")

    def score_events(self, events: DataFrame) -> DataFrame:
        """Score every event that has a user, including unseen users and categories."""
        features_df = self.encoder.transform(events, engaged_only=False)
        return score(self.model, add_vectors(features_df)).select(
            "event_id", *_SCORE_COLUMNS
        )

    def score_deliveries(self, events: DataFrame) -> DataFrame:
        """Score events like `score_events`, deduplicating those delivered more than once.

        A user's nearby events with identical features are parsed, looked up and scored as a group.
        """
        features_df = self.encoder.transform_merged(
            collect_equivalent_events(filter_user_events(events))
        )
        event_id_col = F.explode("event_ids").alias("event_id")
        scored_df = score(self.model, add_vectors(features_df)).select(
            event_id_col, *_SCORE_COLUMNS
        )
        return deduplicate_events(scored_df)

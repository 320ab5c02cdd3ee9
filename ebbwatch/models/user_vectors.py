"""Encode per-user features as input vectors for the user-level models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.models.examples import Examples, build_weighted_examples
from ebbwatch.operators.profiling import stack_values
from ebbwatch.operators.resampling import ClassBalance
from ebbwatch.operators.skew import Lookup, join_lookup
from ebbwatch.operators.users import USER_CATEGORIES
from ebbwatch.schema import ACTIONS, USER_FEATURES

# Pseudo-count, in users, for smoothing a category value's churn rate towards the overall rate.
SMOOTHING_USERS = 20

_VOLUME_FEATURES = ("active_days", *USER_FEATURES)


@dataclass(frozen=True)
class UserEncoder:
    """Encoder holding the class balance and category lifts fitted on the training users.

    A value's lift is its smoothed churn rate divided by the overall rate. This target encoding
    uses one feature per category regardless of cardinality. Null is treated as a distinct value,
    and unseen values get a lift of 1.
    """

    balance: ClassBalance
    lifts: Lookup
    volumes: Sequence[str]

    @classmethod
    def fit(
        cls, train: DataFrame, extra_volume_features: Sequence[str] = ()
    ) -> "UserEncoder":
        """Fit on labelled user features. Any `extra_volume_features` must be non-negative."""
        balance = ClassBalance.measure(train.withColumnRenamed("label", "churn"))
        users_per_churner = (balance.n_majority + balance.n_minority) / max(
            balance.n_minority, 1
        )
        lift = (F.sum("label") * users_per_churner + SMOOTHING_USERS) / (
            F.count("*") + SMOOTHING_USERS
        )
        values = stack_values(
            train, {name: F.col(name) for name in USER_CATEGORIES}, ["label"]
        )
        lifts = values.groupBy("section", "value").agg(lift.alias("lift"))
        return cls(
            balance, Lookup.compute(lifts), (*_VOLUME_FEATURES, *extra_volume_features)
        )

    def transform(self, users: DataFrame) -> DataFrame:
        """Add the `features` array."""
        with_lifts = users
        for name in USER_CATEGORIES:
            category_lifts = self.lifts.rows.filter(F.col("section") == name)
            category_lifts = category_lifts.selectExpr(
                _null_safe_join_key("value"), f"lift AS {name}_lift"
            )
            keyed = with_lifts.selectExpr("*", _null_safe_join_key(name))
            with_lifts = join_lookup(
                keyed, self.lifts.subset(category_lifts), ["key"], "left", "user_id"
            )
            with_lifts = with_lifts.drop("key")
        features = f"array({', '.join(self._features())}) AS features"
        return with_lifts.selectExpr(*users.columns, features)

    def examples(self, vectors: DataFrame) -> Examples:
        """Build weighted examples from transformed training rows, oversampling churned users."""
        oversampled = vectors.withColumn("weight", self.balance.weight("label"))
        return build_weighted_examples(oversampled, len(self._features()))

    def _features(self) -> list[str]:
        """Return SQL expressions for log volumes, log rates and category lifts.

        All features are non-negative, as naive Bayes requires.
        """
        return [
            *(f"log1p({name})" for name in self.volumes),
            *(
                f"log1p(100 * {name} / (num_songs + 10))"
                for name in ACTIONS
                if name != "num_songs"
            ),
            *(f"ifnull({name}_lift, 1)" for name in USER_CATEGORIES),
        ]


def _null_safe_join_key(column: str) -> str:
    """Return SQL for a non-null string join key that keeps null distinct from all other values."""
    return f"ifnull('=' || {column}, '') AS key"

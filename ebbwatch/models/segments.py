"""User segmentation by engagement using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.concurrency import run_concurrently
from ebbwatch.operators.statistics import add_log_scores
from ebbwatch.schema import SEED, USER_FEATURES
from ebbwatch.sources.tables import create_small_df
from ebbwatch.sources.workspace import cached, materialize


def segment_users_by_engagement(
    users: DataFrame, k: int = 4, n_restarts: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each user's segment, distance to its centroid, and the segment's churn rate.

    The segment count is `k`, capped at the number of distinct feature vectors. Segments are
    numbered by descending size. Labels are not used for clustering.
    """
    users = materialize(users.select("user_id", "label", *USER_FEATURES))
    points = add_log_scores(users, USER_FEATURES).withColumn(
        "features", array_to_vector("point")
    )
    k = points.select("point").distinct().limit(k).count()
    if k < 2:
        clustered_df = points.withColumn("cluster", F.lit(0))
    else:
        clustered_df = _fit_best_kmeans(points, k, n_restarts, seed).transform(points)

    mean_exprs = ", ".join(f"avg(point[{i}])" for i in range(len(USER_FEATURES)))
    clusters = (
        clustered_df.groupBy("cluster")
        .agg(
            F.count("*").alias("n_users"),
            F.min("user_id").alias("first_user"),
            F.avg("label").alias("churn_rate"),
            F.expr(f"array({mean_exprs}) AS centre"),
        )
        .collect()
    )
    clusters.sort(key=lambda row: (-row.n_users, row.first_user))
    segments = create_small_df(
        users.sparkSession,
        [
            (row.cluster, rank, row.churn_rate, row.centre)
            for rank, row in enumerate(clusters)
        ],
        "cluster int, segment int, segment_churn_rate double, centre array<double>",
    )
    squared_diffs = (
        f"pow(point[{i}] - centre[{i}], 2)" for i in range(len(USER_FEATURES))
    )
    return clustered_df.join(F.broadcast(segments), "cluster").selectExpr(
        "user_id",
        "label",
        "segment",
        f"sqrt({' + '.join(squared_diffs)}) AS distance",
        "segment_churn_rate",
    )


def _fit_best_kmeans(
    points: DataFrame, k: int, n_restarts: int, seed: int
) -> KMeansModel:
    """Return the lowest-cost model of several runs, as one can converge to a poor local minimum."""
    # With many duplicate points, an initialization step may add only one new centroid.
    kmeans = KMeans(
        k=k, initSteps=k + 1, maxIter=100, tol=0.01, predictionCol="cluster"
    )
    runs = [kmeans.copy({kmeans.seed: seed + i}) for i in range(n_restarts)]
    with cached(points.sortWithinPartitions("user_id").select("features")) as vectors:
        models = run_concurrently(
            points.sparkSession, [partial(run.fit, vectors) for run in runs]
        )
    return min(models, key=lambda model: model.summary.trainingCost)

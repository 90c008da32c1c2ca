"""Group zones by the shape of their day: offices, night life, homes and airfields."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, expr, lit, sqrt, zip_with
from pyspark.util import inheritable_thread_target

from kerbside.operators.regression import NotConvergedError
from kerbside.sources.scratch import checkpoint
from kerbside.trips import PICKUP_ID, pickup_hour

HOURS = range(24)
# A fit that needs more steps than this has gone wrong, and is refused.
STEP_LIMIT = 2000


def build_daily_profiles(valid: DataFrame, min_trips: int = 20) -> DataFrame:
    """For each pickup id with enough trips, the shares of them in each hour as ``profile``."""
    counts = valid.groupBy(PICKUP_ID, pickup_hour()).count()
    shares = (expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in HOURS)
    return (
        counts.groupBy(PICKUP_ID)
        .agg(F.sum("count").alias("trip_count"), array(*shares).alias("profile"))
        .filter(col("trip_count") >= min_trips)
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, restarts: int = 8
) -> DataFrame:
    """Give each id a cluster, named after its least id, and its ``distance`` from the mean.

    k-means can settle in a poor division, so it is run from several seeds and the tightest is kept.
    With no more ids than clusters, each id is a cluster of its own.
    """
    profiles = checkpoint(profiles)
    if profiles.count() <= clusters:
        assigned = profiles.withColumn("prediction", col(PICKUP_ID))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        assigned = _fit_best_kmeans(points, clusters, restarts).transform(points)

    means = assigned.groupBy("prediction").agg(
        F.min(PICKUP_ID).alias("cluster_id"),
        array(*(expr(f"avg(profile[{hour}])") for hour in HOURS)).alias("mean"),
    )
    squares = zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(
        aggregate(squares, lit(0.0), lambda so_far, square: so_far + square)
    )
    return assigned.join(means, "prediction").select(
        PICKUP_ID, "trip_count", "cluster_id", distance.alias("distance")
    )


def _fit_best_kmeans(points: DataFrame, clusters: int, restarts: int) -> KMeansModel:
    """The fits are many small jobs each, so they run side by side."""

    def fit(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=clusters, seed=seed, maxIter=STEP_LIMIT, tol=1e-6, solver="row"
        )
        model = k_means.fit(points)
        if model.summary.numIter >= STEP_LIMIT:
            raise NotConvergedError(
                f"the clusters are still changing after {STEP_LIMIT} steps"
            )
        return model

    with ThreadPoolExecutor(restarts) as pool:
        models = pool.map(
            inheritable_thread_target(points.sparkSession)(fit), range(restarts)
        )
        return min(models, key=lambda model: model.summary.trainingCost)

"""K-means clustering of series by annual seasonality profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtide.runtime import checkpointed, map_concurrently

MAX_ITERATIONS = 50


def cluster_profiles(
    profiles_df: DataFrame, n_clusters: int, seed: int, n_init: int = 4
) -> DataFrame:
    """Add the k-means ``cluster`` of each row's ``profile``, numbered from 1 by the position of the centroid's peak.

    A single run can converge to a poor local optimum, so several run concurrently and the lowest-cost model is used.
    """
    features_df = checkpointed(
        profiles_df.sortWithinPartitions("profile").withColumn(
            "features", array_to_vector(F.col("profile"))
        )
    )
    if features_df.isEmpty():
        return features_df.select(*profiles_df.columns, F.lit(1).alias("cluster"))

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, maxIter=MAX_ITERATIONS, seed=seed + seed_offset
        ).fit(features_df)

    models = map_concurrently(profiles_df.sparkSession, fit_kmeans, range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    peaks = [
        (int(centroid.argmax()), *centroid) for centroid in best_model.clusterCenters()
    ]
    labels = F.lit([sorted(peaks).index(peak) + 1 for peak in peaks])
    return best_model.transform(features_df).select(
        *profiles_df.columns, labels[F.col("prediction")].alias("cluster")
    )

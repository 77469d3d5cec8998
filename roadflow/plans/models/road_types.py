"""Cluster segments by daily speed profile, such as morning-peak or evening-peak roads."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    var_pop,
    when,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.operators.dedup import observations
from roadflow.sinks.catalog import create_scratch_database
from roadflow.sinks.tables import replace_table
from roadflow.sources.dataset import Dataset

# The hours of each part of the day.
DAY_PARTS = {
    "morning": range(6, 10),
    "midday": range(10, 15),
    "evening": range(15, 20),
    "night": [*range(20, 24), *range(6)],
}

# k-means can converge to a poor local optimum. Restart while the unexplained variance ratio exceeds this.
_CONVERGENCE_THRESHOLD = 0.4
_MAX_ATTEMPTS = 5


def day_shapes(observations_df: DataFrame, min_observations: int = 20) -> DataFrame:
    """Return each segment's mean speed per day part divided by its overall mean, or 1 if unobserved."""
    hour = F.hour("last_update")
    overall_mean = avg("speed")
    speed_ratios = (
        coalesce(
            try_divide(avg(when(hour.isin(*hours), col("speed"))), overall_mean),
            lit(1.0),
        )
        for hours in DAY_PARTS.values()
    )
    return (
        observations_df.groupBy("segment_id")
        .agg(
            ((count("*") >= min_observations) & (overall_mean > 0)).alias("has_shape"),
            *speed_ratios
        )
        .filter("has_shape")
        .drop("has_shape")
        .toDF("segment_id", *DAY_PARTS)
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means and return the centroids, sorted so that cluster numbering does not depend on the seed."""
    total_sum_of_squares = profiles.agg(
        sum(map(var_pop, DAY_PARTS)) * count("*")
    ).first()[0]
    if not total_sum_of_squares:
        return [[1.0] * len(DAY_PARTS)]
    feature_vectors = profiles.select(
        array_to_vector(array(*DAY_PARTS)).alias("features")
    )
    attempts = []
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3).fit(
            feature_vectors
        )
        attempts.append(
            (
                model.summary.trainingCost,
                sorted(c.tolist() for c in model.clusterCenters()),
            )
        )
        if attempts[-1][0] <= _CONVERGENCE_THRESHOLD * total_sum_of_squares:
            break
    return min(attempts)[1]


def cluster_speed_profiles(
    observations_df: DataFrame, database: str, table: str, num_clusters: int = 4
) -> DataFrame:
    """Return each segment's speed profile and `cluster_id`, and write cluster means and sizes to a table."""
    profiles = save(
        day_shapes(observations_df),
        create_scratch_folder(observations_df.sparkSession, "day_shapes"),
    )
    squared_distances = array(
        *(
            sum(
                (col(day_part) - value) ** 2
                for day_part, value in zip(DAY_PARTS, centroid)
            )
            for centroid in _fit_centroids(profiles, num_clusters)
        )
    )
    nearest_cluster = (
        array_position(squared_distances, array_min(squared_distances)) - 1
    )
    clustered = profiles.withColumn("cluster_id", nearest_cluster.cast("int"))
    summary = clustered.groupBy("cluster_id").agg(
        *(avg(day_part).alias(day_part) for day_part in DAY_PARTS),
        count("*").alias("segments")
    )
    replace_table(summary, database, table)
    return clustered


def segment_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segments into four clusters by their historical daily speed profiles."""
    observations_df = observations(Dataset(spark, data_dir).readings())
    return cluster_speed_profiles(
        observations_df,
        create_scratch_database(spark, "segment_profile_clusters"),
        "clusters",
    )

"""Cluster programs by the hours of the day in which they run."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from runsift.functions.times import hour_of_day
from runsift.session import checkpoint_and_measure

_HOURS = range(24)


def program_load_clusters(
    logs: DataFrame, num_clusters: int = 4, min_runs: int = 10, seed: int = 0
) -> DataFrame:
    """Return each frequent program's ``cluster_no`` and squared distance to its cluster centroid.

    The feature vector is a program's share of runs in each UTC hour. K-means can converge to a poor
    local optimum, so its result is used only if its cost is lower than bucketing by peak hour.
    """
    hourly_counts_sql = ", ".join(f"sum(if(hour = {h}, count, 0))" for h in _HOURS)
    profiles, metrics = checkpoint_and_measure(
        logs.dropna(subset=["run_file", "_datetime"])
        .groupBy("run_file", hour_of_day("_datetime").alias("hour"))
        .count()
        .groupBy("run_file")
        .agg(
            expr("sum(count) AS run_count"), expr(f"array({hourly_counts_sql}) AS runs")
        )
        .filter(f"run_count >= {min_runs}")
        .selectExpr(
            "run_file",
            "run_count",
            "int(array_position(runs, array_max(runs))) - 1 AS peak_hour",
            "transform(runs, n -> coalesce(n / run_count, 0)) AS profile",
        ),
        programs="count(*)",
    )
    clusterings = [
        profiles.withColumn("cluster", expr(f"int(peak_hour * {num_clusters} DIV 24)"))
    ]
    if metrics["programs"] > 1 and num_clusters > 1:
        kmeans = KMeans(
            k=num_clusters, seed=seed, featuresCol="profile", predictionCol="cluster"
        )
        clusterings.append(kmeans.fit(profiles).transform(profiles))
    candidates = [
        checkpoint_and_measure(
            _with_centroid_distance(clustering), cost="coalesce(sum(distance_sq), 0)"
        )
        for clustering in clusterings
    ]
    best_df, _ = min(candidates, key=lambda candidate: candidate[1]["cost"])
    return best_df


def _with_centroid_distance(programs: DataFrame) -> DataFrame:
    centroid_sql = ", ".join(f"avg(profile[{h}])" for h in _HOURS)
    # Safe to broadcast: one row per cluster, regardless of the number of programs.
    centroids = broadcast(
        programs.groupBy("cluster").agg(expr(f"array({centroid_sql}) AS centre"))
    )
    distance_sq_sql = " + ".join(f"pow(profile[{h}] - centre[{h}], 2)" for h in _HOURS)
    return programs.join(centroids, "cluster").selectExpr(
        "run_file",
        "run_count",
        "peak_hour",
        "cluster + 1 AS cluster_no",
        f"{distance_sq_sql} AS distance_sq",
    )

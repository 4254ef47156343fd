"""Cluster finished planting and harvest seasons by the durations between their milestones."""

from functools import partial
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
)

from fieldpace.concurrency import run_concurrently
from fieldpace.operators.seasons import MILESTONE_PCTS, get_finished_seasons
from fieldpace.schemas import SERIES_KEY
from fieldpace.storage import stage

SHAPE_FEATURES = [f"days_{start}_{end}" for start, end in pairwise(MILESTONE_PCTS)]


class ClusteringResult(NamedTuple):
    """The `cluster` assignment of each series, and the centroid and size of each cluster."""

    series: DataFrame
    clusters: DataFrame


def cluster_shapes(
    published: DataFrame, clusters: int = 5, restarts: int = 3
) -> ClusteringResult:
    """Cluster season shapes with k-means, numbering clusters from shortest to longest total duration.

    Features are whole days between weekly reports, so there are few distinct shapes. The model is fitted on
    those alone, weighted by series count. Keeping the best of several restarts guards against poor initialization.
    """
    durations = (
        datediff(f"date_{end}", f"date_{start}").alias(name)
        for name, (start, end) in zip(SHAPE_FEATURES, pairwise(MILESTONE_PCTS))
    )
    series = stage(get_finished_seasons(published).select(*SERIES_KEY, *durations))
    # Sort so that seeded initialization doesn't depend on input order.
    shapes = stage(series.groupBy(*SHAPE_FEATURES).count().orderBy(*SHAPE_FEATURES))

    centroids = shapes.select(*SHAPE_FEATURES).take(clusters + 1)
    if len(centroids) > clusters:
        points = shapes.select(
            array_to_vector(array(*SHAPE_FEATURES)).alias("features"), "count"
        )
        fit_tasks = (
            partial(_run_kmeans, points, clusters, seed) for seed in range(restarts)
        )
        _, centroids = min(
            run_concurrently(published.sparkSession, *fit_tasks), key=itemgetter(0)
        )

    distances = array(
        *(
            sum(
                (col(name) - float(days)) ** 2
                for name, days in zip(SHAPE_FEATURES, centroid)
            )
            for centroid in sorted(centroids, key=sum)
        )
    ).cast("array<double>")
    assigned = series.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
    summary = assigned.groupBy("cluster").agg(
        count("*").alias("series"), *(avg(name).alias(name) for name in SHAPE_FEATURES)
    )
    return ClusteringResult(assigned, summary)


def _run_kmeans(
    points: DataFrame, clusters: int, seed: int
) -> tuple[tuple[int, float], list]:
    """Fit k-means once and return its cost, as (empty cluster count, squared error), and its centroids.

    The init mode alternates by seed, because k-means|| can yield too few centroids when a few outliers dominate.
    """
    init_mode = "random" if seed % 2 else "k-means||"
    model = KMeans(
        k=clusters,
        weightCol="count",
        initMode=init_mode,
        seed=seed,
        maxIter=100,
        tol=1e-9,
    ).fit(points)
    num_empty = clusters - sum(size > 0 for size in model.summary.clusterSizes)
    return (num_empty, model.summary.trainingCost), model.clusterCenters()

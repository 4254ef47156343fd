"""Exact nearest-neighbour search among finished seasons, in two passes over buckets of bounded size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, row_number, when

from fieldpace.functions.dates import days_since_year_start, season_year
from fieldpace.operators.groups import skew_safe_join
from fieldpace.operators.seasons import MILESTONE_PCTS, get_finished_seasons
from fieldpace.schemas import SERIES_KEY
from fieldpace.storage import stage

_PEER_KEY = ["crop", "activity", "state"]
_PROFILE_COLUMNS = [f"day_{pct}" for pct in MILESTONE_PCTS]
# Series that share this key have the same analogs, so each key is queried only once.
_POINT_KEY = [*_PEER_KEY, "year", *_PROFILE_COLUMNS]
_BUCKET_KEY = [*_PEER_KEY, "slab"]
_ANALOG_COLUMNS = ["analog_publisher_id", "analog_season", "distance"]
_POINTS_PER_BATCH = 256


def analog_seasons(
    published: DataFrame, num_analogs: int = 3, slab_size: int = 1_024
) -> DataFrame:
    """Find each finished series' nearest neighbours from earlier years with the same crop, activity and state.

    The metric is the Euclidean distance between milestone dates, in days since the start of each
    season's year. Only distinct profiles are queried, so the calendar bounds their number regardless
    of publisher count. They are bucketed by `timing`, a projection that gives a lower bound on distance.
    Each profile searches its own bucket first, then only buckets that could contain a closer neighbour.
    """
    seasons = get_finished_seasons(published).withColumn(
        "year", season_year("crop_season")
    )
    days = (
        days_since_year_start(f"date_{pct}", "year").alias(name)
        for pct, name in zip(MILESTONE_PCTS, _PROFILE_COLUMNS)
    )
    series = stage(
        seasons.filter(col("year").isNotNull()).select(*SERIES_KEY, "year", *days)
    )

    # A query can return at most `num_analogs` of the series that share a point, so drop the rest.
    row_num = row_number().over(
        Window.partitionBy(*_POINT_KEY).orderBy("publisher_id", "crop_season")
    )
    candidates = stage(
        _with_bucket(
            series.withColumn("place", row_num).filter(col("place") <= num_analogs),
            slab_size,
        )
    )
    points = candidates.filter(col("place") == 1).select(*_POINT_KEY, "timing", "slab")
    local_matches = stage(_search_buckets(points, candidates, num_analogs))
    matches = local_matches.union(
        _search_buckets(
            _expand_to_candidate_buckets(
                points, local_matches, candidates, num_analogs
            ),
            candidates,
            num_analogs,
        )
    )

    rank = row_number().over(
        Window.partitionBy(*_POINT_KEY).orderBy("distance", *_ANALOG_COLUMNS)
    )
    nearest = matches.withColumn("analog_rank", rank).filter(
        col("analog_rank") <= num_analogs
    )
    return series.join(nearest, _POINT_KEY).select(
        *SERIES_KEY, "analog_rank", *_ANALOG_COLUMNS
    )


def _with_bucket(candidates: DataFrame, slab_size: int) -> DataFrame:
    """Add `timing` and the bucket ID `slab`. Buckets come from a histogram, so no task gets all rows of a skewed state."""
    projected = candidates.withColumn(
        "timing", sum(map(col, _PROFILE_COLUMNS)) / math.sqrt(len(_PROFILE_COLUMNS))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*_PEER_KEY).orderBy("timing")
    )
    buckets = (
        projected.groupBy(*_PEER_KEY, "timing")
        .count()
        .withColumn("slab", floor(cumulative_count / slab_size))
    )
    return projected.join(buckets.drop("count"), [*_PEER_KEY, "timing"])


def _expand_to_candidate_buckets(
    points: DataFrame, matches: DataFrame, candidates: DataFrame, num_analogs: int
) -> DataFrame:
    """Replicate each point for every other bucket that could improve on its current matches.

    Candidate buckets are computed once per group of points with the same bucket, year and rounded-up search radius.
    """
    kth_distances = matches.groupBy(*_POINT_KEY).agg(
        when(F.count("*") == num_analogs, F.max("distance")).alias("reach")
    )
    queries = (
        points.withColumnRenamed("slab", "home")
        .join(kth_distances, _POINT_KEY, "left")
        .fillna({"reach": math.inf})
    )
    queries = stage(queries.withColumn("radius", ceil("reach")))
    group_key = [*_PEER_KEY, "home", "year", "radius"]
    bucket_bounds = candidates.groupBy(*_BUCKET_KEY).agg(
        F.min("timing").alias("start"),
        F.max("timing").alias("end"),
        F.min("year").alias("first_year"),
    )

    def distance_lower_bound(min_col: str, max_col: str) -> Column:
        return greatest(col("start") - col(max_col), col(min_col) - col("end"))

    query_groups = queries.groupBy(*group_key).agg(
        F.min("timing").alias("earliest"), F.max("timing").alias("latest")
    )
    group_buckets = query_groups.join(bucket_bounds, _PEER_KEY).filter(
        (col("slab") != col("home")) & (col("first_year") < col("year"))
    )
    group_buckets = stage(
        group_buckets.filter(distance_lower_bound("earliest", "latest") < col("radius"))
    )
    return skew_safe_join(queries, group_buckets, group_key, _PROFILE_COLUMNS).filter(
        distance_lower_bound("timing", "timing") < col("reach")
    )


def _search_buckets(
    points: DataFrame, candidates: DataFrame, num_analogs: int
) -> DataFrame:
    """Find each point's nearest candidates from earlier years within the bucket given by its `slab` column."""

    def search_bucket(seekers: pa.Table, members: pa.Table) -> pa.Table:
        query_idx, candidate_idx, distances = _find_nearest_neighbors(
            _to_feature_matrix(seekers), _to_feature_matrix(members), num_analogs
        )
        analog_keys = members.select(["publisher_id", "crop_season"]).take(
            candidate_idx
        )
        return pa.table(
            [
                *seekers.select(_POINT_KEY).take(query_idx).columns,
                *analog_keys.columns,
                distances,
            ],
            _POINT_KEY + _ANALOG_COLUMNS,
        )

    point_schema = points.select(*_POINT_KEY).schema.toDDL()
    schema = f"{point_schema}, analog_publisher_id bigint, analog_season string, distance double"
    queries = points.select(*(col(name).alias(name) for name in (*_POINT_KEY, "slab")))
    return (
        queries.groupBy(*_BUCKET_KEY)
        .cogroup(candidates.groupBy(*_BUCKET_KEY))
        .applyInArrow(search_bucket, schema)
    )


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack(
        [table[name].to_numpy() for name in ("year", *_PROFILE_COLUMNS)]
    ).astype(float)


def _find_nearest_neighbors(
    seekers: np.ndarray, members: np.ndarray, count: int
) -> list[np.ndarray]:
    """Return query (`seekers`) indices, candidate (`members`) indices and distances for up to `count` neighbours per query."""
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    candidate_vectors = members[:, 1:]
    for start in range(0, len(seekers), _POINTS_PER_BATCH):
        years, query_vectors = np.hsplit(
            seekers[start : start + _POINTS_PER_BATCH], [1]
        )
        # This expansion of the squared distance is exact because the features are whole days.
        sq_distances = (
            (query_vectors**2).sum(axis=1, keepdims=True)
            + (candidate_vectors**2).sum(axis=1)
            - 2 * query_vectors @ candidate_vectors.T
        )
        sq_distances[years <= members[:, 0]] = np.inf
        query_idx = np.arange(len(query_vectors))
        for _ in range(count):
            nearest_idx = sq_distances.argmin(axis=1)
            min_sq_distances = sq_distances[query_idx, nearest_idx]
            sq_distances[query_idx, nearest_idx] = np.inf
            has_match = np.isfinite(min_sq_distances)
            matches.append(
                (
                    start + query_idx[has_match],
                    nearest_idx[has_match],
                    np.sqrt(min_sq_distances[has_match]),
                )
            )
    return [np.concatenate(column) for column in zip(*matches)]

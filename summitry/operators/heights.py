"""Height cache operators: usable samples, point heights, summits and cache misses.

The cache holds one row per exact coordinate. A NULL height with a NULL source
means "the service has no coverage there" and still counts as cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summitry.functions.coords import COORD
from summitry.functions.text import ci

DEPTH_MODEL = "dybdekurver"
# Heights a peak may have, inclusive, applied to the unrounded summit height.
PEAK_HEIGHT_RANGE = (-10, 2600)


def usable_samples(cache: DataFrame) -> DataFrame:
    """Samples usable as land heights: height and source set, not a sea-depth contour."""
    return cache.filter(
        F.col("elevation").isNotNull()
        & F.col("source_model").isNotNull()
        & (ci("source_model") != DEPTH_MODEL)
    )


def point_elevations(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Inner match of staged points with cache rows on the exact coordinate."""
    return points.select("run_id", "place_id", "point_index", *COORD).join(
        cache.select(*COORD, "elevation", "source_model", "sampled_at"), COORD
    ).select("run_id", "place_id", "point_index", *COORD, "elevation", "source_model", "sampled_at")


def place_summits(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Per (run_id, place_id) the point with the highest usable height, ties to the lowest index.

    Written as an aggregation rather than a window so the choice is pre-aggregated
    map-side before the shuffle by place.
    """
    joined = point_elevations(points, usable_samples(cache))
    best = F.max_by(
        F.struct("point_index", *COORD, "elevation", "source_model", "sampled_at"),
        F.struct(F.col("elevation"), (-F.col("point_index").cast("int")).alias("neg_index")),
    )
    return (
        joined.groupBy("run_id", "place_id").agg(best.alias("s"))
        .select("run_id", "place_id", "s.*")
    )


def distinct_coordinates(points: DataFrame) -> DataFrame:
    return points.select(*COORD).distinct()


def cached_coordinates(cache: DataFrame) -> DataFrame:
    return cache.select(*COORD).distinct()


def unsampled_coordinates(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct coordinates of ``points`` without any cache row (a NULL height is a hit)."""
    return distinct_coordinates(points).join(cache.select(*COORD), COORD, "left_anti")


def cache_coverage(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Per run: distinct coordinates and how many of them are cached."""
    coords = points.select("run_id", *COORD).distinct()
    hits = cached_coordinates(cache).withColumn("_hit", F.lit(True))
    return (
        coords.join(hits, COORD, "left")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("total_points"),
            F.count_if(F.col("_hit").isNotNull()).alias("sampled_points"),
        )
    )


def expire_cache(cache: DataFrame, cutoff) -> DataFrame:
    """Samples taken at or after ``cutoff``; older ones are dropped so they are sampled again."""
    return cache.filter(F.col("sampled_at") >= F.lit(cutoff).cast("timestamp"))


def new_cache_rows(answers: DataFrame, cache: DataFrame, now) -> DataFrame:
    """Answers for coordinates the cache does not hold yet, stamped ``now``."""
    return (
        answers.join(cache.select(*COORD), COORD, "left_anti")
        .select(*COORD, "elevation", "source_model", "terrain",
                F.lit(now).cast("timestamp").alias("sampled_at"))
    )

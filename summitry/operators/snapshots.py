"""Snapshot comparisons and profiles over the per-run staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE_ATTRIBUTES = ["name", "language", "name_status", "spelling_status", "feature_type", "feature_group",
                    "municipality_code", "municipality_name", "county_code", "county_name",
                    "updated_upstream_at", "point_count"]


def snapshot_diff(places: DataFrame, points: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Places added, removed or changed from run A to run B (exact comparison, NULLs equal).

    Point lists are compared row by row with a full outer join on (place, index),
    so no place's points are ever gathered into one value.
    """
    def run_places(r, tag):
        return places.filter(F.col("run_id") == F.lit(r).cast("long")).select(
            "place_id", *[F.col(c).alias(f"{tag}_{c}") for c in PLACE_ATTRIBUTES], F.lit(True).alias(f"{tag}_in"))

    def run_points(r, tag):
        return points.filter(F.col("run_id") == F.lit(r).cast("long")).select(
            "place_id", "point_index", F.col("latitude").alias(f"{tag}_lat"), F.col("longitude").alias(f"{tag}_lon"),
            F.lit(True).alias(f"{tag}_p"))

    pj = run_points(run_a, "a").join(run_points(run_b, "b"), ["place_id", "point_index"], "full_outer")
    moved = pj.filter(
        F.col("a_p").isNull() | F.col("b_p").isNull()
        | ~F.col("a_lat").eqNullSafe(F.col("b_lat")) | ~F.col("a_lon").eqNullSafe(F.col("b_lon"))
    ).select("place_id").distinct().withColumn("_moved", F.lit(True))
    j = run_places(run_a, "a").join(run_places(run_b, "b"), "place_id", "full_outer").join(moved, "place_id", "left")
    differs = F.lit(False)
    for c in PLACE_ATTRIBUTES:
        differs = differs | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    change = (F.when(F.col("a_in").isNull(), "added").when(F.col("b_in").isNull(), "removed")
              .when(differs | F.col("_moved").isNotNull(), "changed"))
    return j.select("place_id", change.alias("change")).filter(F.col("change").isNotNull())


def point_count_profile(places: DataFrame) -> DataFrame:
    """Per run: places, multi-point places, places without points, min, max and mean points."""
    return places.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if(F.col("point_count") > 1).alias("multi_point_places"),
        F.count_if(F.col("point_count") == 0).alias("no_point_places"),
        F.min("point_count").cast("int").alias("min_points"),
        F.max("point_count").cast("int").alias("max_points"),
        F.avg("point_count").cast("double").alias("mean_points"),
    )

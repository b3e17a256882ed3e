"""Peak candidates: the places a rule admits, at their summit, height in whole metres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summitry.operators.heights import PEAK_HEIGHT_RANGE, place_summits
from summitry.operators.rules import Rule, admitted_places

CANDIDATE_COLUMNS = [
    "place_id", "name", "feature_type", "latitude", "longitude", "elevation_m",
    "elevation_sampled_at", "municipality_code", "municipality_name",
]


def height_passes(elevation, floor: int | None) -> F.Column:
    """Floor (optional, inclusive) and the fixed range, both on the unrounded height."""
    cond = elevation.between(PEAK_HEIGHT_RANGE[0], PEAK_HEIGHT_RANGE[1])
    if floor is not None:
        cond = cond & (elevation >= F.lit(floor))
    return cond


def run_summits(places: DataFrame, points: DataFrame, cache: DataFrame, rule: Rule,
                run_id: int) -> DataFrame:
    """Admitted places of ``run_id`` joined to their summit, before the height floor."""
    run_places = admitted_places(places.filter(F.col("run_id") == F.lit(run_id).cast("long")), rule)
    run_points = points.filter(F.col("run_id") == F.lit(run_id).cast("long"))
    summits = place_summits(run_points, cache)
    return run_places.select(
        "run_id", "place_id", "name", "feature_type", "municipality_code", "municipality_name"
    ).join(summits.drop("source_model"), ["run_id", "place_id"])


def peak_candidates(places: DataFrame, points: DataFrame, cache: DataFrame, rule: Rule,
                    run_id: int, floor: int | None | str = "rule") -> DataFrame:
    """One row per admitted place whose summit passes the floor and range.

    ``floor`` defaults to the rule's ``min_elevation_m``; pass an int or None to
    try another floor with the same types.
    """
    use_floor = rule.min_elevation_m if floor == "rule" else floor
    s = run_summits(places, points, cache, rule, run_id)
    return s.filter(height_passes(F.col("elevation"), use_floor)).select(
        "place_id", "name", "feature_type", "latitude", "longitude",
        F.round("elevation", 0).cast("int").alias("elevation_m"),
        F.col("sampled_at").alias("elevation_sampled_at"),
        "municipality_code", "municipality_name",
    )

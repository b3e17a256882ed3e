"""Isolation of peaks: how far it is to the nearest higher one, over any distance and without comparing all pairs.

Peaks are points on a sphere in space, sorted into cubes. Each peak looks for higher ones within a short reach, which the
cubes around it cover. If there is none, it looks again with a longer reach. Few peaks are left to look then: of any two,
the higher one is farther from the lower than the last reach. Where peaks are crowded, they begin with a shorter reach, so
that a peak meets about as many others however dense the catalogue is.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summitry.session import cut_lineage

EARTH_RADIUS_M = 6_371_008.8
#: The first reach, as a share of the radius (about 3 km), and how much longer the next ones are.
FIRST_REACH = 0.0005
LONGER = 4
#: Peaks in a cube with more spots than this begin with a shorter reach, down to the shortest (about 2 m).
CROWD = 100
SHORTEST_REACH = 3e-7


def isolation(peak: DataFrame) -> DataFrame:
    """(peak_id, isolation_m, nearest_higher_id) of every active peak with a height.

    The distance is along the surface; a higher peak at the same coordinate gives 0. Equal heights aren't higher. Both
    values are null for the peaks that no other exceeds. Coordinates with srid 4258 are read as 4326.
    """
    taken = peak.where("is_active and elevation_m is not null")
    points = cut_lineage(taken.select("peak_id", "elevation_m", F.radians(F.col("latitude").cast("double")).alias("lat"),
                                      F.radians(F.col("longitude").cast("double")).alias("lon")))
    tops = points.agg(F.max("elevation_m")).first()[0]
    done = points.where(F.lit(tops).isNull() | (F.col("elevation_m") == tops)).selectExpr(
        "peak_id", "cast(null as double) isolation_m", "cast(null as bigint) nearest_higher_id")
    # Peaks of one height at one coordinate are equally near to any other; the least id stands for them.
    spots = cut_lineage(points.groupBy("lat", "lon", "elevation_m").agg(F.min("peak_id").alias("peak_id")))
    looking, reach, later = points.where(F.col("elevation_m") < tops), FIRST_REACH, []
    while reach > SHORTEST_REACH:
        full = cut_lineage(spots.groupBy(*_cube(reach)).count().where(F.col("count") > CROWD).drop("count"))
        if full.isEmpty():
            break
        placed = cut_lineage(looking.select("*", *_cube(reach)).join(full.withColumn("crowded", F.lit(True)), ["cx", "cy", "cz"], "left"))
        later.append(placed.where("crowded is null").select(*looking.columns))
        looking, reach = placed.where("crowded").select(*looking.columns), reach / LONGER
    while later or not looking.isEmpty():
        # Those that look far are mostly high themselves, so that few spots are left to compare them with.
        lowest = looking.agg(F.min("elevation_m")).first()[0]
        found = cut_lineage(_nearest_higher(looking, spots.where(F.col("elevation_m") > lowest), reach))
        done = done.union(found)
        looking = looking.join(found.select("peak_id"), "peak_id", "left_anti")
        looking, reach = cut_lineage(looking.union(later.pop()) if later else looking), reach * LONGER
    return done


def _cube(reach: float, step: tuple[float, ...] = (0, 0, 0)) -> list[Column]:
    """The cube that holds a point, or the point some widths away: a little over twice the reach wide."""
    place = {"cx": F.cos("lat") * F.cos("lon"), "cy": F.cos("lat") * F.sin("lon"), "cz": F.sin("lat")}
    return [F.floor(at / _width(reach) + d).alias(name) for (name, at), d in zip(place.items(), step)]


def _width(reach: float) -> float:
    return 2.001 * reach


def _meets_surface(reach: float) -> Column:
    """Whether the sphere passes through the cube; the others hold no points."""
    low = [F.col(c) * _width(reach) for c in ("cx", "cy", "cz")]
    high = [edge + _width(reach) for edge in low]
    nearest = reduce(add, [F.pow(F.greatest(a, -b, F.lit(0.0)), F.lit(2)) for a, b in zip(low, high)])
    farthest = reduce(add, [F.pow(F.greatest(-a, b), F.lit(2)) for a, b in zip(low, high)])
    return (nearest < 1 + 1e-9) & (farthest > 1 - 1e-9)


def _nearest_higher(looking: DataFrame, spots: DataFrame, reach: float) -> DataFrame:
    """(peak_id, isolation_m, nearest_higher_id) for the peaks that have a higher one within reach."""
    # Half a cube's width to each side is all that the reach covers.
    around = F.array(*[F.struct(*_cube(reach, step)) for step in product((-0.5, 0.5), repeat=3)])
    asking = looking.select("peak_id", "elevation_m", "lat", "lon", F.inline(around)).where(_meets_surface(reach))
    higher = spots.select(F.col("peak_id").alias("other_id"), F.col("elevation_m").alias("other_m"), F.col("lat").alias("other_lat"),
                          F.col("lon").alias("other_lon"), *_cube(reach))
    half = (F.pow(F.sin((F.col("other_lat") - F.col("lat")) / 2), 2)
            + F.cos("lat") * F.cos("other_lat") * F.pow(F.sin((F.col("other_lon") - F.col("lon")) / 2), 2))
    pairs = (asking.join(higher, ["cx", "cy", "cz"]).where("other_m > elevation_m")
             .select("peak_id", "other_id", (2 * F.sqrt(half)).alias("chord")).where(F.col("chord") <= reach))
    best = pairs.groupBy("peak_id").agg(F.min(F.struct("chord", "other_id")).alias("best"))
    return best.select("peak_id", (2 * EARTH_RADIUS_M * F.asin(F.least(F.col("best.chord") / 2, F.lit(1.0)))).alias("isolation_m"),
                       F.col("best.other_id").alias("nearest_higher_id"))

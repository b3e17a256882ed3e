"""Jobs over the staged snapshots and the height cache: candidates, summits, cache misses.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
(registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.functions.text import ci
from summitry.operators import heights as H
from summitry.operators.candidates import height_passes, peak_candidates, run_summits
from summitry.operators.rules import admitted_places, load_rule, newest_staged_run, run_started_at
from summitry.plans.defaults import (DEFAULT_CACHE_CUTOFF, DEFAULT_FLOORS, DEFAULT_NOW, DEFAULT_OTHER_RULE,
                                     DEFAULT_RULE)
from summitry.sources.tables import Tables
from summitry.sources.warehouse import Warehouse

NEWEST_RUN_SQL = """(SELECT s.run_id FROM (SELECT DISTINCT run_id FROM staged_place) s
   LEFT JOIN ingest_run r USING (run_id)
   ORDER BY r.started_at DESC NULLS LAST, s.run_id DESC LIMIT 1)"""

USABLE_SQL = """(SELECT * FROM elevation_sample WHERE elevation IS NOT NULL AND source_model IS NOT NULL
   AND lower(rtrim(source_model)) <> 'dybdekurver')"""


def _run(t: Tables, run_id: int | None) -> int:
    return newest_staged_run(t.staged_place, t.ingest_run) if run_id is None else int(run_id)


def candidates_for(spark: SparkSession, root: str, run_id: int | None = None,
                   rule_version: str = DEFAULT_RULE) -> DataFrame:
    t = Tables(spark, root)
    rule = load_rule(t.peak_rule, rule_version)
    r = _run(t, run_id)
    run_started_at(t.ingest_run, r)
    return peak_candidates(t.staged_place, t.staged_point, t.elevation_sample, rule, r)


def peak_candidates_query(spark: SparkSession, root: str, run_id: int | None = None,
                          rule_version: str = DEFAULT_RULE) -> DataFrame:
    """Flagship: places the rule admits from a staged run, at their summit, in whole metres."""
    return candidates_for(spark, root, run_id, rule_version)


def candidates_sql(version: str = DEFAULT_RULE, run: str = NEWEST_RUN_SQL, floor: str | None = None) -> str:
    floor_expr = f"(SELECT min_elevation_m FROM peak_rule WHERE rule_version = '{version}')" if floor is None else floor
    return f"""
WITH pe AS (
  SELECT p.run_id, p.place_id, p.point_index, p.latitude, p.longitude, u.elevation, u.sampled_at,
         row_number() OVER (PARTITION BY p.run_id, p.place_id ORDER BY u.elevation DESC, p.point_index) AS rn
  FROM staged_point p JOIN {USABLE_SQL} u USING (latitude, longitude)
  WHERE p.run_id = {run}),
pl AS (
  SELECT * FROM staged_place WHERE run_id = {run}
  AND lower(rtrim(feature_type)) IN (
    SELECT lower(rtrim(t)) FROM (SELECT unnest(feature_types) AS t FROM peak_rule WHERE rule_version = '{version}')))
SELECT pl.place_id, pl.name, pl.feature_type, pe.latitude, pe.longitude,
       CAST(round(pe.elevation, 0) AS INTEGER) AS elevation_m, pe.sampled_at AS elevation_sampled_at,
       pl.municipality_code, pl.municipality_name
FROM pl JOIN pe ON pe.run_id = pl.run_id AND pe.place_id = pl.place_id AND pe.rn = 1
WHERE ({floor_expr} IS NULL OR pe.elevation >= {floor_expr})
  AND pe.elevation BETWEEN -10 AND 2600"""


PEAK_CANDIDATES_SQL = candidates_sql()


def place_summits_query(spark: SparkSession, root: str) -> DataFrame:
    """Highest usable point of every staged place, per run."""
    t = Tables(spark, root)
    return H.place_summits(t.staged_point, t.elevation_sample)


PLACE_SUMMITS_SQL = f"""
SELECT run_id, place_id, point_index, latitude, longitude, elevation, source_model, sampled_at FROM (
  SELECT p.run_id, p.place_id, p.point_index, p.latitude, p.longitude, u.elevation, u.source_model, u.sampled_at,
         row_number() OVER (PARTITION BY p.run_id, p.place_id ORDER BY u.elevation DESC, p.point_index) AS rn
  FROM staged_point p JOIN {USABLE_SQL} u USING (latitude, longitude)) WHERE rn = 1"""


def rule_admitted_places_query(spark: SparkSession, root: str, rule_version: str = DEFAULT_RULE) -> DataFrame:
    """Staged places, over all runs, whose feature type the rule admits."""
    t = Tables(spark, root)
    rule = load_rule(t.peak_rule, rule_version)
    return admitted_places(t.staged_place, rule).select("run_id", "place_id", "feature_type")


RULE_ADMITTED_PLACES_SQL = """
SELECT run_id, place_id, feature_type FROM staged_place
WHERE lower(rtrim(feature_type)) IN (
  SELECT lower(rtrim(t)) FROM (SELECT unnest(feature_types) AS t FROM peak_rule WHERE rule_version = '1.0'))"""


def usable_elevation_samples_query(spark: SparkSession, root: str) -> DataFrame:
    """Cache samples usable as land heights."""
    return H.usable_samples(Tables(spark, root).elevation_sample)


USABLE_ELEVATION_SAMPLES_SQL = f"SELECT * FROM {USABLE_SQL}"


def point_elevations_query(spark: SparkSession, root: str) -> DataFrame:
    """Staged points with their cached heights, exact coordinate match."""
    t = Tables(spark, root)
    return H.point_elevations(t.staged_point, t.elevation_sample)


POINT_ELEVATIONS_SQL = """
SELECT p.run_id, p.place_id, p.point_index, p.latitude, p.longitude, e.elevation, e.source_model, e.sampled_at
FROM staged_point p JOIN elevation_sample e USING (latitude, longitude)"""


def unsampled_coordinates_query(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Distinct coordinates of a staged run that the cache does not hold (default: newest run)."""
    t = Tables(spark, root)
    r = _run(t, run_id)
    pts = t.staged_point.filter(F.col("run_id") == F.lit(r).cast("long"))
    return H.unsampled_coordinates(pts, t.elevation_sample)


UNSAMPLED_COORDINATES_SQL = f"""
SELECT DISTINCT latitude, longitude FROM staged_point p
WHERE run_id = {NEWEST_RUN_SQL}
  AND NOT EXISTS (SELECT 1 FROM elevation_sample e WHERE e.latitude = p.latitude AND e.longitude = p.longitude)"""


def run_cache_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    """Per staged run: distinct coordinates and how many the cache covers."""
    t = Tables(spark, root)
    runs = t.staged_place.select("run_id").distinct()
    cov = H.cache_coverage(t.staged_point, t.elevation_sample)
    return runs.join(cov, "run_id", "left").select(
        "run_id",
        F.coalesce("total_points", F.lit(0)).cast("long").alias("total_points"),
        F.coalesce("sampled_points", F.lit(0)).cast("long").alias("sampled_points"),
    )


RUN_CACHE_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT run_id, latitude, longitude FROM staged_point),
k AS (SELECT DISTINCT latitude, longitude FROM elevation_sample),
agg AS (SELECT c.run_id, count(*) AS total_points, count(k.latitude) AS sampled_points
        FROM c LEFT JOIN k USING (latitude, longitude) GROUP BY c.run_id)
SELECT r.run_id, coalesce(total_points, 0) AS total_points, coalesce(sampled_points, 0) AS sampled_points
FROM (SELECT DISTINCT run_id FROM staged_place) r LEFT JOIN agg USING (run_id)"""


def expire_elevation_cache_query(spark: SparkSession, root: str, cutoff: str = DEFAULT_CACHE_CUTOFF,
                                 now: str = DEFAULT_NOW) -> DataFrame:
    """The cache published without rows older than the cutoff, which the next refresh samples again."""
    left = H.expire_cache(Tables(spark, root).elevation_sample, cutoff)
    return Warehouse.fresh(spark).publish({"elevation_sample": left}, now)["elevation_sample"]


EXPIRE_ELEVATION_CACHE_SQL = f"SELECT * FROM elevation_sample WHERE sampled_at >= TIMESTAMPTZ '{DEFAULT_CACHE_CUTOFF}+00'"


def floor_sensitivity_query(spark: SparkSession, root: str, run_id: int | None = None,
                            rule_version: str = DEFAULT_RULE, floors=DEFAULT_FLOORS) -> DataFrame:
    """How many peaks each candidate floor would admit from one snapshot (rule types kept)."""
    t = Tables(spark, root)
    rule = load_rule(t.peak_rule, rule_version)
    r = _run(t, run_id)
    run_started_at(t.ingest_run, r)
    s = run_summits(t.staged_place, t.staged_point, t.elevation_sample, rule, r)
    counts = s.agg(*[F.count_if(height_passes(F.col("elevation"), f)).alias(f"f{i}")
                     for i, f in enumerate(floors)])
    pairs = F.array(*[F.struct(F.lit(int(f)).alias("floor_m"), F.col(f"f{i}").alias("peaks"))
                      for i, f in enumerate(floors)])
    return counts.select(F.inline(pairs))


FLOOR_SENSITIVITY_SQL = " UNION ALL ".join(
    f"SELECT {f} AS floor_m, (SELECT count(*) FROM ({candidates_sql(floor=str(f))})) AS peaks"
    for f in DEFAULT_FLOORS)


def rule_diff_query(spark: SparkSession, root: str, run_id: int | None = None,
                    rule_a: str = DEFAULT_RULE, rule_b: str = DEFAULT_OTHER_RULE) -> DataFrame:
    """Places a rule change would add to ('gained') or drop from ('lost') the catalogue.

    Both rules are tested on the same summits, which are found once.
    """
    t = Tables(spark, root)
    r = _run(t, run_id)
    run_started_at(t.ingest_run, r)
    own = F.col("run_id") == F.lit(r).cast("long")
    places = t.staged_place.where(own).select("run_id", "place_id", "feature_type")
    summits = places.join(H.place_summits(t.staged_point.where(own), t.elevation_sample), ["run_id", "place_id"])

    def admits(version: str) -> F.Column:
        rule = load_rule(t.peak_rule, version)
        return F.coalesce(ci("feature_type").isin(rule.type_keys) & height_passes(F.col("elevation"), rule.min_elevation_m), F.lit(False))

    both = summits.select("place_id", admits(rule_a).alias("in_a"), admits(rule_b).alias("in_b")).where("in_a OR in_b")
    return both.select("place_id", F.when(~F.col("in_a"), "gained").when(~F.col("in_b"), "lost").otherwise("kept").alias("change"))


RULE_DIFF_SQL = f"""
WITH a AS ({candidates_sql('1.0')}), b AS ({candidates_sql('2.0')})
SELECT coalesce(a.place_id, b.place_id) AS place_id,
       CASE WHEN a.place_id IS NULL THEN 'gained' WHEN b.place_id IS NULL THEN 'lost' ELSE 'kept' END AS change
FROM a FULL OUTER JOIN b ON a.place_id = b.place_id"""


def candidate_municipalities_query(spark: SparkSession, root: str, run_id: int | None = None,
                                   rule_version: str = DEFAULT_RULE) -> DataFrame:
    """Municipalities the admitted candidates carry, one row per code and name."""
    from summitry.operators.merge import candidate_municipalities
    return candidate_municipalities(candidates_for(spark, root, run_id, rule_version))


CANDIDATE_MUNICIPALITIES_SQL = f"""
SELECT municipality_code, min(municipality_name) AS municipality_name
FROM ({PEAK_CANDIDATES_SQL})
WHERE municipality_code IS NOT NULL AND municipality_name IS NOT NULL
GROUP BY municipality_code, lower(rtrim(municipality_name))"""

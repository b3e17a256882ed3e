"""Jobs around the height lookup: batches, requests, recorded replies and the cache fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.functions.coords import COORD
from summitry.operators import heights as H
from summitry.operators import lookup as L
from summitry.operators.rules import newest_staged_run
from summitry.plans.defaults import DEFAULT_NOW, DEFAULT_TYPES, LOOKUP_BATCH_SIZE
from summitry.plans.extract import staged_for
from summitry.plans.heights import NEWEST_RUN_SQL
from summitry.sources.tables import Tables


def _run_points(t: Tables, run_id: int | None) -> DataFrame:
    r = newest_staged_run(t.staged_place, t.ingest_run) if run_id is None else int(run_id)
    return t.staged_point.filter(F.col("run_id") == F.lit(r).cast("long"))


def lookup_batches_query(spark: SparkSession, root: str, run_id: int | None = None,
                         size: int = LOOKUP_BATCH_SIZE) -> DataFrame:
    """A run's cache misses cut into fixed-size batches in coordinate order (default: newest run)."""
    t = Tables(spark, root)
    misses = H.unsampled_coordinates(_run_points(t, run_id), t.elevation_sample)
    return L.lookup_batches(misses, size)


LOOKUP_BATCHES_SQL = f"""
WITH m AS (SELECT DISTINCT latitude, longitude FROM staged_point p
  WHERE run_id = {NEWEST_RUN_SQL}
  AND NOT EXISTS (SELECT 1 FROM elevation_sample e WHERE e.latitude = p.latitude AND e.longitude = p.longitude)),
o AS (SELECT latitude, longitude, row_number() OVER (ORDER BY latitude, longitude) - 1 AS ordinal FROM m)
SELECT CAST(ordinal // 50 AS BIGINT) AS batch_no, CAST(ordinal % 50 AS INTEGER) AS position, latitude, longitude
FROM o"""


def lookup_request_uris_query(spark: SparkSession, root: str, run_id: int | None = None,
                              size: int = LOOKUP_BATCH_SIZE) -> DataFrame:
    """One height service request text per lookup batch."""
    return L.request_uris(lookup_batches_query(spark, root, run_id, size))


LOOKUP_REQUEST_URIS_SQL = f"""
SELECT batch_no, CAST(count(*) AS INTEGER) AS point_count,
  'punkt?koordsys=4258&punkter=' || replace(replace(replace(
    '[' || string_agg('[' || CAST(longitude AS VARCHAR) || ',' || CAST(latitude AS VARCHAR) || ']', ',' ORDER BY position) || ']',
    '[', '%5B'), ']', '%5D'), ',', '%2C') AS request_uri
FROM ({LOOKUP_BATCHES_SQL}) GROUP BY batch_no"""


def height_reply_alignment_query(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded answer paired with its requested coordinate, with the call's echo verdict."""
    return L.aligned_replies(Tables(spark, root).height_call)


def dedupe_height_replies_query(spark: SparkSession, root: str) -> DataFrame:
    """All aligned answers reduced to one sample per coordinate."""
    return L.dedupe_replies(L.aligned_replies(Tables(spark, root).height_call))


def lookup_call_outcomes_query(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded lookup batch judged under the retry policy."""
    return L.call_outcomes(Tables(spark, root).height_call)


def extract_misses(spark: SparkSession, root: str, types: str = DEFAULT_TYPES) -> DataFrame:
    """Distinct coordinates the new extract stages that the cache does not hold."""
    t = Tables(spark, root)
    from summitry.operators.staging import staged_points
    pts = staged_points(staged_for(spark, root, types))
    return H.unsampled_coordinates(pts, t.elevation_sample)


def elevation_cache_refresh_query(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Cache rows the new extract adds: misses answered by an aligned recorded call, stamped ``now``."""
    t = Tables(spark, root)
    answers = L.dedupe_replies(L.aligned_replies(t.height_call))
    misses = extract_misses(spark, root)
    return H.new_cache_rows(answers.join(misses, COORD, "left_semi"), t.elevation_sample, now)


def resume_elevation_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    """Misses that no aligned recorded call answers: what a resumed refresh still has to ask."""
    t = Tables(spark, root)
    answered = L.aligned_replies(t.height_call).filter("aligned").select(*COORD)
    return extract_misses(spark, root).join(answered, COORD, "left_anti")


def lookup_summary_query(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """One row: distinct points, already cached, misses, newly sampled, without coverage, requests."""
    t = Tables(spark, root)
    from summitry.operators.staging import staged_points
    pts = H.distinct_coordinates(staged_points(staged_for(spark, root)))
    hits = H.cached_coordinates(t.elevation_sample).withColumn("_hit", F.lit(True))
    cov = pts.join(hits, COORD, "left").select(F.lit(True).alias("_point"), F.col("_hit").isNotNull().alias("_cached"))
    new = elevation_cache_refresh_query(spark, root, now).select(
        F.lit(False).alias("_point"), F.col("elevation").isNull().alias("_uncovered"))
    # Points and new cache rows are tagged rows of one input, so all counts come from one aggregate.
    counts = cov.unionByName(new, allowMissingColumns=True).agg(
        F.count_if(F.col("_point")).alias("distinct_points"),
        F.count_if(F.col("_point") & F.col("_cached")).alias("cached_points"),
        F.count_if(~F.col("_point")).alias("newly_sampled"),
        F.count_if(~F.col("_point") & F.col("_uncovered")).alias("without_coverage"))
    misses = F.col("distinct_points") - F.col("cached_points")
    return counts.select(
        F.col("distinct_points").cast("long").alias("distinct_points"),
        F.col("cached_points").cast("long").alias("cached_points"),
        misses.cast("long").alias("misses"),
        F.col("newly_sampled").cast("long").alias("newly_sampled"),
        F.col("without_coverage").cast("long").alias("without_coverage"),
        F.ceil(misses / F.lit(L.MAX_BATCH)).cast("long").alias("requests"),
    )


def approx_lookup_budget_query(spark: SparkSession, root: str) -> DataFrame:
    """Per staged run: estimated uncached coordinates and requests, without exact distinct counts."""
    t = Tables(spark, root)
    est = L.approx_misses(t.staged_point, t.elevation_sample)
    return est.select("run_id", "est_misses",
                      F.ceil(F.col("est_misses") / F.lit(L.MAX_BATCH)).cast("long").alias("est_requests"))

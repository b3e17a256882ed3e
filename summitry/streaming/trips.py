"""Yearly trip statistics maintained while trips arrive, late and out of order.

No watermark is set, so a trip logged years after its date still updates its
year; the state holds one row per (hiker, year).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.operators.logbook import completed
from summitry.session import new_location
from summitry.streaming.keyed import latest_per_key, run_to_end, table_stream, write_epochs

STATS_SCHEMA = "user_id string, year int, trips long, total_ascent long"


def yearly_stats_stream(trips: DataFrame) -> DataFrame:
    t = completed(trips).filter(F.col("trip_date").isNotNull())
    return t.groupBy("user_id", F.year("trip_date").alias("year")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("ascent_m").cast("long")).alias("total_ascent"))


def maintain_yearly_stats(spark: SparkSession, folder: str, pattern: str, state_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Consume every trip file in ``folder`` matching ``pattern`` and return the statistics so far."""
    stream = table_stream(spark, folder, pattern, max_files)
    out = os.path.join(state_dir, "stats")
    run_to_end(write_epochs(yearly_stats_stream(stream), out, os.path.join(state_dir, "checkpoint")))
    return latest_per_key(spark, out, ["user_id", "year"], STATS_SCHEMA)


def stream_yearly_trip_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Yearly trip statistics maintained by a stream over the trip table."""
    return maintain_yearly_stats(spark, root, "trip.parquet", new_location(spark, "trip-stats"))

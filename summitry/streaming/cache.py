"""Height answers appended to the cache as recorded calls stream in.

Each call row is aligned on its own (request against reply); aligned answers for
coordinates the cache did not hold are reduced per coordinate by a stateful
aggregation, so the result equals the batch dedupe over all answers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.functions.coords import COORD
from summitry.operators import lookup as L
from summitry.session import new_location
from summitry.streaming.keyed import latest_per_key, run_to_end, table_stream

ADDED_SCHEMA = ("latitude decimal(9,6), longitude decimal(9,6), elevation decimal(7,2), source_model string, "
                "terrain string, sampled_at timestamp")


def cache_additions_stream(calls: DataFrame, cache: DataFrame) -> DataFrame:
    answers = L.aligned_replies(calls).filter("aligned")
    fresh = answers.join(cache.select(*COORD).distinct(), COORD, "left_anti")
    return fresh.groupBy(*COORD).agg(
        F.min("elevation").alias("elevation"), F.min("source_model").alias("source_model"),
        F.min("terrain").alias("terrain"))


def append_answers_stream(spark: SparkSession, folder: str, pattern: str, cache: DataFrame, state_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Consume the call files and return the rows added to the cache so far."""
    out = os.path.join(state_dir, "added")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        stamped = batch.withColumn("sampled_at", F.current_timestamp())
        stamped.write.mode("overwrite").parquet(os.path.join(out, f"epoch={epoch_id}"))

    q = (cache_additions_stream(table_stream(spark, folder, pattern, max_files), cache).writeStream
         .outputMode("update").option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
         .foreachBatch(sink).trigger(availableNow=True).start())
    run_to_end(q)
    return latest_per_key(spark, out, COORD, ADDED_SCHEMA)


def stream_cache_append_query(spark: SparkSession, root: str) -> DataFrame:
    """Cache rows added by a stream over the recorded height calls."""
    cache = spark.read.parquet(os.path.join(root, "elevation_sample.parquet"))
    return append_answers_stream(spark, root, "height_call.parquet", cache, new_location(spark, "cache-stream"))

"""Staging as extract members arrive: the same snapshot as batch staging, whatever the batch split.

Every step of staging is row-local (parse, name choice, checks, bounds) except
keeping the first copy of each (file, place) in document order, which is keyed
state updated batch by batch. Each batch's changed keys are written to their own
epoch folder against the checkpoint, so a restart resumes where it stopped
without losing or repeating a place, and a copy arriving late still wins when it
comes first in the document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.operators import staging as ST
from summitry.plans.defaults import DEFAULT_TYPES
from summitry.session import new_location
from summitry.sources import gml
from summitry.streaming.keyed import latest_per_key, run_to_end, table_stream, write_epochs

STAGED_COLUMNS = ["extract_file", "place_id", "name", "feature_type", "municipality_code", "point_count"]
STATE_SCHEMA = ("extract_file string, place_id string, name string, feature_type string, municipality_code string, "
                "point_count smallint, outside_count int")


def staged_stream(members: DataFrame, types: str = DEFAULT_TYPES) -> DataFrame:
    """Per (file, place) the first copy in document order, with its bounds verdict (keyed state)."""
    keys = gml.parse_type_list(types)
    rows = ST.place_rows(ST.admitted(gml.feature_rows(gml.checked_members(members)), keys))
    slim = rows.select("extract_file", "position", "place_id", F.col("chosen.name").alias("name"), "feature_type",
                       "municipality_code", F.col("point_count").cast("smallint").alias("point_count"),
                       F.col("outside_count").cast("int").alias("outside_count"))
    return ST.unique_places(slim).drop("position")


def stage_members_stream(spark: SparkSession, folder: str, pattern: str, state_dir: str,
                         max_files: int | None = None, types: str = DEFAULT_TYPES) -> DataFrame:
    """Consume the member files and return the staged snapshot so far (places inside bounds)."""
    out = os.path.join(state_dir, "staged")
    run_to_end(write_epochs(staged_stream(table_stream(spark, folder, pattern, max_files), types), out,
                            os.path.join(state_dir, "checkpoint")))
    current = latest_per_key(spark, out, ["extract_file", "place_id"], STATE_SCHEMA)
    return current.filter(F.col("outside_count") == 0).select(*STAGED_COLUMNS)


def stream_extract_staging_query(spark: SparkSession, root: str) -> DataFrame:
    """The staged place snapshot built by a stream over the extract members."""
    return stage_members_stream(spark, root, "gml_member.parquet", new_location(spark, "staging-stream"))

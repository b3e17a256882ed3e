"""The kept snapshots read as one history: versions of places, and every change that refreshes made to the catalogue.

All snapshots are read at once and each place's rows are compared with those before and after them, so the work is one
pass however many snapshots are kept. Runs are numbered by start; the table of runs is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summitry.functions.text import ci
from summitry.operators.candidates import height_passes
from summitry.operators.heights import place_summits
from summitry.operators.merge import REGISTER_DATASET
from summitry.operators.rules import Rule, admitted_places
from summitry.operators.snapshots import PLACE_ATTRIBUTES


def numbered_runs(places: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, run_no, last_no, started_at, ended_at) of every staged run, numbered from 1 by start, ties by id.

    A staged run that the ledger lacks is an error. ``ended_at`` is the start of a run that never completed.
    """
    known = runs.select("run_id", "started_at", F.coalesce("completed_at", "started_at").alias("ended_at"), F.lit(True).alias("known"))
    staged = places.select("run_id").distinct().join(known, "run_id", "left")
    missing = F.concat(F.lit("Run "), F.col("run_id").cast("string"), F.lit(" has staged places but no row in the run ledger"))
    return staged.where(F.when(F.col("known").isNull(), F.raise_error(missing).cast("boolean")).otherwise(F.lit(True))).select(
        "run_id", F.row_number().over(Window.orderBy("started_at", "run_id")).alias("run_no"),
        F.count(F.lit(1)).over(Window.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("last_no"), "started_at", "ended_at")


def place_versions(places: DataFrame, points: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each version of a place: neighbouring snapshots of it that are equal, points included.

    Runs without the place neither end nor split a version. Values compare exactly, nulls as equal.
    """
    point = F.struct("point_index", "latitude", "longitude")
    listed = points.groupBy("run_id", "place_id").agg(F.array_sort(F.collect_list(point)).alias("points"))
    rows = places.join(listed, ["run_id", "place_id"], "left").join(numbered_runs(places, runs).select("run_id", "run_no"), "run_id")
    nothing = F.array().cast("array<struct<point_index:smallint,latitude:decimal(9,6),longitude:decimal(9,6)>>")
    values = [*PLACE_ATTRIBUTES, "points"]
    rows = rows.select("run_id", "run_no", "place_id", F.struct(
        *PLACE_ATTRIBUTES, F.coalesce("points", nothing).alias("points")).alias("values"))
    in_order = Window.partitionBy("place_id").orderBy("run_no")
    begins = ~F.col("values").eqNullSafe(F.lag("values").over(in_order))
    numbered = rows.withColumn("begins", begins.cast("int")).withColumn("version", F.sum("begins").over(in_order).cast("int"))
    run_ids = F.transform(F.array_sort(F.collect_list(F.struct("run_no", "run_id"))), lambda r: r["run_id"])
    return numbered.groupBy("place_id", "version").agg(run_ids.alias("run_ids"), F.first("values").alias("values")).select(
        "place_id", "version", "run_ids", *[F.col(f"values.{c}").alias(c) for c in values])


def candidate_spells(places: DataFrame, points: DataFrame, cache: DataFrame, rule: Rule, runs: DataFrame) -> DataFrame:
    """Every candidate of every snapshot, with what merging the snapshots in order, from nothing, does to its peak.

    ``change`` is inserted, reactivated, updated or null for none. ``kept`` has the values that the peak has after the
    merge: names and types that differ in case or trailing spaces alone are not taken over. ``retired_no`` is the run
    that retires the peak, which is the next one if the place is no candidate then.
    """
    summits = place_summits(points, cache).where(height_passes(F.col("elevation"), rule.min_elevation_m))
    found = (admitted_places(places, rule).select("run_id", "place_id", "name", "feature_type")
             .join(summits, ["run_id", "place_id"]).join(numbered_runs(places, runs), "run_id"))
    in_order = Window.partitionBy("place_id").orderBy("run_no")
    keys = F.struct(ci("name"), ci("feature_type"), "latitude", "longitude", "elevation_m")
    before, after = F.lag("run_no").over(in_order), F.lead("run_no").over(in_order)
    rows = found.withColumn("elevation_m", F.round("elevation", 0).cast("int"))
    change = (F.when(before.isNull(), "inserted").when(before < F.col("run_no") - 1, "reactivated")
              .when(~keys.eqNullSafe(F.lag(keys).over(in_order)), "updated"))
    values = F.struct("name", "feature_type", "latitude", "longitude", "elevation_m", "started_at")
    rows = rows.select("run_id", "run_no", "last_no", "place_id", change.alias("change"), after.alias("after"), values.alias("values"))
    kept = F.last(F.when(F.col("change").isNotNull(), F.col("values")), True).over(in_order)
    gone = (F.coalesce("after", F.lit(0)) != F.col("run_no") + 1) & (F.col("run_no") < F.col("last_no"))
    return rows.select("run_id", "run_no", "place_id", "change", kept.alias("kept"),
                       F.when(gone, F.col("run_no") + 1).alias("retired_no"), "after")


def catalogue_changes(spells: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row for each run and place whose peak the run's merge changed, with the peak's values afterwards."""
    columns = ["name", "feature_type", "latitude", "longitude", "elevation_m"]
    written = spells.where("change is not null").select("run_id", "place_id", "change", *[f"kept.{c}" for c in columns])
    gone = (spells.where("retired_no is not null").drop("run_id")
            .join(numbered.select("run_id", F.col("run_no").alias("retired_no")), "retired_no")
            .select("run_id", "place_id", F.lit("retired").alias("change"), *[f"kept.{c}" for c in columns]))
    return written.unionByName(gone)


def replayed_catalogue(spells: DataFrame, numbered: DataFrame, rule_version: str) -> DataFrame:
    """The peaks after all merges, one row for each place that ever was a candidate."""
    final = spells.where("after is null")
    ends = numbered.select(F.col("run_no").alias("retired_no"), F.col("ended_at").alias("retired_at"))
    return final.join(ends, "retired_no", "left").select(
        F.lit(REGISTER_DATASET).cast("smallint").alias("dataset_id"), F.col("place_id").alias("external_id"), "kept.name",
        "kept.feature_type", "kept.latitude", "kept.longitude", "kept.elevation_m", F.lit(rule_version).alias("rule_version"),
        F.col("kept.started_at").alias("fetched_at"), F.col("retired_no").isNull().alias("is_active"), "retired_at")

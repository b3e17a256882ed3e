"""Jobs that publish: what they set aside, drop and change, and what a second run finds, on shipped and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from summitry.operators.candidates import peak_candidates
from summitry.operators import quarantine as Q
from summitry.operators.quarantine import quarantine
from summitry.operators.rules import load_rule, newest_staged_run
from summitry.sources.tables import GivenTables, Tables
from tests.conftest import sf_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def summits(t):
    """Candidates of the newest staged run: place to height and coordinate."""
    run = newest_staged_run(t.staged_place, t.ingest_run)
    found = peak_candidates(t.staged_place, t.staged_point, t.elevation_sample, load_rule(t.peak_rule, "1.0"), run)
    return {r.place_id: (r.elevation_m, r.latitude, r.longitude) for r in found.collect()}


def texts(df):
    return sorted(map(str, df.collect()))


def test_quarantined_parents_take_their_children_along(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    tables = {name: getattr(t, name) for name in ("ingest_run", "staged_place", "staged_point", "elevation_sample", "peak", "area",
                                                  "peak_area", "peak_rule", "trip", "trip_peak")}
    run = tables["staged_place"].select("run_id").first().run_id
    # A made-up fault: a run that never ended but has an end.
    bad = F.when(F.col("run_id") == run, "running").otherwise(F.col("status"))
    tables["ingest_run"] = tables["ingest_run"].withColumn("status", bad).withColumn("completed_at", F.coalesce("completed_at", "started_at"))
    kept, aside = quarantine(GivenTables(spark, tables))
    for name in ("staged_place", "staged_point"):
        assert kept[name].where(F.col("run_id") == run).isEmpty()
        assert {r.quarantine_reason for r in aside[name].where(F.col("run_id") == run).collect()} == {"orphan"}


@pytest.mark.parametrize("few", [0, Q.FEW_KEYS])
def test_repeated_trips_and_their_links(spark, monkeypatch, few):
    """Trips and their faults are made up for the test."""
    monkeypatch.setattr(Q, "FEW_KEYS", few)
    t = Tables(spark, sf_dir("sf0.001"))
    tables = {name: getattr(t, name).where("false") for name, _ in Q.TABLES}
    peak = t.peak.where("is_active").orderBy("peak_id").limit(1).withColumn("elevation_m", F.lit(None).cast("int"))
    one = t.trip.limit(1).withColumns({"status": F.lit("planned"), "diary": F.expr("slice(diary, 1, 0)")})
    rows = [("equal", 1), ("equal", 1), ("case", 1), ("CASE ", 1), ("check", -1), ("check", -1), ("sound", None)]
    given = spark.createDataFrame(rows, "trip_id string, ascent_m int")
    trip = one.drop("trip_id", "ascent_m").crossJoin(given).select(*t.trip.columns)
    links = given.select("trip_id", F.lit(peak.first().peak_id).alias("peak_id"), F.current_date().cast("timestamp").alias("created_at"))
    tables |= {"peak_rule": t.peak_rule, "peak": peak, "trip": trip, "trip_peak": links.union(links.where("trip_id = 'sound'"))}
    kept, aside = quarantine(GivenTables(spark, tables))
    assert sorted(r.trip_id for r in kept["trip"].collect()) == ["equal", "sound"]
    assert sorted(r.trip_id for r in kept["trip_peak"].collect()) == ["equal", "sound"]
    report = Q.quarantine_report({name: aside[name] for name in ("trip", "trip_peak")}).collect()
    found = {(r.table_name, r.row_key.split("|")[0], r.reason): r.quarantined_rows for r in report}
    assert found == {("trip", "equal", "duplicate"): 1, ("trip", "case", "duplicate"): 1, ("trip", "CASE ", "duplicate"): 1,
                     ("trip", "check", "check"): 2, ("trip_peak", "equal", "duplicate"): 1, ("trip_peak", "sound", "duplicate"): 1,
                     ("trip_peak", "case", "duplicate"): 1, ("trip_peak", "CASE ", "duplicate"): 1,
                     ("trip_peak", "check", "duplicate"): 1, ("trip_peak", "check", "orphan"): 1}


def test_rows_stay_where_they_are_unless_many_keys_are_at_fault(spark, monkeypatch):
    rows, faults = spark.range(1000).withColumn("text", F.lit("long")), spark.range(3).toDF("key")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, dealt_out in ((3, False), (2, True)):
            monkeypatch.setattr(Q, "FEW_KEYS", most)
            marked = Q._with_flag(rows, "_bad", [F.col("id")], faults)
            assert ("hashpartitioning" in marked._jdf.queryExecution().executedPlan().toString()) == dealt_out
            assert [r.id for r in marked.where("_bad").orderBy("id").collect()] == [0, 1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

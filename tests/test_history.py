"""The history of snapshots against a plain reading, run by run, on the shipped and the odd tables."""

import math

import pytest
from pyspark.sql import functions as F

from summitry.operators import merge as M
from summitry.operators.candidates import peak_candidates
from summitry.operators.rules import load_rule
from summitry.plans import catalogue, merge, runs
from summitry.session import cut_lineage
from summitry.sources.tables import Tables
from tests.conftest import sf_dir

VALUES = ["name", "feature_type", "latitude", "longitude", "elevation_m"]


def ordered_runs(t):
    staged = [r.run_id for r in t.staged_place.select("run_id").distinct().collect()]
    ledger = {r.run_id: r for r in t.ingest_run.collect()}
    return sorted((ledger[r] for r in staged), key=lambda r: (r.started_at, r.run_id))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_merging_run_by_run(spark, folder):
    root = sf_dir(folder)
    t = Tables(spark, root)
    rule = load_rule(t.peak_rule, "1.0")
    peak = spark.createDataFrame([], t.peak.schema)
    before, changes = {}, []
    for run in ordered_runs(t):
        cands = peak_candidates(t.staged_place, t.staged_point, t.elevation_sample, rule, run.run_id)
        classified = M.classify(peak, cands, "1.0")
        peak = cut_lineage(M.apply_merge(peak, classified, "1.0", run.started_at, run.completed_at or run.started_at)[0])
        now = {r.external_id: r for r in peak.collect()}
        for place, row in now.items():
            old = before.get(place)
            change = ("inserted" if old is None else "retired" if old.is_active and not row.is_active else
                      "reactivated" if row.is_active and not old.is_active else "updated" if row != old else None)
            if change:
                changes.append((run.run_id, place, change, *[row[c] for c in VALUES]))
        before = now
    assert sorted(map(tuple, merge.catalogue_change_log_query(spark, root).collect())) == sorted(changes)
    replayed = merge.replay_run_history_query(spark, root)
    assert sorted(map(str, replayed.collect())) == sorted(map(str, peak.select(*replayed.columns).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_give_back_every_snapshot(spark, folder):
    root = sf_dir(folder)
    t = Tables(spark, root)
    history = runs.place_version_history_query(spark, root)
    places = t.staged_place.drop("loaded_at")
    back = history.select(F.explode("run_ids").alias("run_id"), "*")
    assert sorted(map(str, back.select(*places.columns).collect())) == sorted(map(str, places.collect()))
    points = back.select("run_id", "place_id", F.inline("points"))
    staged = t.staged_point.join(places, ["run_id", "place_id"], "left_semi").select(*points.columns)
    assert sorted(map(str, points.collect())) == sorted(map(str, staged.collect()))
    # Neighbouring versions of a place differ, and are counted from 1 in the order of their runs.
    order = {r.run_id: i for i, r in enumerate(ordered_runs(t))}
    last = None
    for r in history.orderBy("place_id", "version").collect():
        first, values = order[r.run_ids[0]], tuple(r)[3:]
        assert [order[x] for x in r.run_ids] == sorted(order[x] for x in r.run_ids)
        if last and last[0] == r.place_id:
            assert r.version == last[1] + 1 and first > last[2] and values != last[3]
        else:
            assert r.version == 1
        last = (r.place_id, r.version, order[r.run_ids[-1]], values)


def test_isolation_equals_all_pairs(spark):
    root = sf_dir("odd")
    peaks = [(r.peak_id, r.elevation_m, math.radians(r.latitude), math.radians(r.longitude))
             for r in Tables(spark, root).peak.where("is_active and elevation_m is not null").collect()]

    def distance(a, b):
        half = math.sin((a[2] - b[2]) / 2) ** 2 + math.cos(a[2]) * math.cos(b[2]) * math.sin((a[3] - b[3]) / 2) ** 2
        return 2 * 6_371_008.8 * math.asin(math.sqrt(half))

    by_id = {p[0]: p for p in peaks}
    found = catalogue.peak_isolation_query(spark, root).collect()
    assert sorted(r.peak_id for r in found) == sorted(by_id)
    for r in found:
        own = by_id[r.peak_id]
        want = min((distance(own, p) for p in peaks if p[1] > own[1]), default=None)
        if want is None:
            assert r.isolation_m is None and r.nearest_higher_id is None
        else:
            other = by_id[r.nearest_higher_id]
            assert abs(r.isolation_m - want) < 1e-3 and other[1] > own[1] and abs(distance(own, other) - want) < 1e-3

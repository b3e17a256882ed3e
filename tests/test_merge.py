"""Merge semantics on a small hand-made catalogue: insert, update, reactivate, retire, areas and links."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from summitry.operators.rules import UnknownRuleError
from summitry.plans import heights, merge
from tests.conftest import sf_dir
from tests.tables import write_tables

T0 = datetime(2026, 1, 1)
RUN_START = datetime(2026, 12, 1, 3, 30)
NOW = "2026-12-02 00:00:00"


def place(pid, name, mcode="9999", mname="Testvik", ftype="fjell", points=1):
    return (7, pid, name, "norsk", "hovednavn", "vedtatt", ftype, "høyder", mcode, mname, "99", "Fylke", T0,
            points, T0)


def point(pid, i, lat, lon):
    return (7, pid, i, D(lat), D(lon))


def sample(lat, lon, h, model="dtm1"):
    return (D(lat), D(lon), None if h is None else D(h), model, "Fjell", T0)


def peak(pid, ext, name, lat, lon, elev, active=True, dataset=1, rule="1.0", ftype="fjell"):
    return (pid, dataset, ext, name, name, ftype, D(lat), D(lon), 4326, elev, 2, T0, None, rule, None, T0, active,
            None if active else T0)


RULES = [("1.0", "Floor 100.", 100, None, T0, None, ["fjell", "topp"]),
         ("9.0", "No floor.", None, None, T0, None, ["Fjell "])]
RUNS = [(7, 1, "succeeded", RUN_START, RUN_START, "v", 1, 0, 0, 0, None)]


@pytest.fixture(scope="module")
def catalogue_root(spark):
    # Made-up places and heights covering the merge cases.
    places = [place("ridge", "Tretinden", points=3),
              place("p-9950", "Nittini"), place("p-10000", "Hundre"), place("p-10050", "Hundreogen"),
              place("p-tie", "Likt", points=2), place("p-depth", "Dypet"),
              place("p-rename", "NYTT NAVN"), place("p-case", "storfjellet"), place("p-back", "Tilbake"),
              place("p-move", "Flytta", mcode="1111", mname="Annenby"), place("p-nocode", "Utenkode", mcode=None,
                                                                               mname=None)]
    points = [point("ridge", 0, "66.020000", "14.310000"), point("ridge", 1, "66.024000", "14.318000"),
              point("ridge", 2, "66.029000", "14.322000"),
              point("p-9950", 0, "62.000000", "9.000000"), point("p-10000", 0, "62.100000", "9.000000"),
              point("p-10050", 0, "62.200000", "9.000000"), point("p-tie", 0, "62.300000", "9.000000"),
              point("p-tie", 1, "62.400000", "9.000000"), point("p-depth", 0, "62.500000", "9.000000"),
              point("p-rename", 0, "63.000000", "9.000000"), point("p-case", 0, "63.100000", "9.000000"),
              point("p-back", 0, "63.200000", "9.000000"), point("p-move", 0, "63.300000", "9.500000"),
              point("p-nocode", 0, "63.400000", "9.000000")]
    samples = [sample("66.020000", "14.310000", "811.20"), sample("66.024000", "14.318000", "1204.70"),
               sample("66.029000", "14.322000", "1190.00"),
               sample("62.000000", "9.000000", "99.50"), sample("62.100000", "9.000000", "100.00"),
               sample("62.200000", "9.000000", "100.50"), sample("62.300000", "9.000000", "700.00"),
               sample("62.400000", "9.000000", "700.00"), sample("62.500000", "9.000000", "900.00", "Dybdekurver"),
               sample("63.000000", "9.000000", "500.00"), sample("63.100000", "9.000000", "600.00"),
               sample("63.200000", "9.000000", "700.00"), sample("63.300000", "9.500000", "800.00"),
               sample("63.400000", "9.000000", "900.00")]
    peaks = [peak(1, "gone", "Borteberget", "67.400000", "15.200000", 640),
             peak(2, "p-rename", "Gammelt navn", "63.000000", "9.000000", 500),
             peak(3, "p-case", "Storfjellet ", "63.100000", "9.000000", 600),
             peak(4, "p-back", "Tilbake", "63.200000", "9.000000", 700, active=False),
             peak(5, "p-move", "Flytta", "63.310000", "9.500000", 800),
             peak(6, "n50-1", "Annet datasett", "60.000000", "8.000000", 900, dataset=3),
             peak(7, "p-nocode", "Utenkode", "63.400000", "9.000000", 900)]
    areas = [(10, "kommune", "Gamleby", 1, "2222", None, None, T0), (11, "region", "Fjellregion", None, None, None,
                                                                     None, None),
             (12, "kommune", "testvik", 1, "9999", None, None, datetime(2027, 1, 1))]
    links = [(5, 10, T0), (5, 11, T0), (7, 10, T0), (1, 10, T0)]
    trips = [("t1", "u1", "completed", "topptur", datetime(2026, 7, 14).date(), 1300, None, None, None, "private",
              T0, T0, [])]
    root = write_tables(spark, {"staged_place": places, "staged_point": points, "elevation_sample": samples,
                                "peak": peaks, "area": areas, "peak_area": links, "peak_rule": RULES,
                                "ingest_run": RUNS, "trip": trips, "trip_peak": [("t1", 1, T0)]})
    return root


def test_candidates_apply_floor_on_unrounded_height(spark, catalogue_root):
    got = {r["place_id"]: r for r in heights.peak_candidates_query(spark, catalogue_root, 7, "1.0").collect()}
    assert "p-9950" not in got and "p-depth" not in got
    assert got["p-10000"]["elevation_m"] == 100 and got["p-10050"]["elevation_m"] == 101
    high = got["ridge"]
    assert (high["elevation_m"], high["latitude"], high["longitude"]) == (1205, D("66.024000"), D("14.318000"))
    assert got["p-tie"]["latitude"] == D("62.300000")


def test_rule_without_floor_and_padded_type(spark, catalogue_root):
    got = {r["place_id"] for r in heights.peak_candidates_query(spark, catalogue_root, 7, "9.0").collect()}
    assert "p-9950" in got and "p-depth" not in got


def test_unknown_rule_fails(spark, catalogue_root):
    with pytest.raises(UnknownRuleError):
        heights.peak_candidates_query(spark, catalogue_root, 7, "99.9")


def test_merge_actions_and_idempotence(spark, catalogue_root):
    res = merge.merge_snapshot(merge.Tables(spark, catalogue_root), 7, "1.0", NOW)
    counts = res.counts.collect()[0].asDict()
    after = {r["external_id"]: r for r in res.peak.collect()}
    flags = {r["external_id"]: r for r in merge.M.changed_keys(merge.Tables(spark, catalogue_root).peak, res.candidates,
                                                               "1.0").collect()}
    assert after["gone"]["is_active"] is False and after["gone"]["retired_at"] is not None
    assert after["ridge"]["peak_id"] > 7 and after["ridge"]["elevation_m"] == 1205
    assert after["p-rename"]["name"] == "NYTT NAVN" and after["p-rename"]["peak_id"] == 2
    assert after["p-case"]["name"] == "Storfjellet " and "p-case" not in flags
    assert after["p-back"]["is_active"] is True and after["p-back"]["peak_id"] == 4 and flags["p-back"]["reactivated"]
    assert after["p-move"]["latitude"] == D("63.300000") and flags["p-move"]["moved"]
    assert after["n50-1"]["dataset_id"] == 3 and after["n50-1"]["is_active"] is True
    assert after["p-back"]["fetched_at"] == RUN_START
    new = {k for k, r in after.items() if r["peak_id"] > 7}
    assert counts == {"inserted": len(new), "updated": 3, "retired": 1}
    ids = [r["peak_id"] for r in res.peak.collect()]
    assert len(ids) == len(set(ids))

    folder = write_tables(spark, {"staged_place": merge.Tables(spark, catalogue_root).staged_place.collect(),
                                  "staged_point": merge.Tables(spark, catalogue_root).staged_point.collect(),
                                  "elevation_sample": merge.Tables(spark, catalogue_root).elevation_sample.collect(),
                                  "peak": res.peak.collect(), "peak_rule": RULES, "ingest_run": RUNS})
    again = merge.merge_snapshot(merge.Tables(spark, folder), 7, "1.0", NOW)
    assert again.counts.collect()[0].asDict() == {"inserted": 0, "updated": 0, "retired": 0}


def test_areas_and_memberships(spark, catalogue_root):
    links = {(r["peak_external_id"], r["area_kind"], r["area_external_id"]): r
             for r in merge.membership_merge_query(spark, catalogue_root, 7, "1.0", NOW).collect()}
    assert ("ridge", "kommune", "9999") in links
    assert ("p-move", "kommune", "1111") in links and ("p-move", "kommune", "2222") not in links
    assert ("p-move", "region", None) in links
    assert not any(k[0] == "p-nocode" and k[1] == "kommune" for k in links)
    assert ("gone", "kommune", "2222") in links
    areas = {(r["kind"], r["external_id"]): r for r in merge.area_merge_query(spark, catalogue_root, 7, "1.0").collect()}
    assert areas[("kommune", "1111")]["name"] == "Annenby" and areas[("kommune", "1111")]["area_id"] > 12
    assert areas[("kommune", "9999")]["name"] == "testvik"
    assert areas[("kommune", "2222")]["name"] == "Gamleby"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_keeps_one_row_per_candidate_ever(spark, folder):
    from summitry.plans.heights import peak_candidates_query

    root = sf_dir(folder)
    t = merge.Tables(spark, root)
    staged = {r[0] for r in t.staged_place.select("run_id").distinct().collect()}
    ledger = {r["run_id"]: r for r in t.ingest_run.collect() if r["run_id"] in staged}
    order = sorted(ledger, key=lambda r: (ledger[r]["started_at"] is not None, ledger[r]["started_at"], r))
    cands = {r: {c["place_id"]: c for c in peak_candidates_query(spark, root, run_id=r).collect()} for r in order}
    got = merge.replay_run_history_query(spark, root).collect()

    def fold(s):
        return None if s is None else s.rstrip().lower()

    keys = [(r["dataset_id"], r["external_id"]) for r in got]
    assert len(keys) == len(set(keys))
    assert {k[1] for k in keys} == set().union(*[set(c) for c in cands.values()])
    last = cands[order[-1]] if order else {}
    for row in got:
        pid = row["external_id"]
        assert row["rule_version"] == "1.0"
        seen = [i for i, r in enumerate(order) if pid in cands[r]]
        source = cands[order[seen[-1]]][pid]
        assert fold(row["name"]) == fold(source["name"])
        assert (row["latitude"], row["longitude"], row["elevation_m"]) == \
            (source["latitude"], source["longitude"], source["elevation_m"])
        assert row["is_active"] == (pid in last)
        if pid in last:
            assert row["retired_at"] is None
        else:
            dropped = ledger[order[seen[-1] + 1]]
            assert row["retired_at"] == (dropped["completed_at"] or dropped["started_at"])

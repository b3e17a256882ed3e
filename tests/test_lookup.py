"""Reply alignment, dedupe and call outcomes against a plain-Python reading of the recorded calls."""

import json
import urllib.parse
from datetime import datetime
from decimal import Decimal

import pytest

from summitry.operators import lookup as L
from summitry.session import ship_with_tasks
from tests.conftest import sf_dir

TOL = Decimal("0.0000005")


def _lower_keys(o):
    return {k.lower(): v for k, v in o.items()} if isinstance(o, dict) else o


def brute_align(call):
    req = json.loads(urllib.parse.unquote(call["request_uri"].split("punkter=", 1)[1]), parse_float=Decimal)
    req = [(Decimal(p[1]).quantize(Decimal("0.000001")), Decimal(p[0]).quantize(Decimal("0.000001"))) for p in req]
    try:
        body = _lower_keys(json.loads(call["body"], parse_float=Decimal)) if call["body"] else None
    except ValueError:
        body = None
    answers = [_lower_keys(x) for x in (body or {}).get("punkter") or []] if isinstance(body, dict) else []
    ok = call["http_status"] == 200 and len(answers) == len(req) and len(req) > 0
    if ok:
        for (lat, lon), a in zip(req, answers):
            y = Decimal(str(a.get("y"))) if a.get("y") is not None else Decimal(0)
            x = Decimal(str(a.get("x"))) if a.get("x") is not None else Decimal(0)
            if abs(y - lat) > TOL or abs(x - lon) > TOL:
                ok = False
    rows = []
    for i, (lat, lon) in enumerate(req):
        a = answers[i] if i < len(answers) else {}
        z = a.get("z")
        rows.append((call["call_id"], i, lat, lon,
                     None if z is None else Decimal(str(z)).quantize(Decimal("0.01")),
                     a.get("datakilde"), a.get("terreng"), ok))
    return rows


def _calls(spark, folder):
    return spark.read.parquet(f"{sf_dir(folder)}/height_call.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_alignment_matches_plain_reading(spark, folder):
    calls = _calls(spark, folder)
    expected = sorted(r for c in calls.filter("http_status = 200").collect() for r in brute_align(c.asDict()))
    got = sorted(tuple(r) for r in L.aligned_replies(calls).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_dedupe_and_outcomes(spark, folder):
    calls = _calls(spark, folder)
    rows = [r for c in calls.filter("http_status = 200").collect() for r in brute_align(c.asDict()) if r[7]]
    by = {}
    for r in rows:
        by.setdefault((r[2], r[3]), []).append(r)

    def mn(vals):
        vals = [v for v in vals if v is not None]
        return min(vals) if vals else None

    expected = sorted((k[0], k[1], mn(x[4] for x in v), mn(x[5] for x in v), mn(x[6] for x in v), len(v))
                      for k, v in by.items())
    got = sorted(tuple(r) for r in L.dedupe_replies(L.aligned_replies(calls)).collect())
    assert got == expected

    per_batch = {}
    for c in calls.collect():
        per_batch.setdefault((c["run_id"], c["batch_no"]), []).append(c.asDict())
    outcomes = {(r["run_id"], r["batch_no"]): r for r in L.call_outcomes(calls).collect()}
    assert set(outcomes) == set(per_batch)
    for k, cs in per_batch.items():
        last = max(cs, key=lambda c: (c["attempt"], c["call_id"]))
        answered = brute_align(last)[0][7] if last["http_status"] == 200 else False
        o = outcomes[k]
        assert o["attempts"] == len(cs)
        assert o["transient_failures"] == sum(c["http_status"] in L.TRANSIENT_STATUSES for c in cs)
        assert o["final_status"] == last["http_status"]
        assert o["answered"] == answered and o["gave_up"] == (not answered)


def test_hand_made_calls(spark):
    # Made-up replies covering the echo check: exact, trimmed echo, shifted, short, upper-case keys.
    uri = "punkt?koordsys=4258&punkter=" + urllib.parse.quote("[[14.205100,66.713020],[5.000000,58.000000]]")
    ts = datetime(2026, 1, 1)
    good = '{"koordsys":4258,"punkter":[{"datakilde":"dtm1","terreng":"Fjell","x":14.2051,"y":66.71302,"z":731.4},{"x":5,"y":58,"z":null}]}'
    shifted = '{"punkter":[{"x":14.215100,"y":66.713020,"z":1},{"x":5,"y":58,"z":2}]}'
    short = '{"punkter":[{"x":14.205100,"y":66.713020,"z":1}]}'
    upper = '{"PUNKTER":[{"X":14.2051004,"Y":66.7130204,"Z":3,"Datakilde":"dtm10"},{"X":5,"Y":58,"Z":4}]}'
    rows = [(1, 1, 0, 1, ts, uri, 200, good), (2, 1, 1, 1, ts, uri, 200, shifted),
            (3, 1, 2, 1, ts, uri, 200, short), (4, 1, 3, 1, ts, uri, 200, upper),
            (5, 1, 4, 1, ts, uri, 422, None), (6, 1, 5, 1, ts, uri, 503, "<html>busy</html>")]
    calls = spark.createDataFrame(rows, "call_id long, run_id long, batch_no int, attempt short, requested_at timestamp, "
                                        "request_uri string, http_status short, body string")
    verdict = {r["call_id"]: r["aligned"] for r in L.aligned_replies(calls).collect()}
    assert verdict == {1: True, 2: False, 3: False, 4: True}
    first = {(r["call_id"], r["point_position"]): r for r in L.aligned_replies(calls).collect()}
    assert first[(1, 0)]["elevation"] == Decimal("731.40") and first[(1, 0)]["source_model"] == "dtm1"
    assert first[(1, 1)]["elevation"] is None
    assert first[(4, 0)]["latitude"] == Decimal("66.713020") and first[(4, 0)]["source_model"] == "dtm10"
    out = {r["batch_no"]: (r["answered"], r["final_status"]) for r in L.call_outcomes(calls).collect()}
    assert out == {0: (True, 200), 1: (False, 200), 2: (False, 200), 3: (True, 200), 4: (False, 422), 5: (False, 503)}


def test_batches_are_dense_and_ordered(spark):
    coords = [(Decimal(f"{57 + i % 13}.{i:06d}"), Decimal(f"{4 + i % 7}.500000")) for i in range(237)]
    df = spark.createDataFrame(coords, "latitude decimal(9,6), longitude decimal(9,6)").repartition(7)
    got = sorted((r["batch_no"], r["position"], r["latitude"], r["longitude"])
                 for r in L.lookup_batches(df, 50).collect())
    expected = [(i // 50, i % 50, c[0], c[1]) for i, c in enumerate(sorted(coords))]
    assert got == expected
    with pytest.raises(ValueError):
        L.lookup_batches(df, 51)


ship_with_tasks(__name__)


class FakeService:
    """A made-up height service: answers by rule, fails on purpose for some batches."""

    def __init__(self):
        self.calls = {}

    def __call__(self, uri):
        pairs = json.loads(urllib.parse.unquote(uri.split("punkter=", 1)[1]))
        n = self.calls[uri] = self.calls.get(uri, 0) + 1
        first_lat = pairs[0][1]
        if first_lat == 60.0 and n <= 2:
            return 503, None
        if first_lat == 61.0:
            return 422, None
        if first_lat == 62.0:
            raise ConnectionError("refused")
        shift = 0.01 if first_lat == 63.0 else 0.0
        punkter = [{"X": lon + shift, "y": lat, "z": round(lat + lon, 2), "datakilde": "dtm1",
                    "terreng": f"try{n}"} for lon, lat in pairs]
        return 200, json.dumps({"punkter": punkter})


def test_live_asks_retry_and_reject(spark):
    coords = [(Decimal(f"{lat}.000000"), Decimal(f"{lon}.000000")) for lat in (60, 61, 62, 63) for lon in (5, 6)]
    df = spark.createDataFrame(coords, "latitude decimal(9,6), longitude decimal(9,6)")
    batches = L.lookup_batches(df, 2)
    got = {(r["latitude"], r["longitude"]): r for r in
           L.ask_service(batches, FakeService(), wait=lambda seconds: None).where("failure IS NULL").collect()}
    assert set(got) == {(Decimal("60.000000"), Decimal("5.000000")), (Decimal("60.000000"), Decimal("6.000000"))}
    assert got[(Decimal("60.000000"), Decimal("5.000000"))]["terrain"] == "try3"
    assert got[(Decimal("60.000000"), Decimal("6.000000"))]["elevation"] == Decimal("66.00")


def test_a_batch_given_up_is_reported_beside_the_answers(spark):
    df = spark.createDataFrame([(Decimal(f"{lat}.000000"), Decimal("5.000000")) for lat in (60, 62)],
                               "latitude decimal(9,6), longitude decimal(9,6)")
    rows = L.live_answers(FakeService(), wait=lambda seconds: None)(L.lookup_batches(df, 1)).collect()
    assert sorted(r.latitude is None for r in rows) == [False, True]
    assert [r.failure for r in rows if r.failure][0].startswith("The height service gave no usable answer (ConnectionError) for punkt?")


def test_waits_follow_the_service_or_double():
    from datetime import datetime, timedelta, timezone
    from email.utils import format_datetime

    assert [L.seconds_to_wait(n) for n in (1, 2, 3)] == [1, 2, 4]
    assert L.seconds_to_wait(3, "7") == 7 and L.seconds_to_wait(1, "0") == 0
    soon = format_datetime(datetime.now(timezone.utc) + timedelta(seconds=30), usegmt=True)
    assert 28 < L.seconds_to_wait(1, soon) <= 30
    assert L.seconds_to_wait(2, "Wed, 01 Jan 2020 00:00:00 GMT") == 2 == L.seconds_to_wait(2, "soon")


def test_no_more_than_four_requests_at_once(spark):
    df = spark.range(400).selectExpr("cast(60 + id / 1000 as decimal(9,6)) latitude", "cast(5 as decimal(9,6)) longitude")
    asked = L.ask_service(L.lookup_batches(df, 10), FakeService(), wait=lambda seconds: None)
    assert asked.rdd.getNumPartitions() <= L.MAX_IN_FLIGHT and asked.count() == 400


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lookup_summary_counts(spark, folder):
    import math

    from summitry.plans.extract import stage_extract_points_query
    from summitry.plans.lookup import elevation_cache_refresh_query, lookup_summary_query
    from summitry.sources.tables import Tables

    root = sf_dir(folder)
    pts = {(r[0], r[1]) for r in stage_extract_points_query(spark, root).select("latitude", "longitude").collect()}
    cache = {(r[0], r[1]) for r in Tables(spark, root).elevation_sample.select("latitude", "longitude").collect()}
    new = elevation_cache_refresh_query(spark, root).collect()
    cached = len(pts & cache)
    misses = len(pts) - cached
    expected = {"distinct_points": len(pts), "cached_points": cached, "misses": misses,
                "newly_sampled": len(new), "without_coverage": sum(r["elevation"] is None for r in new),
                "requests": math.ceil(misses / L.MAX_BATCH)}
    got = lookup_summary_query(spark, root).collect()
    assert len(got) == 1
    assert {k: got[0][k] for k in expected} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_approx_budget_within_bound(spark, folder):
    import math

    from summitry.plans.lookup import approx_lookup_budget_query
    from tests.frames import duck

    exact = dict(duck(sf_dir(folder)).execute("""
        SELECT run_id, count(*) FROM (
          SELECT DISTINCT run_id, latitude, longitude FROM staged_point p
          WHERE NOT EXISTS (SELECT 1 FROM elevation_sample c
                            WHERE c.latitude = p.latitude AND c.longitude = p.longitude))
        GROUP BY run_id""").fetchall())
    runs = {r[0] for r in duck(sf_dir(folder)).execute("SELECT DISTINCT run_id FROM staged_point").fetchall()}
    got = {r["run_id"]: r for r in approx_lookup_budget_query(spark, sf_dir(folder)).collect()}
    assert set(got) == runs
    for run in runs:
        true_misses = exact.get(run, 0)
        est = got[run]["est_misses"]
        if true_misses < 1000:
            assert est == true_misses
        else:
            assert abs(est - true_misses) <= 0.05 * true_misses
        true_requests = math.ceil(true_misses / L.MAX_BATCH)
        assert got[run]["est_requests"] == math.ceil(est / L.MAX_BATCH)
        assert abs(got[run]["est_requests"] - true_requests) <= 0.05 * true_requests + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resume_and_refresh_split_the_misses(spark, folder):
    from summitry.plans.lookup import elevation_cache_refresh_query, resume_elevation_lookup_query
    from summitry.sources.tables import Tables
    from tests import gml_brute as B

    members = [r.asDict() for r in Tables(spark, sf_dir(folder)).gml_member.collect()]
    _, points = B.staged(members)
    cache = {(r[0], r[1]) for r in Tables(spark, sf_dir(folder)).elevation_sample.select("latitude", "longitude")
             .collect()}
    misses = {(p[-2], p[-1]) for p in points} - cache
    resume = [(r[0], r[1]) for r in resume_elevation_lookup_query(spark, sf_dir(folder)).collect()]
    added = {(r["latitude"], r["longitude"]) for r in elevation_cache_refresh_query(spark, sf_dir(folder)).collect()}
    assert len(resume) == len(set(resume))
    assert set(resume).isdisjoint(added)
    assert set(resume) | added == misses

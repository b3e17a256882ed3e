"""Isolation of made-up peaks: crowded places, equal spots, poles and the date line, against comparing all pairs."""

import math

from summitry.operators import isolation as I

CROWDED = [(i, 61.5 + i * 7 % 40 * 1e-4, 8.3 + i * 11 % 40 * 1e-4, 1000 + i * 13 % 30) for i in range(40)]
ALIKE = [(100 + i, 61.502, 8.302, 900 + i % 3) for i in range(12)]
SCATTERED = [(200, 90.0, 0.0, 2000), (201, 89.99, 170.0, 1500), (202, 0.0, 179.999, 700), (203, 0.0, -179.999, 800),
             (204, -60.0, 20.0, 2100), (205, 61.6, 8.5, 2100), (206, 61.7, 8.3, 5)]


def _peaks(spark, rows):
    return spark.createDataFrame([(*r, True) for r in rows],
                                 "peak_id long, latitude double, longitude double, elevation_m int, is_active boolean")


def _all_pairs(rows):
    def distance(a, b):
        (lat, lon), (other_lat, other_lon) = [(math.radians(p[1]), math.radians(p[2])) for p in (a, b)]
        half = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
        return 2 * I.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(half)))

    return {own[0]: min(((distance(own, p), p[0]) for p in rows if p[3] > own[3]), default=(None, None)) for own in rows}


def test_crowded_peaks_begin_with_a_shorter_reach(spark, monkeypatch):
    rounds, search = [], I._nearest_higher

    def noted(looking, spots, reach):
        rounds.append((reach, {r.peak_id for r in looking.collect()}))
        return search(looking, spots, reach)

    monkeypatch.setattr(I, "CROWD", 10)
    monkeypatch.setattr(I, "_nearest_higher", noted)
    rows = CROWDED + ALIKE + SCATTERED
    found = {r.peak_id: r for r in I.isolation(_peaks(spark, rows)).collect()}
    wanted = _all_pairs(rows)
    assert found.keys() == wanted.keys()
    for peak_id, (distance, other) in wanted.items():
        assert found[peak_id].nearest_higher_id == other
        assert distance is None and found[peak_id].isolation_m is None or abs(found[peak_id].isolation_m - distance) < 1e-3
    reach, first = rounds[0]
    assert reach < I.FIRST_REACH and first <= {r[0] for r in CROWDED + ALIKE}


def test_peaks_alike_are_compared_once(spark, monkeypatch):
    """Peaks of one height at one coordinate are one spot to the others; the least id stands for them."""
    spots, search = [], I._nearest_higher

    def noted(looking, higher, reach):
        spots.append(higher.count())
        return search(looking, higher, reach)

    monkeypatch.setattr(I, "_nearest_higher", noted)
    rows = [(i, 61.5, 8.3, 1000) for i in range(50)] + [(100, 61.5, 8.3, 900), (101, 61.6, 8.3, 1200)]
    found = {r.peak_id: r.nearest_higher_id for r in I.isolation(_peaks(spark, rows)).collect()}
    assert found == {i: 101 for i in range(50)} | {100: 0, 101: None}
    assert max(spots) == 2


def test_repeated_ids_and_empty_tables(spark):
    """An id that comes twice has one row, for the nearer of its peaks; a table without peaks gives none."""
    rows = [(1, 61.0, 8.0, 500), (1, 61.3, 8.0, 500), (2, 61.31, 8.0, 900)]
    found = I.isolation(_peaks(spark, rows)).collect()
    assert sorted(r.peak_id for r in found) == [1, 2]
    near = next(r for r in found if r.peak_id == 1)
    assert near.nearest_higher_id == 2 and abs(near.isolation_m - _all_pairs(rows[1:])[1][0]) < 1e-3
    assert I.isolation(_peaks(spark, rows).where("false")).collect() == []

"""Staging and name choice checked against an independent plain-Python reading of the members."""

import pytest

from summitry.plans import extract
from tests import gml_brute as B
from tests.conftest import sf_dir
from tests.frames import _norm


def _members(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{sf_dir(folder)}/gml_member.parquet").collect()]


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def _plain(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stage_places_and_points(spark, folder):
    places, points = B.staged(_members(spark, folder))
    root = sf_dir(folder)
    assert _rows(extract.stage_extract_places_query(spark, root)) == _plain(places)
    assert _rows(extract.stage_extract_points_query(spark, root)) == _plain(points)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chosen_names(spark, folder):
    expected = _plain(B.chosen_names(_members(spark, folder)))
    assert _rows(extract.chosen_place_names_query(spark, sf_dir(folder))) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_metadata(spark, folder):
    meta = B.metadata(_members(spark, folder))
    got = {r["extract_file"]: (r["spec_version"], r["extracted_at"], r["source_version"])
           for r in extract.extract_file_metadata_query(spark, sf_dir(folder)).collect()}
    assert set(got) == set(meta)
    for f, (spec, ts) in meta.items():
        assert got[f][0] == spec
        assert got[f][1] == ts
        assert got[f][2] == (None if ts is None else f"{spec} @ {ts.strftime('%Y-%m-%dT%H:%M:%SZ')}")


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_staging_counts_laws(spark, folder):
    root = sf_dir(folder)
    counts = extract.extract_staging_counts_query(spark, root).collect()
    places = extract.stage_extract_places_query(spark, root)
    skipped = extract.extent_skipped_places_query(spark, root).count()
    admitted = extract.feature_type_filter_query(spark, root).select("extract_file", "place_id").distinct().count()
    total = sum(r["places_staged"] for r in counts)
    assert total == places.count()
    assert total + sum(r["places_skipped"] for r in counts) == admitted
    assert sum(r["places_skipped"] for r in counts) == skipped
    assert sum(r["points_staged"] for r in counts) == places.groupBy().sum("point_count").collect()[0][0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejection_funnel(spark, folder):
    root = sf_dir(folder)
    cache = spark.read.parquet(f"{root}/elevation_sample.parquet").collect()
    usable = {(r["latitude"], r["longitude"]): r["elevation"] for r in cache
              if r["elevation"] is not None and r["source_model"] is not None
              and r["source_model"].rstrip(" ").lower() != "dybdekurver"}
    expected = B.funnel(_members(spark, folder), usable)
    got = {r["reason"]: r["places"] for r in extract.rejection_funnel_query(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feature_type_histogram(spark, folder):
    groups = {}
    for _, _, sted in B.features(_members(spark, folder)):
        pid = B.text(sted, "stedsnummer")
        if pid is not None:
            key = (B.text(sted, "navneobjektgruppe"), B.text(sted, "navneobjekttype"))
            groups.setdefault(key, set()).add(pid)
    expected = _plain((grp, typ, len(ids)) for (grp, typ), ids in groups.items())
    assert _rows(extract.feature_type_histogram_query(spark, sf_dir(folder))) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_language_counts(spark, folder):
    langs = {}
    for _, _, sted in B.features(_members(spark, folder)):
        pid = B.text(sted, "stedsnummer")
        if pid is None:
            continue
        raw = B.text(sted, "språkprioritering")
        entries = [e.strip() for e in (raw or "").split("-") if e.strip()]
        langs.setdefault(entries[0].lower() if entries else None, set()).add(pid)
    expected = _plain((lang, len(ids)) for lang, ids in langs.items())
    assert _rows(extract.first_language_counts_query(spark, sf_dir(folder))) == expected

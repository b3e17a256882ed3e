"""Hand-made extract members, one decision each; the place data below is made up for the test."""

from decimal import Decimal as D

import pytest

from summitry.plans import extract
from tests.tables import write_tables

HEADER = ('<?xml version="1.0" encoding="UTF-8"?>\n<gml:FeatureCollection xmlns:app="https://x.invalid/sosi/'
          'produktspesifikasjon/StedsnavnForVanligBruk/20231001/" xmlns:gml="http://www.opengis.net/gml/3.2">'
          '<gml:boundedBy><gml:Envelope srsName="urn:ogc:def:crs:EPSG::25833"/></gml:boundedBy>')
TRAILER = "</gml:FeatureCollection>"


def name(text, status="hovednavn", lang="norsk", number="1", sp_status="vedtatt", sp_number="1"):
    return (f"<app:stedsnavn><app:Stedsnavn><app:navnestatus>{status}</app:navnestatus><app:språk>{lang}"
            f"</app:språk><app:stedsnavnnummer>{number}</app:stedsnavnnummer><app:skrivemåte><app:Skrivemåte>"
            f"<app:komplettskrivemåte>{text}</app:komplettskrivemåte><app:skrivemåtestatus>{sp_status}"
            f"</app:skrivemåtestatus><app:skrivemåtenummer>{sp_number}</app:skrivemåtenummer></app:Skrivemåte>"
            f"</app:skrivemåte></app:Stedsnavn></app:stedsnavn>")


def point(pos, srs="urn:ogc:def:crs:EPSG::4258"):
    attr = f' srsName="{srs}"' if srs else ""
    return f"<app:posisjon><gml:Point{attr}><gml:pos>{pos}</gml:pos></gml:Point></app:posisjon>"


def multipoint(positions, srs="urn:ogc:def:crs:EPSG::4258"):
    members = "".join(f"<gml:pointMember><gml:Point><gml:pos>{p}</gml:pos></gml:Point></gml:pointMember>"
                      for p in positions)
    return f'<app:multipunkt><gml:MultiPoint srsName="{srs}">{members}</gml:MultiPoint></app:multipunkt>'


def feature(pid, ftype, body, kommune="3998", prio="norsk-nordsamisk", stamp="2025-05-17T12:00:00+02:00"):
    pid_el = f"<app:stedsnummer>{pid}</app:stedsnummer>" if pid else ""
    return (f"<gml:featureMember><app:Sted><app:oppdateringsdato>2020-01-02T03:04:05+01:00</app:oppdateringsdato>"
            f"<app:datauttaksdato>{stamp}</app:datauttaksdato>{body}<app:navneobjektgruppe>høyder"
            f"</app:navneobjektgruppe><app:navneobjekttype>{ftype}</app:navneobjekttype><app:språkprioritering>"
            f"{prio}</app:språkprioritering><app:kommune><app:Kommune><app:kommunenummer>{kommune}</app:kommunenummer>"
            f"<app:kommunenavn>Kveldsdal</app:kommunenavn><app:fylkesnummer>34</app:fylkesnummer><app:fylkesnavn>Innlandet"
            f"</app:fylkesnavn></app:Kommune></app:kommune>{pid_el}</app:Sted></gml:featureMember>")


VALLEY = [
    feature("kv-20", "vann", point("62.1100 9.4200") + name("Kveldsvatnet")),
    feature("kv-21", "topp", point("62.1234 9.4321") + point("62.1300 9.4400") + name("Morgonhornet", status="sidenavn")
            + name("Kveldshornet", number="3")),
    feature("kv-22", "fjell", multipoint(["62.2 9.5", "62.25 9.55"]) + name("Sørfloya", number="2")
            + name("Nordfloya", number="1"), kommune="3999"),
    feature("kv-23", "fjell", "<app:senterlinje><gml:Curve/></app:senterlinje>" + name("Langryggen")),
    feature("kv-24", "fjell", point("69.3 23.1") + name("Tåkefjellet", number="1")
            + name("Mierkačohkka", lang="nordsamisk", number="2"), prio="nordsamisk-norsk"),
]


def members(features, file="a.gml", header=HEADER, trailer=TRAILER):
    rows = [(0, header)] + [(i + 1, f) for i, f in enumerate(features)] + [(len(features) + 1, trailer)]
    return [(hash((file, p)) & 0xFFFFFFF, file, p, x) for p, x in rows]


@pytest.fixture(scope="module")
def valley(spark):
    return write_tables(spark, {"gml_member": members(VALLEY)})


def test_staging_a_small_file(spark, valley):
    places = {r["place_id"]: r for r in extract.stage_extract_places_query(spark, valley).collect()}
    assert {k: (r["name"], r["point_count"]) for k, r in places.items()} == {
        "kv-21": ("Kveldshornet", 2), "kv-22": ("Nordfloya", 2), "kv-23": ("Langryggen", 0),
        "kv-24": ("Mierkačohkka", 1)}
    pts = {(r["place_id"], r["point_index"]): (r["latitude"], r["longitude"])
           for r in extract.stage_extract_points_query(spark, valley).collect()}
    assert len(pts) == 5 and pts[("kv-21", 0)] == (D("62.123400"), D("9.432100"))
    assert pts[("kv-22", 1)] == (D("62.250000"), D("9.550000"))
    counts = extract.extract_staging_counts_query(spark, valley).collect()[0]
    assert (counts["features_read"], counts["places_staged"], counts["places_without_geometry"]) == (5, 4, 1)
    lakes = {r["place_id"] for r in extract.stage_extract_places_query(spark, valley, " VANN,topp,").collect()}
    assert lakes == {"kv-20", "kv-21"}


def test_extract_time_needs_an_offset_and_is_told_in_utc(spark):
    feats = [feature("t-1", "fjell", point("61.2 8.9") + name("Uten"), stamp="2025-03-04"),
             feature("t-2", "fjell", point("61.2 8.9") + name("Uten sone"), stamp="2025-03-04T10:00:00"),
             feature("t-3", "fjell", point("61.2 8.9") + name("Med sone"), stamp="2025-03-04T23:15:00-02:00")]
    root = write_tables(spark, {"gml_member": members(feats)})
    spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
    try:
        meta = extract.extract_file_metadata_query(spark, root).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert meta["source_version"] == "StedsnavnForVanligBruk 20231001 @ 2025-03-05T01:15:00Z"


def test_white_space_around_tags_of_any_length(spark):
    far = " " * 700
    root = write_tables(spark, {"gml_member": members([far + VALLEY[1] + far], trailer=far + TRAILER)})
    assert [r["place_id"] for r in extract.stage_extract_places_query(spark, root).collect()] == ["kv-21"]


def _fails(spark, feats, **kw):
    root = write_tables(spark, {"gml_member": members(feats, **kw)})
    with pytest.raises(Exception):
        extract.stage_extract_places_query(spark, root).collect()


def test_admitted_errors_fail_and_others_do_not(spark):
    wrong_crs = feature("20", "fjell", point("61.1 8.1", srs="urn:ogc:def:crs:EPSG::25833") + name("X"))
    _fails(spark, [wrong_crs])
    _fails(spark, [feature("21", "fjell", point("61.1") + name("X"))])
    _fails(spark, [feature("22", "fjell", point("61.1 8.1") + name("   "))])
    _fails(spark, [feature(None, "fjell", point("61.1 8.1") + name("X"))])
    _fails(spark, VALLEY, header=HEADER.replace("<gml:Feature", '<!DOCTYPE x [<!ENTITY e "y">]><gml:Feature'))
    _fails(spark, VALLEY[:-1] + [VALLEY[-1][:-30]])
    road = feature("23", "vann", point("61.1", srs="EPSG:32633") + name("  "))
    root = write_tables(spark, {"gml_member": members([road, VALLEY[1]])})
    assert [r["place_id"] for r in extract.stage_extract_places_query(spark, root).collect()] == ["kv-21"]
    crs = extract.crs_violations_query(spark, root).collect()
    assert [(r["place_id"], r["srs_name"]) for r in crs] == [("23", "EPSG:32633")]


def test_bounds_and_coordinates(spark):
    feats = [feature("30", "fjell", point("9.405000 62.117000") + name("Byttet")),
             feature("31", "fjell", point("61.5 8.5") + point("79.0 17.5") + name("Delvis")),
             feature("32", "fjell", point("57 4") + point("72.000000 32.0 99") + name("Kant")),
             feature("33", "Fjell", point(" 61.50  8.25 ") + name(" Polstret ", sp_status="Vedtatt"))]
    root = write_tables(spark, {"gml_member": members(feats)})
    places = {r["place_id"]: r for r in extract.stage_extract_places_query(spark, root).collect()}
    assert set(places) == {"32", "33"} and places["33"]["name"] == " Polstret "
    skipped = {r["place_id"]: (r["point_count"], r["outside_count"])
               for r in extract.extent_skipped_places_query(spark, root).collect()}
    assert skipped == {"30": (1, 1), "31": (2, 1)}
    pts = {(r["place_id"], r["point_index"]): (r["latitude"], r["longitude"])
           for r in extract.stage_extract_points_query(spark, root).collect()}
    assert pts[("33", 0)] == (D("61.500000"), D("8.250000")) and pts[("32", 1)] == (D("72.000000"), D("32.000000"))

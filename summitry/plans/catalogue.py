"""Catalogue and logbook jobs: search, map, areas, provenance, bagging and trip statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.operators import catalogue as C
from summitry.operators import logbook as LB
from summitry.operators.isolation import isolation
from summitry.plans.defaults import DEFAULT_NOW, DEFAULT_TODAY
from summitry.session import new_location
from summitry.sources.tables import Tables
from summitry.sources.warehouse import Warehouse


def peak_name_search_query(spark: SparkSession, root: str) -> DataFrame:
    """Every typed form of an active search name finds its peaks, ignoring case and accents."""
    peak = Tables(spark, root).peak
    return C.name_search(peak, C.terms_from_names(peak))


def peaks_in_viewports_query(spark: SparkSession, root: str) -> DataFrame:
    """Active peaks per one-degree map viewport."""
    return C.peaks_in_viewports(Tables(spark, root).peak)


PEAKS_IN_VIEWPORTS_SQL = """
WITH boxes AS (SELECT s, w FROM range(57, 72) t(s), range(4, 32) u(w))
SELECT CAST(s * 100 + w AS INTEGER) AS box_id, p.peak_id, p.name, p.elevation_m
FROM peak p JOIN boxes b ON p.latitude BETWEEN b.s AND b.s + 1 AND p.longitude BETWEEN b.w AND b.w + 1
WHERE p.is_active"""


def area_peaks_query(spark: SparkSession, root: str) -> DataFrame:
    """The peaks of each area through stored memberships."""
    t = Tables(spark, root)
    return C.area_peaks(t.area, t.peak_area, t.peak)


AREA_PEAKS_SQL = """
SELECT pa.area_id, a.kind AS area_kind, a.name AS area_name, pa.peak_id, p.name, p.is_active
FROM peak_area pa JOIN area a ON a.area_id = pa.area_id JOIN peak p ON p.peak_id = pa.peak_id"""


def peak_provenance_query(spark: SparkSession, root: str) -> DataFrame:
    """Each peak's source dataset, height source and admitting rule."""
    t = Tables(spark, root)
    return C.peak_provenance(t.peak, t.peak_rule)


_CODE = "CASE {c} WHEN 1 THEN 'ssr' WHEN 2 THEN 'hoydedata' WHEN 3 THEN 'n50' WHEN 4 THEN 'turrutebasen' END"
PEAK_PROVENANCE_SQL = f"""
SELECT p.peak_id, {_CODE.format(c='p.dataset_id')} AS source_code,
  {_CODE.format(c='p.elevation_dataset_id')} AS height_source_code, p.rule_version,
  r.description AS rule_description, r.min_elevation_m AS rule_floor_m
FROM peak p LEFT JOIN peak_rule r ON r.rule_version = p.rule_version"""


def peaks_norwegian_order_query(spark: SparkSession, root: str) -> DataFrame:
    """Active peaks ranked alphabetically the Norwegian way."""
    return C.norwegian_order(Tables(spark, root).peak)


PEAKS_NORWEGIAN_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY name COLLATE nb.nocase, peak_id) AS rank, peak_id, name
FROM peak WHERE is_active"""


def duplicate_peak_names_query(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several active peaks."""
    return C.duplicate_names(Tables(spark, root).peak)


DUPLICATE_PEAK_NAMES_SQL = """
SELECT lower(rtrim(name)) AS name, count(*) AS peaks FROM peak WHERE is_active
GROUP BY lower(rtrim(name)) HAVING count(*) >= 2"""


def membership_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    """Area memberships of the active catalogue in one row."""
    t = Tables(spark, root)
    return C.membership_coverage(t.peak, t.peak_area)


MEMBERSHIP_COVERAGE_SQL = """
SELECT
  (SELECT count(DISTINCT area_id) FROM peak_area pa JOIN peak p USING (peak_id) WHERE p.is_active) AS areas_used,
  (SELECT count(*) FROM peak_area pa JOIN peak p USING (peak_id) WHERE p.is_active) AS memberships,
  (SELECT count(*) FROM peak WHERE is_active) AS active_peaks,
  (SELECT count(*) FROM peak p WHERE is_active AND NOT EXISTS (SELECT 1 FROM peak_area pa WHERE pa.peak_id = p.peak_id))
    AS peaks_without_area"""


def peak_height_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Approximate height quantiles of active peaks per feature type."""
    return C.height_quantiles(Tables(spark, root).peak)


def bagged_peaks_query(spark: SparkSession, root: str) -> DataFrame:
    """Each hiker's bagged peaks with the first dated ascent."""
    t = Tables(spark, root)
    return LB.bagged(t.trip, t.trip_peak, t.peak)


BAGGED_PEAKS_SQL = """
SELECT t.user_id, tp.peak_id, min(t.trip_date) AS first_date
FROM trip t JOIN trip_peak tp ON tp.trip_id = t.trip_id
WHERE lower(t.status) = 'completed' AND tp.peak_id IN (SELECT peak_id FROM peak)
GROUP BY t.user_id, tp.peak_id"""


def yearly_trip_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Completed trips and total ascent per hiker and year."""
    return LB.yearly_stats(Tables(spark, root).trip)


YEARLY_TRIP_STATS_SQL = """
SELECT user_id, CAST(year(trip_date) AS INTEGER) AS year, count(*) AS trips, CAST(sum(ascent_m) AS BIGINT) AS total_ascent
FROM trip WHERE lower(status) = 'completed' AND trip_date IS NOT NULL GROUP BY user_id, year(trip_date)"""


def area_bagging_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Per hiker and area: bagged peaks and the area's active peaks."""
    t = Tables(spark, root)
    return LB.area_bagging(LB.bagged(t.trip, t.trip_peak, t.peak), t.peak_area, t.area, t.peak)


AREA_BAGGING_STATS_SQL = f"""
WITH b AS ({BAGGED_PEAKS_SQL}),
l AS (SELECT DISTINCT peak_id, area_id FROM peak_area WHERE area_id IN (SELECT area_id FROM area)),
tot AS (SELECT area_id, count(DISTINCT l.peak_id) AS total FROM l JOIN peak p USING (peak_id) WHERE p.is_active GROUP BY area_id)
SELECT b.user_id, l.area_id, count(DISTINCT b.peak_id) AS bagged, coalesce(max(tot.total), 0) AS total
FROM b JOIN l USING (peak_id) LEFT JOIN tot USING (area_id) GROUP BY b.user_id, l.area_id"""


def hiker_trip_list_query(spark: SparkSession, root: str, users: list[str] | None = None) -> DataFrame:
    """Each hiker's trips newest first (all hikers unless ``users`` is given)."""
    t = Tables(spark, root)
    u = None if users is None else spark.createDataFrame([(x,) for x in users], "user_id string")
    return LB.trip_list(t.trip, u)


HIKER_TRIP_LIST_SQL = """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY trip_date DESC NULLS LAST, trip_id) AS INTEGER) AS rank,
  trip_id, trip_date, status, trip_type FROM trip"""


def complete_trips_query(spark: SparkSession, root: str, today: str = DEFAULT_TODAY, now: str = DEFAULT_NOW) -> DataFrame:
    """Planned trips dated before today, marked completed; the trip table is published with them."""
    closed = LB.close_planned(Tables(spark, root).trip, today, now)
    Warehouse.fresh(spark).publish({"trip": closed.drop("_due")}, now)
    return closed.filter("_due").select("trip_id", "status", "trip_date", "updated_at")


COMPLETE_TRIPS_SQL = f"""
SELECT trip_id, 'completed' AS status, trip_date, TIMESTAMPTZ '{DEFAULT_NOW}+00' AS updated_at
FROM trip WHERE lower(status) = 'planned' AND trip_date < DATE '{DEFAULT_TODAY}'"""


def apply_trip_defaults_query(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Trips written without privacy and time stamps, with the logbook's defaults filled in."""
    rows = Tables(spark, root).trip.drop("privacy", "created_at", "updated_at")
    return LB.apply_trip_defaults(rows, now).select("trip_id", "privacy", "created_at", "updated_at")


APPLY_TRIP_DEFAULTS_SQL = f"""
SELECT trip_id, 'private' AS privacy, TIMESTAMPTZ '{DEFAULT_NOW}+00' AS created_at,
  TIMESTAMPTZ '{DEFAULT_NOW}+00' AS updated_at FROM trip"""


def peak_isolation_query(spark: SparkSession, root: str) -> DataFrame:
    """Each active peak's distance to the nearest higher one."""
    return isolation(Tables(spark, root).peak)


def hiker_data_export_query(spark: SparkSession, root: str, users: list[str] | None = None) -> DataFrame:
    """The logbooks of the given hikers (default: all), written to a folder for each and read back."""
    t = Tables(spark, root)
    asked = None if users is None else spark.createDataFrame([(u,) for u in users], "user_id string")
    return LB.export_hikers(t.trip, t.trip_peak, t.peak, new_location(spark, "hiker_exports"), asked)


HIKER_DATA_EXPORT_SQL = """
WITH l AS (SELECT DISTINCT lower(trip_id) AS k, peak_id FROM trip_peak),
g AS (SELECT k, list(peak_id ORDER BY peak_id) AS ids, list(p.name ORDER BY peak_id) AS names
      FROM l LEFT JOIN peak p USING (peak_id) GROUP BY k)
SELECT t.*, coalesce(g.ids, []) AS peak_ids, coalesce(g.names, []) AS peak_names
FROM trip t LEFT JOIN g ON g.k = lower(t.trip_id)"""

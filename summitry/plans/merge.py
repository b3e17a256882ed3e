"""Merge jobs: re-merge a kept snapshot into the catalogue, its counts, ids, areas and links."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.operators import history as HI
from summitry.operators import logbook as LB
from summitry.operators import merge as M
from summitry.operators.candidates import peak_candidates
from summitry.operators.rules import load_rule, newest_staged_run, run_started_at
from summitry.plans.defaults import DEFAULT_NOW, DEFAULT_OTHER_RULE, DEFAULT_RULE
from summitry.plans.heights import NEWEST_RUN_SQL, PEAK_CANDIDATES_SQL, candidates_for, candidates_sql
from summitry.plans.refresh import merge_and_publish
from summitry.session import cut_lineage
from summitry.sources.tables import Tables
from summitry.sources.warehouse import CurrentTables, Warehouse, timestamp


class MergeResult:
    """Everything one merge produces; nothing is written until the caller publishes it."""

    def __init__(self, peak: DataFrame, new_ids: DataFrame, counts: DataFrame, candidates: DataFrame,
                 classified: DataFrame, started_at):
        self.peak = peak
        self.new_ids = new_ids
        self.counts = counts
        self.candidates = candidates
        self.classified = classified
        self.started_at = started_at


def merge_snapshot(t: Tables, run_id: int | None, rule_version: str, now, peak: DataFrame | None = None) -> MergeResult:
    """Merge staged run ``run_id`` under ``rule_version`` into ``peak`` (default: the stored table)."""
    rule = load_rule(t.peak_rule, rule_version)
    r = newest_staged_run(t.staged_place, t.ingest_run) if run_id is None else int(run_id)
    started = run_started_at(t.ingest_run, r)
    base = t.peak if peak is None else peak
    cands = peak_candidates(t.staged_place, t.staged_point, t.elevation_sample, rule, r) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    classified = M.classify(base, cands, rule_version).persist(StorageLevel.MEMORY_AND_DISK)
    merged, new_ids = M.apply_merge(base, classified, rule_version, started, now)
    return MergeResult(merged, new_ids, M.merge_counts(classified), cands, classified, started)


def changed_peak_keys_query(spark: SparkSession, root: str, run_id: int | None = None,
                            rule_version: str = DEFAULT_RULE) -> DataFrame:
    """For each candidate already in the catalogue: whether and why the merge updates it."""
    t = Tables(spark, root)
    rule = load_rule(t.peak_rule, rule_version)
    r = newest_staged_run(t.staged_place, t.ingest_run) if run_id is None else int(run_id)
    run_started_at(t.ingest_run, r)
    cands = peak_candidates(t.staged_place, t.staged_point, t.elevation_sample, rule, r)
    return M.changed_keys(t.peak, cands, rule_version)


_CHANGE_FLAGS_SQL = f"""
SELECT p.peak_id, p.external_id,
  lower(rtrim(p.name)) IS DISTINCT FROM lower(rtrim(c.name)) AS name_changed,
  lower(rtrim(p.feature_type)) IS DISTINCT FROM lower(rtrim(c.feature_type)) AS type_changed,
  (p.elevation_m IS DISTINCT FROM c.elevation_m OR p.elevation_m IS NULL) AS elevation_changed,
  (lower(rtrim(p.rule_version)) IS DISTINCT FROM '1.0' OR p.rule_version IS NULL) AS rule_changed,
  NOT p.is_active AS reactivated,
  (p.latitude IS DISTINCT FROM c.latitude OR p.longitude IS DISTINCT FROM c.longitude) AS moved
FROM ({PEAK_CANDIDATES_SQL}) c JOIN peak p ON p.dataset_id = 1 AND p.external_id = c.place_id"""

CHANGED_PEAK_KEYS_SQL = f"""
SELECT * FROM ({_CHANGE_FLAGS_SQL})
WHERE name_changed OR type_changed OR elevation_changed OR rule_changed OR reactivated OR moved"""


def _merge_sql(rule: str = DEFAULT_RULE, now: str = DEFAULT_NOW) -> str:
    changed = (
        "lower(rtrim(name)) IS DISTINCT FROM lower(rtrim(c_name)) "
        "OR lower(rtrim(feature_type)) IS DISTINCT FROM lower(rtrim(c_feature_type)) "
        "OR elevation_m IS DISTINCT FROM c_elevation_m OR elevation_m IS NULL "
        f"OR lower(rtrim(rule_version)) IS DISTINCT FROM '{rule}' OR rule_version IS NULL OR NOT is_active "
        "OR latitude IS DISTINCT FROM c_latitude OR longitude IS DISTINCT FROM c_longitude")

    def pick(new, old):
        return f"CASE WHEN action IN ('insert', 'write') THEN {new} ELSE {old} END"

    return f"""
WITH c AS ({PEAK_CANDIDATES_SQL}),
j AS (SELECT p.*, c.place_id AS c_place_id, c.name AS c_name, c.feature_type AS c_feature_type,
        c.latitude AS c_latitude, c.longitude AS c_longitude, c.elevation_m AS c_elevation_m,
        c.elevation_sampled_at AS c_sampled_at
      FROM (SELECT * FROM peak WHERE dataset_id = 1) p FULL OUTER JOIN c ON p.external_id = c.place_id),
a AS (SELECT *, CASE WHEN peak_id IS NULL THEN 'insert'
        WHEN c_place_id IS NOT NULL AND ({changed}) THEN 'write'
        WHEN c_place_id IS NOT NULL THEN 'keep' WHEN is_active THEN 'retire' ELSE 'retired' END AS action FROM j),
n AS (SELECT *, row_number() OVER (PARTITION BY action = 'insert' ORDER BY c_place_id) AS ord FROM a),
merged AS (
  SELECT CASE WHEN action = 'insert' THEN (SELECT max(peak_id) FROM peak) + ord ELSE peak_id END AS peak_id,
    CAST(coalesce(dataset_id, 1) AS SMALLINT) AS dataset_id, coalesce(external_id, c_place_id) AS external_id,
    {pick("c_name", "name")} AS name, {pick("c_name", "search_name")} AS search_name,
    {pick("c_feature_type", "feature_type")} AS feature_type, {pick("c_latitude", "latitude")} AS latitude,
    {pick("c_longitude", "longitude")} AS longitude, {pick("4326", "srid")} AS srid,
    {pick("c_elevation_m", "elevation_m")} AS elevation_m,
    CAST({pick("2", "elevation_dataset_id")} AS SMALLINT) AS elevation_dataset_id,
    {pick("c_sampled_at", "elevation_sampled_at")} AS elevation_sampled_at, prominence_m,
    {pick(f"'{rule}'", "rule_version")} AS rule_version, description_url,
    {pick("(SELECT started_at FROM ingest_run WHERE run_id = " + NEWEST_RUN_SQL + ")", "fetched_at")} AS fetched_at,
    CASE WHEN action IN ('insert', 'write') THEN true WHEN action = 'retire' THEN false ELSE is_active END AS is_active,
    CASE WHEN action IN ('insert', 'write') THEN NULL WHEN action = 'retire' THEN TIMESTAMPTZ '{now}+00'
      ELSE retired_at END AS retired_at,
    action
  FROM n)"""


REMERGE_RUN_SQL = _merge_sql() + """
SELECT * EXCLUDE (action) FROM merged
UNION ALL SELECT * FROM peak WHERE dataset_id IS DISTINCT FROM 1"""

ASSIGN_PEAK_IDS_SQL = _merge_sql() + """
SELECT external_id, peak_id FROM merged WHERE action = 'insert'"""


def remerge_run_query(spark: SparkSession, root: str, run_id: int | None = None,
                      rule_version: str = DEFAULT_RULE, now: str = DEFAULT_NOW) -> DataFrame:
    """Every peak row after merging a kept snapshot under a rule.

    Peaks, areas and memberships are published together, with the counts noted on the run.
    """
    wh = Warehouse.fresh(spark)
    t = CurrentTables(spark, root, wh)
    r = newest_staged_run(t.staged_place, t.ingest_run) if run_id is None else int(run_id)
    merge_and_publish(t, wh, r, rule_version, run_started_at(t.ingest_run, r), timestamp(now), record=True)
    return t.peak


def peak_merge_counts_query(spark: SparkSession, root: str, run_id: int | None = None,
                            rule_version: str = DEFAULT_RULE) -> DataFrame:
    """Rows a merge inserts, updates (reactivations included) and retires."""
    t = Tables(spark, root)
    return M.merge_counts(M.classify(t.peak, candidates_for(spark, root, run_id, rule_version), rule_version))


PEAK_MERGE_COUNTS_SQL = f"""
WITH c AS ({PEAK_CANDIDATES_SQL}),
flags AS ({_CHANGE_FLAGS_SQL})
SELECT
  (SELECT count(*) FROM c WHERE NOT EXISTS (SELECT 1 FROM peak p WHERE p.dataset_id = 1 AND p.external_id = c.place_id)) AS inserted,
  (SELECT count(*) FROM flags WHERE name_changed OR type_changed OR elevation_changed OR rule_changed OR reactivated OR moved) AS updated,
  (SELECT count(*) FROM peak p WHERE p.dataset_id = 1 AND p.is_active
     AND NOT EXISTS (SELECT 1 FROM c WHERE c.place_id = p.external_id)) AS retired"""


def assign_peak_ids_query(spark: SparkSession, root: str, run_id: int | None = None,
                          rule_version: str = DEFAULT_RULE, now: str = DEFAULT_NOW) -> DataFrame:
    """New surrogate ids for the candidates a merge inserts."""
    return merge_snapshot(Tables(spark, root), run_id, rule_version, now).new_ids


def area_merge_query(spark: SparkSession, root: str, run_id: int | None = None,
                     rule_version: str = DEFAULT_RULE) -> DataFrame:
    """Every area row after inserting new municipalities and refreshing changed ones."""
    t = Tables(spark, root)
    rule = load_rule(t.peak_rule, rule_version)
    r = newest_staged_run(t.staged_place, t.ingest_run) if run_id is None else int(run_id)
    started = run_started_at(t.ingest_run, r)
    cands = peak_candidates(t.staged_place, t.staged_point, t.elevation_sample, rule, r)
    return M.area_merge(t.area, M.candidate_municipalities(cands), started)


AREA_MERGE_SQL = f"""
WITH c AS ({PEAK_CANDIDATES_SQL}),
src AS (SELECT municipality_code AS s_code, min(municipality_name) AS s_name FROM c
        WHERE municipality_code IS NOT NULL AND municipality_name IS NOT NULL
        GROUP BY municipality_code, lower(rtrim(municipality_name))),
started AS (SELECT started_at FROM ingest_run WHERE run_id = {NEWEST_RUN_SQL}),
j AS (SELECT a.*, s.s_code, s.s_name,
        s.s_code IS NOT NULL AND (lower(rtrim(a.name)) IS DISTINCT FROM lower(rtrim(s.s_name))
          OR a.fetched_at IS NULL OR a.fetched_at < (SELECT started_at FROM started)) AS refresh
      FROM area a LEFT JOIN src s
        ON lower(rtrim(a.kind)) = 'kommune' AND a.dataset_id = 1 AND a.external_id = s.s_code),
new AS (SELECT s_code, s_name FROM src WHERE s_code NOT IN (
          SELECT external_id FROM area WHERE lower(rtrim(kind)) = 'kommune' AND dataset_id = 1
            AND external_id IS NOT NULL))
SELECT area_id, kind, CASE WHEN refresh THEN s_name ELSE name END AS name, dataset_id, external_id, boundary,
  boundary_srid, CASE WHEN refresh THEN (SELECT started_at FROM started) ELSE fetched_at END AS fetched_at
FROM j
UNION ALL
SELECT (SELECT max(area_id) FROM area) + row_number() OVER (ORDER BY s_code), 'kommune', s_name,
  CAST(1 AS SMALLINT), s_code, CAST(NULL AS BLOB), CAST(NULL AS INTEGER), (SELECT started_at FROM started)
FROM new"""


MEMBERSHIP_MERGE_SQL = _merge_sql() + f""",
peaks_new AS (SELECT * EXCLUDE (action) FROM merged UNION ALL SELECT * FROM peak WHERE dataset_id IS DISTINCT FROM 1),
areas_new AS ({AREA_MERGE_SQL}),
cand_peaks AS (SELECT c.place_id, c.municipality_code, p.peak_id FROM c
               JOIN peaks_new p ON p.dataset_id = 1 AND p.external_id = c.place_id),
kommune AS (SELECT external_id AS code, area_id FROM areas_new WHERE lower(rtrim(kind)) = 'kommune' AND dataset_id = 1),
wanted AS (SELECT cp.peak_id, min(k.area_id) AS wanted_area_id FROM cand_peaks cp
           LEFT JOIN kommune k ON k.code = cp.municipality_code GROUP BY cp.peak_id),
links AS (SELECT pa.peak_id, pa.area_id, pa.resolved_at, a.kind AS k_kind, w.peak_id IS NOT NULL AS is_cand,
            w.wanted_area_id
          FROM peak_area pa LEFT JOIN areas_new a ON a.area_id = pa.area_id LEFT JOIN wanted w ON w.peak_id = pa.peak_id),
all_links AS (
  SELECT peak_id, area_id, resolved_at FROM links
  WHERE NOT coalesce(is_cand AND lower(rtrim(k_kind)) = 'kommune' AND area_id IS DISTINCT FROM wanted_area_id, false)
  UNION ALL
  SELECT w.peak_id, w.wanted_area_id, TIMESTAMPTZ '{DEFAULT_NOW}+00' FROM wanted w
  WHERE w.wanted_area_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM peak_area pa WHERE pa.peak_id = w.peak_id AND pa.area_id = w.wanted_area_id))
SELECT p.dataset_id AS peak_dataset_id, p.external_id AS peak_external_id, a.kind AS area_kind,
  a.external_id AS area_external_id, a.name AS area_name, l.resolved_at
FROM all_links l JOIN peaks_new p ON p.peak_id = l.peak_id JOIN areas_new a ON a.area_id = l.area_id"""


def membership_merge_query(spark: SparkSession, root: str, run_id: int | None = None,
                           rule_version: str = DEFAULT_RULE, now: str = DEFAULT_NOW) -> DataFrame:
    """Every membership after linking candidates to their current municipality, by natural keys."""
    t = Tables(spark, root)
    res = merge_snapshot(t, run_id, rule_version, now)
    areas = cut_lineage(M.area_merge(t.area, M.candidate_municipalities(res.candidates), res.started_at))
    peaks = cut_lineage(res.peak)
    links = M.membership_merge(t.peak_area, res.candidates, peaks, areas, now)
    return M.describe_links(links, peaks, areas)


def _spells(spark: SparkSession, root: str, rule_version: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    rule = load_rule(t.peak_rule, rule_version)
    return (HI.candidate_spells(t.staged_place, t.staged_point, t.elevation_sample, rule, t.ingest_run),
            HI.numbered_runs(t.staged_place, t.ingest_run))


def replay_run_history_query(spark: SparkSession, root: str, rule_version: str = DEFAULT_RULE) -> DataFrame:
    """The catalogue that merging every kept snapshot in start order, from nothing, ends with."""
    return HI.replayed_catalogue(*_spells(spark, root, rule_version), rule_version)


def catalogue_change_log_query(spark: SparkSession, root: str, rule_version: str = DEFAULT_RULE) -> DataFrame:
    """What each refresh changed in the catalogue: peaks added, corrected, brought back or retired."""
    return HI.catalogue_changes(*_spells(spark, root, rule_version))


def rule_change_bagged_peaks_query(spark: SparkSession, root: str, run_id: int | None = None,
                                   rule_version: str = DEFAULT_OTHER_RULE) -> DataFrame:
    """Peaks that a rule would retire although hikers have bagged them, with the hikers and trips it touches."""
    t = Tables(spark, root)
    rule = load_rule(t.peak_rule, rule_version)
    r = newest_staged_run(t.staged_place, t.ingest_run) if run_id is None else int(run_id)
    run_started_at(t.ingest_run, r)
    cands = peak_candidates(t.staged_place, t.staged_point, t.elevation_sample, rule, r)
    retired = (t.peak.where(F.col("is_active") & (F.col("dataset_id") == M.REGISTER_DATASET))
               .join(cands.select(F.col("place_id").alias("external_id")), "external_id", "left_anti"))
    return LB.bagging_of(retired.select("peak_id", "name", "elevation_m"), t.trip, t.trip_peak)


RULE_CHANGE_BAGGED_PEAKS_SQL = f"""
WITH c AS ({candidates_sql(DEFAULT_OTHER_RULE)}),
gone AS (SELECT * FROM peak WHERE is_active AND dataset_id = 1 AND external_id NOT IN (SELECT place_id FROM c))
SELECT g.peak_id, g.name, g.elevation_m, count(DISTINCT lower(t.user_id)) AS hikers, count(DISTINCT lower(t.trip_id)) AS trips,
  max(t.trip_date) AS last_trip_date
FROM gone g JOIN trip_peak l USING (peak_id) JOIN trip t ON lower(t.trip_id) = lower(l.trip_id) AND lower(t.status) = 'completed'
GROUP BY ALL"""

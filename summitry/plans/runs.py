"""Ledger, rule and snapshot jobs: closing and pruning runs, run reports, rule seeding, diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.operators import history as HI
from summitry.operators import rulebook as RB
from summitry.operators import runs as RU
from summitry.operators import snapshots as SN
from summitry.operators.rules import load_rule, staged_runs_by_start
from summitry.plans.defaults import DEFAULT_NOW, DEFAULT_RULE
from summitry.plans.heights import NEWEST_RUN_SQL
from summitry.session import new_location
from summitry.sources.tables import Tables
from summitry.sources.warehouse import Warehouse

EXIT_MESSAGE = "The run ended without recording an outcome."


def newest_open_run(runs: DataFrame) -> int | None:
    row = runs.filter(RU.is_running()).orderBy(F.col("started_at").desc(), F.col("run_id").desc()) \
        .select("run_id").limit(1).collect()
    return int(row[0]["run_id"]) if row else None


def run_ledger_close_query(spark: SparkSession, root: str, run_id: int | None = None, outcome: str = "failed",
                           now: str = DEFAULT_NOW, counts: dict | None = None, message: str | None = EXIT_MESSAGE,
                           source_version: str | None = None) -> DataFrame:
    """Every ledger row after closing a run (default: fail the newest run still open, as on exit)."""
    runs = Tables(spark, root).ingest_run
    r = newest_open_run(runs) if run_id is None else run_id
    if r is None:
        return runs.select(*RU.RUN_COLUMNS)
    return RU.close_run(runs, r, outcome, now, counts, message, source_version)


RUN_LEDGER_CLOSE_SQL = f"""
WITH target AS (SELECT run_id FROM ingest_run WHERE lower(status) = 'running'
                ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT run_id, dataset_id, CASE WHEN t THEN 'failed' ELSE status END AS status, started_at,
  CASE WHEN t THEN TIMESTAMPTZ '{DEFAULT_NOW}+00' ELSE completed_at END AS completed_at, source_version,
  CASE WHEN t THEN 0 ELSE rows_read END AS rows_read, CASE WHEN t THEN 0 ELSE rows_inserted END AS rows_inserted,
  CASE WHEN t THEN 0 ELSE rows_updated END AS rows_updated, CASE WHEN t THEN 0 ELSE rows_retired END AS rows_retired,
  CASE WHEN t THEN '{EXIT_MESSAGE}' ELSE message END AS message
FROM (SELECT *, run_id IN (SELECT run_id FROM target) AS t FROM ingest_run)"""


def abandon_stale_runs_query(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Every ledger row after failing runs left open more than six hours."""
    return RU.abandon_stale(Tables(spark, root).ingest_run.select(*RU.RUN_COLUMNS), now)


ABANDON_STALE_RUNS_SQL = f"""
SELECT run_id, dataset_id, CASE WHEN s THEN 'failed' ELSE status END AS status, started_at,
  CASE WHEN s THEN TIMESTAMPTZ '{DEFAULT_NOW}+00' ELSE completed_at END AS completed_at, source_version,
  rows_read, rows_inserted, rows_updated, rows_retired,
  CASE WHEN s THEN 'Abandoned; closed by hand.' ELSE message END AS message
FROM (SELECT *, coalesce(lower(status) = 'running'
        AND started_at < TIMESTAMPTZ '{DEFAULT_NOW}+00' - INTERVAL 6 HOUR, false) AS s FROM ingest_run)"""


def prune_runs_query(spark: SparkSession, root: str, runs: list[int] | None = None, now: str = DEFAULT_NOW) -> DataFrame:
    """Staged places left after pruning old runs (default: all but the latest started run).

    Ledger, places and points are published together without the runs; the height cache stays.
    """
    t = Tables(spark, root)
    ids = RU.prunable_runs(t.staged_place, t.ingest_run) if runs is None else \
        spark.createDataFrame([(int(r),) for r in runs], "run_id long")
    left = RU.prune(t.ingest_run, t.staged_place, t.staged_point, ids)
    new = Warehouse.fresh(spark).publish(dict(zip(("ingest_run", "staged_place", "staged_point"), left)), now)
    return new["staged_place"].select("run_id", "place_id", "name", "feature_type", "municipality_code", "point_count", "loaded_at")


PRUNE_RUNS_SQL = f"""
WITH latest AS (SELECT {NEWEST_RUN_SQL} AS run_id)
SELECT run_id, place_id, name, feature_type, municipality_code, point_count, loaded_at FROM staged_place
WHERE run_id IN (SELECT run_id FROM latest)"""


def last_successful_runs_query(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's latest succeeded run."""
    return RU.last_succeeded(Tables(spark, root).ingest_run)


LAST_SUCCESSFUL_RUNS_SQL = """
SELECT dataset_id, run_id, started_at, completed_at, source_version FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY started_at DESC, run_id DESC) AS rn
  FROM ingest_run WHERE lower(status) = 'succeeded') WHERE rn = 1"""


def run_history_query(spark: SparkSession, root: str, k: int | None = 12) -> DataFrame:
    """Runs newest first with their dataset code (top 12 by default, all when k is None)."""
    return RU.history(Tables(spark, root).ingest_run, k)


RUN_HISTORY_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS rank, run_id,
    CASE dataset_id WHEN 1 THEN 'ssr' WHEN 2 THEN 'hoydedata' WHEN 3 THEN 'n50' WHEN 4 THEN 'turrutebasen' END
      AS dataset_code,
    status, started_at, source_version, rows_read, rows_inserted, rows_updated, rows_retired
  FROM ingest_run) WHERE rank <= 12"""


def open_runs_query(spark: SparkSession, root: str, dataset_id: int | None = None) -> DataFrame:
    """Runs still marked running, oldest first."""
    return RU.open_runs(Tables(spark, root).ingest_run, dataset_id)


OPEN_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY started_at, run_id) AS INTEGER) AS rank, run_id, dataset_id, started_at
FROM ingest_run WHERE lower(status) = 'running'"""


def run_health_signals_query(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious refresh runs and why."""
    return RU.health_signals(Tables(spark, root).ingest_run)


RUN_HEALTH_SIGNALS_SQL = """
WITH ok AS (
  SELECT *, avg(rows_read) OVER w3 AS a, count(rows_read) OVER w3 AS n, lag(source_version) OVER w AS prev
  FROM ingest_run WHERE lower(status) = 'succeeded'
  WINDOW w AS (PARTITION BY dataset_id ORDER BY started_at, run_id),
         w3 AS (PARTITION BY dataset_id ORDER BY started_at, run_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT run_id, 'failed' AS signal FROM ingest_run WHERE lower(status) = 'failed'
UNION ALL SELECT run_id, 'few_rows' FROM ok WHERE n > 0 AND rows_read < 0.8 * a
UNION ALL SELECT run_id, 'unchanged_source' FROM ok WHERE source_version IS NOT NULL AND source_version = prev
UNION ALL SELECT run_id, 'many_retired' FROM ok WHERE rows_read > 0 AND rows_retired > 0.1 * rows_read"""


# The shipped rule seed: version 1.0 admits fjell and topp at 100 m or more.
RULE_SEED = [("1.0", "Places of type fjell or topp whose highest usable point is at 100 m or more.", 100, None, None,
              ["fjell", "topp"])]
RULE_SEED_DDL = ("rule_version string, description string, min_elevation_m int, min_prominence_m int, "
                 "document_url string, feature_types array<string>")


def rule_seed_upsert_query(spark: SparkSession, root: str, seed: list[tuple] | None = None,
                           now: str = DEFAULT_NOW) -> DataFrame:
    """Every rule row after applying the seed (default: the shipped seed)."""
    s = spark.createDataFrame(seed if seed is not None else RULE_SEED, RULE_SEED_DDL)
    return RB.seed_rules(Tables(spark, root).peak_rule, s, now)


def rule_type_scoped_sync_query(spark: SparkSession, root: str, rule_version: str = DEFAULT_RULE,
                                types: list[str] | None = None) -> DataFrame:
    """(rule_version, feature_type) after making one version admit exactly the given types."""
    rules = Tables(spark, root).peak_rule
    load_rule(rules, rule_version)
    return RB.scoped_type_sync(rules, rule_version, types if types is not None else ["fjell", "topp"])


RULE_TYPE_SCOPED_SYNC_SQL = """
SELECT DISTINCT rule_version, unnest(feature_types) AS feature_type FROM peak_rule WHERE rule_version <> '1.0'
UNION ALL SELECT '1.0', 'fjell' UNION ALL SELECT '1.0', 'topp'"""


def snapshot_diff_query(spark: SparkSession, root: str, run_a: int | None = None,
                        run_b: int | None = None) -> DataFrame:
    """Places added, removed or changed between two staged runs (default: the two latest)."""
    t = Tables(spark, root)
    if run_a is None or run_b is None:
        order = staged_runs_by_start(t.staged_place, t.ingest_run, limit=2)
        if len(order) < 2:
            raise ValueError("Need two staged runs to compare")
        run_a, run_b = order[-2], order[-1]
    return SN.snapshot_diff(t.staged_place, t.staged_point, run_a, run_b)


_ORDERED_RUNS = """(SELECT s.run_id, row_number() OVER (ORDER BY r.started_at DESC NULLS LAST, s.run_id DESC) AS rn
  FROM (SELECT DISTINCT run_id FROM staged_place) s LEFT JOIN ingest_run r USING (run_id))"""
_ATTRS = ["name", "language", "name_status", "spelling_status", "feature_type", "feature_group", "municipality_code",
          "municipality_name", "county_code", "county_name", "updated_upstream_at", "point_count"]

SNAPSHOT_DIFF_SQL = f"""
WITH o AS {_ORDERED_RUNS},
a AS (SELECT * FROM staged_place WHERE run_id = (SELECT run_id FROM o WHERE rn = 2)),
b AS (SELECT * FROM staged_place WHERE run_id = (SELECT run_id FROM o WHERE rn = 1)),
pa AS (SELECT place_id, list([CAST(point_index AS VARCHAR), CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR)]
         ORDER BY point_index) AS pts FROM staged_point WHERE run_id = (SELECT run_id FROM o WHERE rn = 2)
       GROUP BY place_id),
pb AS (SELECT place_id, list([CAST(point_index AS VARCHAR), CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR)]
         ORDER BY point_index) AS pts FROM staged_point WHERE run_id = (SELECT run_id FROM o WHERE rn = 1)
       GROUP BY place_id)
SELECT coalesce(a.place_id, b.place_id) AS place_id,
  CASE WHEN a.place_id IS NULL THEN 'added' WHEN b.place_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.place_id = b.place_id
  LEFT JOIN pa ON pa.place_id = coalesce(a.place_id, b.place_id)
  LEFT JOIN pb ON pb.place_id = coalesce(a.place_id, b.place_id)
WHERE a.place_id IS NULL OR b.place_id IS NULL
  OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _ATTRS)}
  OR pa.pts IS DISTINCT FROM pb.pts"""

RULE_SEED_UPSERT_SQL = f"""
WITH seed AS (SELECT '{RULE_SEED[0][0]}' AS v, '{RULE_SEED[0][1]}' AS d),
j AS (SELECT r.*, s.v, s.d, s.v IS NOT NULL AND (lower(rtrim(description)) IS DISTINCT FROM lower(s.d)
        OR min_elevation_m IS DISTINCT FROM 100 OR min_prominence_m IS NOT NULL OR document_url IS NOT NULL
        OR list_sort(list_distinct(list_transform(feature_types, lambda t: lower(rtrim(t))))) IS DISTINCT FROM ['fjell', 'topp'])
        AS take
      FROM peak_rule r FULL OUTER JOIN seed s ON r.rule_version = s.v)
SELECT coalesce(rule_version, v) AS rule_version, CASE WHEN take THEN d ELSE description END AS description,
  CASE WHEN take THEN 100 ELSE min_elevation_m END AS min_elevation_m,
  CASE WHEN take THEN NULL ELSE min_prominence_m END AS min_prominence_m,
  CASE WHEN rule_version IS NULL THEN TIMESTAMPTZ '{DEFAULT_NOW}+00' ELSE documented_at END AS documented_at,
  CASE WHEN take THEN NULL ELSE document_url END AS document_url,
  CASE WHEN take THEN ['fjell', 'topp'] ELSE feature_types END AS feature_types
FROM j"""


def place_version_history_query(spark: SparkSession, root: str) -> DataFrame:
    """The register's version history over all kept snapshots, written as a table, after which old ones can go."""
    t = Tables(spark, root)
    path = new_location(spark, "place_versions")
    HI.place_versions(t.staged_place, t.staged_point, t.ingest_run).write.parquet(path)
    return spark.read.parquet(path)


def point_count_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Points per staged place, profiled per run."""
    return SN.point_count_profile(Tables(spark, root).staged_place)


POINT_COUNT_PROFILE_SQL = """
SELECT run_id, count(*) AS places, count(*) FILTER (WHERE point_count > 1) AS multi_point_places,
  count(*) FILTER (WHERE point_count = 0) AS no_point_places, CAST(min(point_count) AS INTEGER) AS min_points,
  CAST(max(point_count) AS INTEGER) AS max_points, avg(point_count) AS mean_points
FROM staged_place GROUP BY run_id"""

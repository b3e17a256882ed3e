"""Integrity audits: the row checks, keys, references and column limits of the catalogue schema.

Parquet enforces no constraints, so each rule becomes a whole-table audit that
returns violations; a publish step writes nothing while any exist. Every table
is read once per audit kind: all of its row checks are evaluated in one pass and
exploded into (table, check, key) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summitry.functions.text import ci, key_text

# (check name, condition) per table; a check that is FALSE violates, NULL passes.
Check = tuple[str, Column]


def _in(col: str, values: list[str]) -> Column:
    return ci(col).isin(values)


def peak_checks() -> list[Check]:
    return [
        ("CK_ref_Peak_LocationSrid", F.col("srid") == 4326),
        ("CK_ref_Peak_ElevationMeters", F.col("elevation_m").between(-10, 2600)),
        ("CK_ref_Peak_ProminenceMeters", F.col("prominence_m") >= 0),
        ("CK_ref_Peak_ElevationProvenance", F.col("elevation_m").isNull()
         | (F.col("elevation_dataset_id").isNotNull() & F.col("elevation_sampled_at").isNotNull())),
        ("CK_ref_Peak_Retired", (F.col("is_active") & F.col("retired_at").isNull())
         | (~F.col("is_active") & F.col("retired_at").isNotNull())),
    ]


def area_checks() -> list[Check]:
    provenance = [F.col("dataset_id"), F.col("external_id"), F.col("fetched_at")]
    all_null = provenance[0].isNull() & provenance[1].isNull() & provenance[2].isNull()
    all_set = provenance[0].isNotNull() & provenance[1].isNotNull() & provenance[2].isNotNull()
    return [
        ("CK_ref_Area_Kind", _in("kind", ["kommune", "region", "fjellomrade"])),
        ("CK_ref_Area_BoundarySrid", F.col("boundary").isNull() | (F.col("boundary_srid") == 4326)),
        ("CK_ref_Area_SourceProvenance", all_null | all_set),
    ]


def rule_checks() -> list[Check]:
    return [("CK_ref_PeakRule_Thresholds", F.col("min_elevation_m").isNotNull() | F.col("min_prominence_m").isNotNull())]


def run_checks() -> list[Check]:
    running = ci("status") == "running"
    counts = ["rows_read", "rows_inserted", "rows_updated", "rows_retired"]
    nonneg = F.lit(True)
    for c in counts:
        nonneg = nonneg & (F.coalesce(F.col(c), F.lit(0)) >= 0)
    return [
        ("CK_ingest_Run_Status", _in("status", ["running", "succeeded", "failed"])),
        ("CK_ingest_Run_Completed", (running & F.col("completed_at").isNull())
         | (~running & F.col("completed_at").isNotNull())),
        ("CK_ingest_Run_RowCounts", nonneg),
    ]


def place_checks() -> list[Check]:
    return [("CK_ingest_SsrPlace_PointCount", F.col("point_count") >= 0)]


def bound_checks(prefix: str) -> list[Check]:
    return [
        (f"{prefix}_Latitude", F.col("latitude").between(57, 72)),
        (f"{prefix}_Longitude", F.col("longitude").between(4, 32)),
    ]


def sample_checks() -> list[Check]:
    return bound_checks("CK_ingest_ElevationSample") + [
        ("CK_ingest_ElevationSample_ElevationMeters", F.col("elevation").between(-6000, 2600)),
        ("CK_ingest_ElevationSample_Provenance", F.col("elevation").isNull() | F.col("source_model").isNotNull()),
    ]


def trip_checks() -> list[Check]:
    return [
        ("CK_app_Trip_Status", _in("status", ["planned", "completed"])),
        ("CK_app_Trip_Type", _in("trip_type", ["fottur", "topptur"])),
        ("CK_app_Trip_Difficulty", _in("difficulty", ["enkel", "middels", "krevende", "ekspert"])),
        ("CK_app_Trip_Privacy", _in("privacy", ["private", "public"])),
        ("CK_app_Trip_AscentMeters", F.col("ascent_m") >= 0),
        ("CK_app_Trip_CompletedHasDate", (ci("status") != "completed") | F.col("trip_date").isNotNull()),
    ]


def note_checks() -> list[Check]:
    return [("CK_app_DiaryNote_Visibility", ci("visibility") == "private")]


def diary_notes(trip: DataFrame) -> DataFrame:
    """Diary notes as rows, with the trip they belong to."""
    return trip.select("trip_id", F.explode("diary").alias("d")).select(
        "trip_id", "d.note_id", "d.text", "d.visibility", "d.created_at", "d.updated_at")


def check_violations(df: DataFrame, table: str, key: list[str], checks: list[Check]) -> DataFrame:
    """One row per (violating row, check) in a single pass over ``df``."""
    failing = F.array_compact(F.array(*[F.when(cond == F.lit(False), F.lit(name)) for name, cond in checks]))
    return df.select(key_text(*[F.col(k) for k in key]).alias("row_key"), failing.alias("_f")) \
        .filter(F.size("_f") > 0) \
        .select(F.lit(table).alias("table_name"), F.explode("_f").alias("check_name"), "row_key")


def unique_violations(df: DataFrame, table: str, key_name: str, key: list[str],
                      where: Column | None = None) -> DataFrame:
    """Key values (text compared ignoring case and trailing spaces) that occur more than once."""
    d = df if where is None else df.filter(where)
    types = dict(d.dtypes)
    norm = [ci(k).alias(f"_k{i}") if types[k] == "string" else F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]
    return d.select(*norm, key_text(*[F.col(k) for k in key]).alias("_v")) \
        .groupBy(*[f"_k{i}" for i in range(len(key))]) \
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("_v").alias("key_value")) \
        .filter(F.col("occurrences") > 1) \
        .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), "key_value",
                F.col("occurrences").cast("long").alias("occurrences"))


def orphan_violations(child: DataFrame, child_table: str, fk_name: str, child_key: list[Column],
                      parent_keys: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Distinct child key values with no parent row; keys with a NULL part pass.

    Children are first reduced to one row per key value (map-side), so a key shared
    by a large share of rows is counted before it meets the parent side.
    """
    names = [f"_c{i}" for i in range(len(child_key))]
    c = child.select(*[k.alias(n) for k, n in zip(child_key, names)])
    for n in names:
        c = c.filter(F.col(n).isNotNull())
    counted = c.groupBy(*names).agg(F.count(F.lit(1)).alias("child_rows"))
    p = parent_keys.toDF(*names).distinct()
    if ignore_case:
        counted = counted.withColumn("_j", F.lower(names[0]))
        p = p.select(F.lower(names[0]).alias("_j")).distinct()
        missing = counted.join(p, "_j", "left_anti").drop("_j")
    else:
        missing = counted.join(p, names, "left_anti")
    return missing.select(F.lit(fk_name).alias("fk_name"), F.lit(child_table).alias("child_table"),
                          key_text(*[F.col(n) for n in names]).alias("key_value"),
                          F.col("child_rows").cast("long").alias("child_rows"))


# Column rules: NOT NULL columns and declared maximum string lengths per table.
NOT_NULL = {
    "ingest_run": ["run_id", "dataset_id", "status", "started_at"],
    "staged_place": ["run_id", "place_id", "name", "feature_type", "feature_group", "point_count", "loaded_at"],
    "staged_point": ["run_id", "place_id", "point_index", "latitude", "longitude"],
    "elevation_sample": ["latitude", "longitude", "sampled_at"],
    "peak": ["peak_id", "dataset_id", "external_id", "name", "search_name", "feature_type", "latitude", "longitude",
             "srid", "fetched_at", "is_active"],
    "area": ["area_id", "kind", "name"],
    "peak_area": ["peak_id", "area_id", "resolved_at"],
    "peak_rule": ["rule_version", "description", "documented_at"],
    "trip": ["trip_id", "user_id", "status", "trip_type", "privacy", "created_at", "updated_at"],
    "trip_peak": ["trip_id", "peak_id", "created_at"],
    "diary_note": ["note_id", "trip_id", "text", "visibility", "created_at", "updated_at"],
}
MAX_LENGTH = {
    "ingest_run": {"status": 16, "source_version": 80, "message": 2000},
    "staged_place": {"place_id": 64, "name": 200, "language": 20, "name_status": 20, "spelling_status": 30,
                     "feature_type": 60, "feature_group": 60, "municipality_code": 8, "municipality_name": 120,
                     "county_code": 8, "county_name": 120},
    "staged_point": {"place_id": 64},
    "elevation_sample": {"source_model": 20, "terrain": 40},
    "peak": {"external_id": 64, "name": 200, "search_name": 200, "feature_type": 60, "rule_version": 20,
             "description_url": 400},
    "area": {"kind": 20, "name": 200, "external_id": 64},
    "peak_rule": {"rule_version": 20, "description": 1000, "document_url": 400},
    "trip": {"status": 16, "trip_type": 16, "difficulty": 16, "conditions": 200, "privacy": 16},
    "diary_note": {"visibility": 16},
}
# Admitted feature types of a rule are stored one per row elsewhere, at most this long.
RULE_TYPE_LENGTH = 60
KEYS = {
    "ingest_run": ["run_id"], "staged_place": ["run_id", "place_id"],
    "staged_point": ["run_id", "place_id", "point_index"], "elevation_sample": ["latitude", "longitude"],
    "peak": ["peak_id"], "area": ["area_id"], "peak_area": ["peak_id", "area_id"], "peak_rule": ["rule_version"],
    "trip": ["trip_id"], "trip_peak": ["trip_id", "peak_id"], "diary_note": ["note_id"],
}


def _column_rules(df: DataFrame, table: str) -> list[tuple[str, str, Column]]:
    """(column, violation, condition that is true for a row with it) of every column rule of the table."""
    present = set(df.columns)
    rules = [(c, "null", F.col(c).isNull()) for c in NOT_NULL.get(table, []) if c in present]
    rules += [(c, "too_long", F.length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items() if c in present]
    if table == "peak_rule" and "feature_types" in present:
        rules.append(("feature_types", "too_long",
                      F.exists(F.coalesce("feature_types", F.array()), lambda t: F.length(t) > RULE_TYPE_LENGTH)))
    return rules


def row_violations(df: DataFrame, table: str, checks: list[Check], columns: bool = True) -> DataFrame:
    """(kind, table_name, rule, key_value) for each row check that a row breaks, and each column rule, in one pass.

    ``kind`` is check or column; a column rule is called column:violation. Without ``columns`` only checks count.
    """
    rules = [("check", name, ~condition) for name, condition in checks]
    if columns:
        rules += [("column", f"{c}:{violation}", broken) for c, violation, broken in _column_rules(df, table)]
    found = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(kind).alias("kind"), F.lit(rule).alias("rule"))) for kind, rule, broken in rules]))
    return df.select(key_text(*[F.col(k) for k in KEYS[table]]).alias("key_value"), found.alias("_f")) \
        .filter(F.size("_f") > 0).select(F.explode("_f").alias("v"), "key_value") \
        .select("v.kind", F.lit(table).alias("table_name"), "v.rule", "key_value")


def column_violations(df: DataFrame, table: str) -> DataFrame:
    """NULLs in NOT NULL columns and strings over their maximum length, one pass per table."""
    return row_violations(df, table, []).select(
        "table_name", F.substring_index("rule", ":", 1).alias("column_name"),
        F.substring_index("rule", ":", -1).alias("violation"), F.col("key_value").alias("row_key"))

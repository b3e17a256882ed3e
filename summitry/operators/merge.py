"""Catalogue merge: insert, update, reactivate and retire peaks; merge areas and memberships.

Plain Parquet has no MERGE, so every operator is a pure function from the
current tables to the next ones. One full outer join on the natural key
(dataset, external id) classifies every row; new rows get surrogate ids above
every existing id, numbered by a distributed ordinal so the numbering does not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summitry.functions.text import ci
from summitry.operators.ordinal import with_ordinal

REGISTER_DATASET = 1
HEIGHT_DATASET = 2
CATALOGUE_SRID = 4326

PEAK_COLUMNS = [
    "peak_id", "dataset_id", "external_id", "name", "search_name", "feature_type", "latitude",
    "longitude", "srid", "elevation_m", "elevation_dataset_id", "elevation_sampled_at",
    "prominence_m", "rule_version", "description_url", "fetched_at", "is_active", "retired_at",
]
AREA_COLUMNS = ["area_id", "kind", "name", "dataset_id", "external_id", "boundary",
                "boundary_srid", "fetched_at"]


class AmbiguousMunicipalityError(ValueError):
    pass


def _differs_text(a, b):
    return ~ci(a).eqNullSafe(ci(b))


def change_flags(peak: DataFrame, candidates: DataFrame, rule_version: str) -> DataFrame:
    """Candidates matched to register peaks, with the reasons an update is needed."""
    p = peak.filter(F.col("dataset_id") == REGISTER_DATASET).alias("p")
    c = candidates.alias("c")
    j = c.join(p, F.col("c.place_id") == F.col("p.external_id"))
    return j.select(
        F.col("p.peak_id").alias("peak_id"),
        F.col("p.external_id").alias("external_id"),
        _differs_text(F.col("p.name"), F.col("c.name")).alias("name_changed"),
        _differs_text(F.col("p.feature_type"), F.col("c.feature_type")).alias("type_changed"),
        (~F.col("p.elevation_m").eqNullSafe(F.col("c.elevation_m")) | F.col("p.elevation_m").isNull())
        .alias("elevation_changed"),
        (_differs_text(F.col("p.rule_version"), F.lit(rule_version)) | F.col("p.rule_version").isNull())
        .alias("rule_changed"),
        (~F.col("p.is_active")).alias("reactivated"),
        (~F.col("p.latitude").eqNullSafe(F.col("c.latitude"))
         | ~F.col("p.longitude").eqNullSafe(F.col("c.longitude"))).alias("moved"),
    )


FLAG_COLUMNS = ["name_changed", "type_changed", "elevation_changed", "rule_changed", "reactivated", "moved"]


def changed_keys(peak: DataFrame, candidates: DataFrame, rule_version: str) -> DataFrame:
    flags = change_flags(peak, candidates, rule_version)
    any_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        any_flag = any_flag | F.coalesce(F.col(c), F.lit(False))
    return flags.filter(any_flag)


def classify(peak: DataFrame, candidates: DataFrame, rule_version: str) -> DataFrame:
    """Full outer join of register peaks and candidates with an ``action`` per row.

    Actions: insert, update, reactivate (counted as an update), keep, retire, retired.
    """
    p = peak.filter(F.col("dataset_id") == REGISTER_DATASET).select(*PEAK_COLUMNS)
    c = candidates.select(*[F.col(x).alias(f"c_{x}") for x in candidates.columns])
    j = p.join(c, F.col("external_id") == F.col("c_place_id"), "full_outer")
    matched = F.col("peak_id").isNotNull() & F.col("c_place_id").isNotNull()
    changed = (
        _differs_text(F.col("name"), F.col("c_name"))
        | _differs_text(F.col("feature_type"), F.col("c_feature_type"))
        | ~F.col("elevation_m").eqNullSafe(F.col("c_elevation_m")) | F.col("elevation_m").isNull()
        | _differs_text(F.col("rule_version"), F.lit(rule_version)) | F.col("rule_version").isNull()
        | ~F.col("is_active")
        | ~F.col("latitude").eqNullSafe(F.col("c_latitude"))
        | ~F.col("longitude").eqNullSafe(F.col("c_longitude"))
    )
    action = (
        F.when(F.col("peak_id").isNull(), "insert")
        .when(matched & changed & ~F.col("is_active"), "reactivate")
        .when(matched & changed, "update")
        .when(matched, "keep")
        .when(F.col("is_active"), "retire")
        .otherwise("retired")
    )
    return j.withColumn("action", action)


def merge_counts(classified: DataFrame) -> DataFrame:
    """(inserted, updated, retired); a reactivation is an update; zeros, never NULL."""
    return classified.agg(
        F.count_if(F.col("action") == "insert").cast("long").alias("inserted"),
        F.count_if(F.col("action").isin("update", "reactivate")).cast("long").alias("updated"),
        F.count_if(F.col("action") == "retire").cast("long").alias("retired"),
    )


def max_id(df: DataFrame, col: str) -> int:
    """Largest id in ``df`` (0 when empty): one scalar aggregate."""
    v = df.agg(F.max(col)).collect()[0][0]
    return int(v) if v is not None else 0


def assign_ids(new_rows: DataFrame, key: str, id_col: str, base: int) -> DataFrame:
    """Number new rows ``base + 1, base + 2, ...`` in ``key`` order, independent of partitioning."""
    return with_ordinal(new_rows, [key], "_ord").withColumn(
        id_col, (F.lit(base).cast("long") + F.col("_ord") + F.lit(1)).cast("long")
    ).drop("_ord")


def apply_merge(peak: DataFrame, classified: DataFrame, rule_version: str, fetched_at, now,
                id_base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Peak rows after the merge, and the (external_id, peak_id) pairs given to new rows."""
    fetched = F.lit(fetched_at).cast("timestamp")
    now_ts = F.lit(now).cast("timestamp")
    writes = F.col("action").isin("insert", "update", "reactivate")

    def pick(new, old):
        return F.when(writes, new).otherwise(old)

    merged = classified.select(
        F.col("peak_id"),
        F.coalesce(F.col("dataset_id"), F.lit(REGISTER_DATASET).cast("smallint")).cast("smallint").alias("dataset_id"),
        F.coalesce(F.col("external_id"), F.col("c_place_id")).alias("external_id"),
        pick(F.col("c_name"), F.col("name")).alias("name"),
        pick(F.col("c_name"), F.col("search_name")).alias("search_name"),
        pick(F.col("c_feature_type"), F.col("feature_type")).alias("feature_type"),
        pick(F.col("c_latitude"), F.col("latitude")).cast("decimal(9,6)").alias("latitude"),
        pick(F.col("c_longitude"), F.col("longitude")).cast("decimal(9,6)").alias("longitude"),
        pick(F.lit(CATALOGUE_SRID), F.col("srid")).cast("int").alias("srid"),
        pick(F.col("c_elevation_m"), F.col("elevation_m")).cast("int").alias("elevation_m"),
        pick(F.lit(HEIGHT_DATASET), F.col("elevation_dataset_id")).cast("smallint").alias("elevation_dataset_id"),
        pick(F.col("c_elevation_sampled_at"), F.col("elevation_sampled_at")).alias("elevation_sampled_at"),
        F.col("prominence_m").cast("int").alias("prominence_m"),
        pick(F.lit(rule_version), F.col("rule_version")).alias("rule_version"),
        F.col("description_url"),
        pick(fetched, F.col("fetched_at")).alias("fetched_at"),
        F.when(writes, F.lit(True)).when(F.col("action") == "retire", F.lit(False))
        .otherwise(F.col("is_active")).alias("is_active"),
        F.when(writes, F.lit(None).cast("timestamp")).when(F.col("action") == "retire", now_ts)
        .otherwise(F.col("retired_at")).alias("retired_at"),
        F.col("action"),
    )
    base = max_id(peak, "peak_id") if id_base is None else id_base
    inserted = assign_ids(merged.filter(F.col("action") == "insert").drop("peak_id"),
                          "external_id", "peak_id", base)
    kept = merged.filter(F.col("action") != "insert")
    others = peak.filter(~(F.col("dataset_id") == REGISTER_DATASET) | F.col("dataset_id").isNull()) \
        .select(*PEAK_COLUMNS)
    result = kept.select(*PEAK_COLUMNS).unionByName(inserted.select(*PEAK_COLUMNS)).unionByName(others)
    return result, inserted.select("external_id", "peak_id")


def candidate_municipalities(candidates: DataFrame) -> DataFrame:
    """Distinct (code, name) of the candidates with both set; case/trailing-space variants are one."""
    return (
        candidates.filter(F.col("municipality_code").isNotNull() & F.col("municipality_name").isNotNull())
        .groupBy("municipality_code", ci("municipality_name").alias("_k"))
        .agg(F.min("municipality_name").alias("municipality_name"))
        .select("municipality_code", "municipality_name")
    )


def check_municipalities(source: DataFrame) -> None:
    """A code with two names (ignoring case) cannot become one area: fail before publishing."""
    bad = (source.groupBy("municipality_code").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1).limit(5).collect())
    if bad:
        codes = ", ".join(str(r["municipality_code"]) for r in bad)
        raise AmbiguousMunicipalityError(f"Municipality codes with more than one name: {codes}")


def _is_register_kommune(kind, dataset_id):
    return (ci(kind) == "kommune") & (dataset_id == REGISTER_DATASET)


def area_merge(area: DataFrame, source: DataFrame, fetched_at) -> DataFrame:
    """Insert new municipalities and refresh changed ones; never delete an area."""
    check_municipalities(source)
    fetched = F.lit(fetched_at).cast("timestamp")
    a = area.select(*AREA_COLUMNS)
    s = source.select(F.col("municipality_code").alias("s_code"), F.col("municipality_name").alias("s_name"))
    is_target = _is_register_kommune(F.col("kind"), F.col("dataset_id"))
    j = a.join(s, is_target & (F.col("external_id") == F.col("s_code")), "left")
    refresh = F.col("s_code").isNotNull() & (
        _differs_text(F.col("name"), F.col("s_name"))
        | F.col("fetched_at").isNull() | (F.col("fetched_at") < fetched))
    updated = j.select(
        "area_id", "kind",
        F.when(refresh, F.col("s_name")).otherwise(F.col("name")).alias("name"),
        "dataset_id", "external_id", "boundary", "boundary_srid",
        F.when(refresh, fetched).otherwise(F.col("fetched_at")).alias("fetched_at"),
    )
    existing = a.filter(is_target).select(F.col("external_id").alias("s_code"))
    new = s.join(existing, "s_code", "left_anti")
    base = max_id(area, "area_id")
    inserted = assign_ids(new, "s_code", "area_id", base).select(
        F.col("area_id").cast(area.schema["area_id"].dataType),
        F.lit("kommune").alias("kind"),
        F.col("s_name").alias("name"),
        F.lit(REGISTER_DATASET).cast("smallint").alias("dataset_id"),
        F.col("s_code").alias("external_id"),
        F.lit(None).cast("binary").alias("boundary"),
        F.lit(None).cast("int").alias("boundary_srid"),
        fetched.alias("fetched_at"),
    )
    return updated.unionByName(inserted)


def membership_merge(peak_area: DataFrame, candidates: DataFrame, peak: DataFrame, area: DataFrame,
                     now) -> DataFrame:
    """Link each candidate peak to its current municipality; drop its stale municipality links.

    ``peak`` and ``area`` are the tables after their merges. Links of other peaks and
    links to regions and mountain areas are kept as they are.
    """
    now_ts = F.lit(now).cast("timestamp")
    cand_peaks = (
        candidates.select("place_id", "municipality_code")
        .join(peak.filter(F.col("dataset_id") == REGISTER_DATASET)
              .select(F.col("external_id").alias("place_id"), "peak_id"), "place_id")
    )
    kommune = area.filter(_is_register_kommune(F.col("kind"), F.col("dataset_id"))).select(
        F.col("external_id").alias("municipality_code"), F.col("area_id").alias("wanted_area_id"))
    wanted = (
        cand_peaks.join(kommune, "municipality_code", "left")
        .groupBy("peak_id").agg(F.min("wanted_area_id").alias("wanted_area_id"))
    )
    kinds = area.select("area_id", F.col("kind").alias("_kind"))
    links = peak_area.join(kinds, "area_id", "left").join(
        wanted.withColumn("_is_cand", F.lit(True)), "peak_id", "left")
    stale = (
        F.col("_is_cand").isNotNull() & (ci(F.col("_kind")) == "kommune")
        & ~F.col("area_id").eqNullSafe(F.col("wanted_area_id"))
    )
    kept = links.filter(~F.coalesce(stale, F.lit(False))).select("peak_id", "area_id", "resolved_at")
    add = (
        wanted.filter(F.col("wanted_area_id").isNotNull())
        .select("peak_id", F.col("wanted_area_id").alias("area_id"))
        .join(peak_area.select("peak_id", "area_id"), ["peak_id", "area_id"], "left_anti")
        .select("peak_id", F.col("area_id").cast(peak_area.schema["area_id"].dataType), now_ts.alias("resolved_at"))
    )
    return kept.unionByName(add)


def describe_links(peak_area: DataFrame, peak: DataFrame, area: DataFrame) -> DataFrame:
    """Links by natural keys, so results do not depend on surrogate ids."""
    return (
        peak_area.join(peak.select("peak_id", F.col("dataset_id").alias("peak_dataset_id"),
                                   F.col("external_id").alias("peak_external_id")), "peak_id")
        .join(area.select("area_id", F.col("kind").alias("area_kind"),
                          F.col("external_id").alias("area_external_id"),
                          F.col("name").alias("area_name")), "area_id")
        .select("peak_dataset_id", "peak_external_id", "area_kind", "area_external_id", "area_name",
                "resolved_at")
    )

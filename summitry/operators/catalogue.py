"""Catalogue queries: name search, map viewports, area listings, provenance and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summitry.functions.fold import fold_key
from summitry.operators.ordinal import with_ordinal

# Source datasets: id and code.
DATASET_CODES = {1: "ssr", 2: "hoydedata", 3: "n50", 4: "turrutebasen"}

# Map grid: one-degree boxes with south-west corners latitude 57..71, longitude 4..31.
GRID_LAT = (57, 71)
GRID_LON = (4, 31)


def dataset_code(col) -> F.Column:
    expr = F.lit(None).cast("string")
    for k, v in sorted(DATASET_CODES.items(), reverse=True):
        expr = F.when(col == k, F.lit(v)).otherwise(expr)
    return expr


def active(peak: DataFrame) -> DataFrame:
    return peak.filter(F.col("is_active"))


def name_search(peak: DataFrame, terms: DataFrame) -> DataFrame:
    """Active peaks whose search name equals a term ignoring case and accents (hash join on the fold)."""
    p = active(peak).select("peak_id", "name", fold_key(F.col("search_name")).alias("_k"))
    t = terms.select("term", fold_key(F.col("term")).alias("_k"))
    return t.join(p, "_k").select("term", "peak_id", "name")


def terms_from_names(peak: DataFrame) -> DataFrame:
    """Search terms as users type them: each active search name upper-cased and folded to ASCII."""
    return active(peak).select(fold_key(F.col("search_name")).alias("term")).distinct()


def _corners(value, lo: int, hi: int):
    """Grid corners whose closed cell [c, c+1] holds ``value``: floor, and floor-1 on an edge."""
    f = F.floor(value).cast("int")
    cands = F.array(f, F.when(value == f, f - 1))
    return F.filter(cands, lambda c: c.isNotNull() & c.between(lo, hi))


def peaks_in_viewports(peak: DataFrame) -> DataFrame:
    """Active peaks per one-degree viewport; a peak on a shared edge appears in each box."""
    p = active(peak).select(
        "peak_id", "name", "elevation_m", "latitude", "longitude",
        _corners(F.col("latitude"), *GRID_LAT).alias("ss"), _corners(F.col("longitude"), *GRID_LON).alias("ws"))
    return p.select("peak_id", "name", "elevation_m", F.explode("ss").alias("s"), "ws") \
        .select("peak_id", "name", "elevation_m", "s", F.explode("ws").alias("w")) \
        .select((F.col("s") * 100 + F.col("w")).cast("int").alias("box_id"), "peak_id", "name", "elevation_m")


def area_peaks(area: DataFrame, peak_area: DataFrame, peak: DataFrame) -> DataFrame:
    """Peaks of every area through stored memberships, retired peaks included."""
    return (
        peak_area.select("peak_id", "area_id")
        .join(area.select("area_id", F.col("kind").alias("area_kind"), F.col("name").alias("area_name")), "area_id")
        .join(peak.select("peak_id", "name", "is_active"), "peak_id")
        .select("area_id", "area_kind", "area_name", "peak_id", "name", "is_active")
    )


def peak_provenance(peak: DataFrame, rules: DataFrame) -> DataFrame:
    """Each peak's source and height source codes and the rule that admitted it."""
    r = rules.select("rule_version", F.col("description").alias("rule_description"),
                     F.col("min_elevation_m").alias("rule_floor_m"))
    return peak.join(r, "rule_version", "left").select(
        "peak_id", dataset_code(F.col("dataset_id")).alias("source_code"),
        dataset_code(F.col("elevation_dataset_id")).alias("height_source_code"),
        "rule_version", "rule_description", F.col("rule_floor_m").cast("int").alias("rule_floor_m"),
    )


def norwegian_order(peak: DataFrame) -> DataFrame:
    """Active peaks ranked by name under Norwegian collation ignoring case, then id."""
    keyed = active(peak).select("peak_id", "name", F.collate("name", "nb_CI").alias("_k"))
    return with_ordinal(keyed, ["_k", "peak_id"], "_ord").select(
        (F.col("_ord") + 1).cast("long").alias("rank"), "peak_id", "name")


def duplicate_names(peak: DataFrame) -> DataFrame:
    """Names (ignoring case and trailing spaces) shared by at least two active peaks."""
    key = F.lower(F.rtrim("name"))
    return active(peak).groupBy(key.alias("name")).agg(F.count(F.lit(1)).alias("peaks")) \
        .filter(F.col("peaks") >= 2)


def membership_coverage(peak: DataFrame, peak_area: DataFrame) -> DataFrame:
    """Areas used and links by active peaks, active peaks, and active peaks without a link."""
    act = active(peak).select("peak_id")
    links = peak_area.select("peak_id", "area_id").join(act, "peak_id", "left_semi") \
        .select("area_id", F.lit(True).alias("_link"))
    linked = peak_area.select("peak_id").distinct().withColumn("_l", F.lit(True))
    peaks = act.join(linked, "peak_id", "left").select(F.col("_l").isNull().alias("_alone"))
    # Links and active peaks are tagged rows of one input, so every figure comes from one aggregate.
    rows = links.unionByName(peaks, allowMissingColumns=True)
    is_link = F.coalesce(F.col("_link"), F.lit(False))
    return rows.agg(
        F.count_distinct("area_id").cast("long").alias("areas_used"),
        F.count_if(is_link).cast("long").alias("memberships"),
        F.count_if(~is_link).cast("long").alias("active_peaks"),
        F.count_if(~is_link & F.col("_alone")).cast("long").alias("peaks_without_area"))


def height_quantiles(peak: DataFrame, qs=(0.1, 0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate height quantiles of active peaks per feature type, with exact group sizes.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error near 0.01%
    of the group size, inside the 1% the map styling needs.
    """
    p = active(peak).filter(F.col("elevation_m").isNotNull())
    agg = p.groupBy("feature_type").agg(
        F.percentile_approx("elevation_m", list(qs), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("peaks"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("v"))
    return agg.select("feature_type", "peaks", F.explode(pairs).alias("z")).select(
        "feature_type", F.col("z.q").alias("q"), F.col("z.v").cast("int").alias("elevation_m"),
        F.col("peaks").cast("long").alias("peaks"))

"""Jobs over the raw extract members: staging, name choice, metadata, counts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.functions.coords import in_mainland
from summitry.functions.once import with_once
from summitry.functions.text import split_list
from summitry.operators import names as N
from summitry.operators import staging as ST
from summitry.operators.heights import usable_samples
from summitry.operators.candidates import height_passes
from summitry.operators.rules import load_rule
from summitry.plans.defaults import DEFAULT_RULE, DEFAULT_TYPES
from summitry.sources import gml
from summitry.sources.gml import field
from summitry.sources.tables import Tables


def _features(spark: SparkSession, root: str, checked: bool = False) -> DataFrame:
    members = gml.spread(Tables(spark, root).gml_member)
    if checked:
        members = gml.checked_members(members)
    return gml.feature_rows(members)


def member_place_rows(members: DataFrame, types: str = DEFAULT_TYPES, strict: bool = True) -> DataFrame:
    """Admitted features of member rows as place rows (before the bounds filter)."""
    keys = gml.parse_type_list(types)
    checked = gml.checked_members(members) if strict else members
    return ST.place_rows(ST.admitted(gml.feature_rows(checked), keys), strict=strict)


def place_rows_for(spark: SparkSession, root: str, types: str = DEFAULT_TYPES, strict: bool = True) -> DataFrame:
    """Admitted features as place rows (before the bounds filter), documents checked when strict."""
    return member_place_rows(gml.spread(Tables(spark, root).gml_member), types, strict)


def staged_for(spark: SparkSession, root: str, types: str = DEFAULT_TYPES) -> DataFrame:
    return ST.staged_places(place_rows_for(spark, root, types))


def stage_extract_places_query(spark: SparkSession, root: str, types: str = DEFAULT_TYPES) -> DataFrame:
    """The place snapshot every extract file stages: admitted places inside mainland bounds."""
    return staged_for(spark, root, types).drop("points")


def stage_extract_points_query(spark: SparkSession, root: str, types: str = DEFAULT_TYPES) -> DataFrame:
    """The points of every staged place, in source order, as exact decimals."""
    return ST.staged_points(staged_for(spark, root, types))


def extent_skipped_places_query(spark: SparkSession, root: str, types: str = DEFAULT_TYPES) -> DataFrame:
    """Admitted places skipped because a point lies outside mainland bounds."""
    return ST.skipped_places(place_rows_for(spark, root, types))


def feature_type_filter_query(spark: SparkSession, root: str, types: str = DEFAULT_TYPES) -> DataFrame:
    """Feature members of the configured types, selected by pattern before any other parsing."""
    keys = gml.parse_type_list(types)
    feats = _features(spark, root)
    ftype = gml.element_text(F.col("xml"), "app:navneobjekttype")
    return feats.filter(F.lower(ftype).isin(keys)).select(
        "extract_file", "position",
        gml.element_text(F.col("xml"), "app:stedsnummer").alias("place_id"),
        ftype.alias("feature_type"),
    )


def chosen_place_names_query(spark: SparkSession, root: str) -> DataFrame:
    """One display name per feature of every type, by status and language priority."""
    parsed = gml.parse_features(_features(spark, root), "app:stedsnummer", "app:språkprioritering",
                                "app:stedsnavn")
    c = parsed.select("extract_file", field("app:stedsnummer").alias("place_id"), N.chosen_name().alias("c"))
    return c.filter(F.col("place_id").isNotNull() & F.col("c").isNotNull()).select(
        "extract_file", "place_id", F.col("c.name").alias("name"), F.col("c.language").alias("language"),
        F.col("c.name_status").alias("name_status"), F.col("c.spelling_status").alias("spelling_status"),
    ).distinct()


def best_spellings_query(spark: SparkSession, root: str) -> DataFrame:
    """The best usable spelling of every name of every feature."""
    parsed = gml.parse_features(_features(spark, root), "app:stedsnummer", "app:stedsnavn")
    names = parsed.select("extract_file", field("app:stedsnummer").alias("place_id"),
                          F.explode(N.names_with_best()).alias("n"))
    return names.filter(F.col("place_id").isNotNull() & F.col("n.best").isNotNull()).select(
        "extract_file", "place_id", F.col("n.name_position").cast("int").alias("name_position"),
        F.col("n.best.spelling").alias("spelling"), F.col("n.best.spelling_status").alias("spelling_status"),
        F.col("n.best.spelling_number").alias("spelling_number"),
    ).distinct()


def place_name_candidates_query(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of every name of every feature with a place id, blanks included."""
    parsed = gml.parse_features(_features(spark, root), "app:stedsnummer", "app:stedsnavn")
    names = parsed.select("extract_file", field("app:stedsnummer").alias("place_id"),
                          F.explode(N.names_array()).alias("n")).filter(F.col("place_id").isNotNull())
    return names.select(
        "extract_file", "place_id", "n.name_position", "n.name_status", "n.language", "n.name_number",
        F.explode("n.spellings").alias("s"),
    ).select(
        "extract_file", "place_id", F.col("name_position").cast("int").alias("name_position"),
        F.col("s.spelling_position").cast("int").alias("spelling_position"), "name_status", "language",
        "name_number", F.col("s.spelling").alias("spelling"), F.col("s.spelling_status").alias("spelling_status"),
        F.col("s.spelling_number").alias("spelling_number"),
    ).distinct()


def spec_version(uri):
    """Namespace URI to its last two path segments joined by one space."""
    trimmed = F.regexp_replace(uri, "/+$", "")
    parts = F.split(trimmed, "/")
    n = F.size(parts)
    return F.when(n >= 2, F.concat_ws(" ", F.element_at(parts, -2), F.element_at(parts, -1))).otherwise(trimmed)


def file_metadata(members: DataFrame) -> DataFrame:
    """Per extract file: product specification version, extract time and the run's source version."""
    header = members.filter(F.col("position") == 0).select(
        "extract_file",
        F.regexp_extract("xml", r"""<gml:FeatureCollection\b[^>]*?\bxmlns:app\s*=\s*["']([^"']*)["']""", 1)
        .alias("_ns"),
    ).select("extract_file", F.when(F.col("_ns") != "", spec_version(F.col("_ns"))).alias("spec_version"))
    # The date is one plain element, so reading it takes no XML parse.
    stamp = gml.element_text(F.col("xml"), "app:datauttaksdato")
    # A time without an offset could be any moment, so it doesn't count.
    with_offset = F.when(stamp.rlike(r"[T ]\d{2}:\d{2}.*(?:Z|[+-]\d{2}:?\d{2})\s*$"), stamp)
    stamps = with_once(gml.feature_rows(members), {"ts": F.try_to_timestamp(with_offset)}, ["extract_file", "position"]) \
        .filter(F.col("ts").isNotNull())
    first = stamps.groupBy("extract_file").agg(F.min_by("ts", "position").alias("extracted_at"))
    files = members.select("extract_file").distinct()
    return files.join(header, "extract_file", "left").join(first, "extract_file", "left").select(
        "extract_file", "spec_version", "extracted_at",
        F.when(F.col("extracted_at").isNotNull(), F.concat(
            F.col("spec_version"), F.lit(" @ "),
            F.date_format(F.to_utc_timestamp("extracted_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))).alias("source_version"),
    )


def extract_file_metadata_query(spark: SparkSession, root: str) -> DataFrame:
    """Each extract file's specification version and extract time, as recorded on the run."""
    return file_metadata(Tables(spark, root).gml_member)


def staging_counts(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Per extract file: features read, places without geometry, staged, points staged, skipped.

    All place counts come from one aggregate over the de-duplicated place rows, so
    staged + skipped equals the admitted places and the extract is parsed once.
    """
    read = gml.feature_rows(members).groupBy("extract_file").agg(F.count(F.lit(1)).alias("features_read"))
    inside = F.col("outside_count") == 0
    places = ST.unique_places(rows.select("extract_file", "position", "place_id", "point_count", "outside_count")) \
        .groupBy("extract_file").agg(
            F.count_if(F.col("point_count") == 0).alias("places_without_geometry"),
            F.count_if(inside).alias("places_staged"),
            F.sum(F.when(inside, F.col("point_count"))).alias("points_staged"),
            F.count_if(~inside).alias("places_skipped"),
        )
    files = members.select("extract_file").distinct()
    out = files.join(read, "extract_file", "left").join(places, "extract_file", "left")
    return out.select(
        "extract_file",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ["features_read", "places_without_geometry", "places_staged", "points_staged", "places_skipped"]],
    )


def extract_staging_counts_query(spark: SparkSession, root: str, types: str = DEFAULT_TYPES) -> DataFrame:
    """What staging read, staged and skipped per extract file."""
    return staging_counts(Tables(spark, root).gml_member, place_rows_for(spark, root, types))


def crs_violations_query(spark: SparkSession, root: str) -> DataFrame:
    """Features, of every type, with a point declared in a reference system other than EPSG 4258."""
    parsed = gml.parse_features(_features(spark, root), "app:stedsnummer", "app:navneobjekttype",
                                "app:posisjon", "app:multipunkt")
    bad = parsed.select(
        "extract_file", "position", field("app:stedsnummer").alias("place_id"),
        field("app:navneobjekttype").alias("feature_type"),
        F.filter(ST.raw_points(), lambda p: ST.srs_violates(p["srs"])).alias("bad"),
    )
    return bad.filter(F.size("bad") > 0).select(
        "extract_file", F.col("position").cast("int").alias("position"), "place_id", "feature_type",
        F.get("bad", 0)["srs"].alias("srs_name"))


def feature_type_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct places per feature group and type, over all extract files."""
    parsed = gml.parse_features(_features(spark, root), "app:stedsnummer", "app:navneobjekttype",
                                "app:navneobjektgruppe")
    return parsed.select(
        field("app:navneobjektgruppe").alias("feature_group"), field("app:navneobjekttype").alias("feature_type"),
        field("app:stedsnummer").alias("place_id"),
    ).filter(F.col("place_id").isNotNull()).groupBy("feature_group", "feature_type").agg(
        F.count_distinct("place_id").alias("places"))


def first_language_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct places by the first language of their priority list."""
    parsed = gml.parse_features(_features(spark, root), "app:stedsnummer", "app:språkprioritering")
    first = F.lower(F.get(split_list(field("app:språkprioritering"), "-"), 0))
    return parsed.select(first.alias("first_language"), field("app:stedsnummer").alias("place_id")) \
        .filter(F.col("place_id").isNotNull()).groupBy("first_language") \
        .agg(F.count_distinct("place_id").alias("places"))


REASONS = ["type", "extent", "no_point", "no_usable_height", "below_floor", "admitted"]


def rejection_funnel_query(spark: SparkSession, root: str, rule_version: str = DEFAULT_RULE) -> DataFrame:
    """Why register places do not become peaks, each place counted once by its first reason.

    The extract is parsed once: each feature becomes one row per point (one row
    without points), points meet the usable cache, and the reason is taken per
    feature, then per place (its first reason), then counted.
    """
    t = Tables(spark, root)
    rule = load_rule(t.peak_rule, rule_version)
    keys = rule.type_keys
    parsed = gml.parse_features(_features(spark, root))
    is_admitted = F.coalesce(F.lower(field("app:navneobjekttype")).isin(keys), F.lit(False)) if keys else F.lit(False)
    feats = with_once(parsed.select("extract_file", "position", field("app:stedsnummer").alias("place_id"),
                                    is_admitted.alias("adm"), "f"),
                      {"points": F.when(F.col("adm"), ST.coordinates(ST.raw_points(), strict=False))},
                      ["extract_file", "position", "place_id", "adm"])
    outside = F.exists(F.coalesce("points", F.array()),
                       lambda p: ~F.coalesce(in_mainland(p["latitude"], p["longitude"]), F.lit(False)))
    flagged = feats.select("extract_file", "position", "place_id", "adm", outside.alias("outside"),
                           F.size(F.coalesce("points", F.array())).alias("n"),
                           F.explode_outer(F.when(F.col("adm") & ~outside, F.col("points"))).alias("p"))
    usable = usable_samples(t.elevation_sample).select(
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "elevation")
    joined = flagged.join(usable, (F.col("p.latitude") == F.col("_lat")) & (F.col("p.longitude") == F.col("_lon")),
                          "left")
    per_feature = joined.groupBy("extract_file", "position", "place_id").agg(
        F.first("adm").alias("adm"), F.first("outside").alias("outside"), F.first("n").alias("n"),
        F.max("elevation").alias("top"))
    reason = (
        F.when(~F.col("adm"), 0).when(F.col("outside"), 1).when(F.col("n") == 0, 2)
        .when(F.col("top").isNull(), 3)
        .when(~height_passes(F.col("top"), rule.min_elevation_m), 4).otherwise(5)
    )
    per_place = per_feature.groupBy("extract_file", "place_id").agg(F.min(reason).alias("r"))
    names = F.array(*[F.lit(x) for x in REASONS])
    return per_place.groupBy("r").agg(F.count(F.lit(1)).alias("places")).select(
        F.get(names, F.col("r")).alias("reason"), "places")

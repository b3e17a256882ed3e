"""Rule seeding: idempotent upserts of versioned rules and scoped syncs of admitted types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summitry.functions.text import ci

RULE_COLUMNS = ["rule_version", "description", "min_elevation_m", "min_prominence_m", "documented_at",
                "document_url", "feature_types"]


def _set_key(types: Column) -> Column:
    """Feature types as a set, whose members compare ignoring case and trailing spaces."""
    return F.array_sort(F.array_distinct(F.transform(types, ci)))


def seed_rules(rules: DataFrame, seed: DataFrame, now) -> DataFrame:
    """Every rule after the seed: missing versions are inserted, documented ``now``; differing ones take its values.

    A version keeps its documented_at. Versions match exactly. Texts compare ignoring case and trailing spaces, types as
    a set, and nulls are equal. The seed has a rule's columns but documented_at, and each version once.
    """
    values = [c for c in RULE_COLUMNS if c not in ("rule_version", "documented_at")]
    s = seed.select(F.struct(*[c for c in RULE_COLUMNS if c != "documented_at"]).alias("s"))
    j = rules.select(*RULE_COLUMNS).join(s, F.col("rule_version") == F.col("s.rule_version"), "full_outer")
    keys = {"description": ci, "document_url": ci, "feature_types": _set_key}
    differs = F.lit(False)
    for c in values:
        key = keys.get(c, lambda x: x)
        differs = differs | ~key(F.col(c)).eqNullSafe(key(F.col(f"s.{c}")))
    take = F.col("s").isNotNull() & (F.col("rule_version").isNull() | differs)
    new = {c: F.when(take, F.col(f"s.{c}")).otherwise(F.col(c)) for c in values}
    new["rule_version"] = F.coalesce("rule_version", "s.rule_version")
    new["documented_at"] = F.when(F.col("rule_version").isNull(), F.lit(now).cast("timestamp")).otherwise(F.col("documented_at"))
    return j.select(*[new[c].alias(c) for c in RULE_COLUMNS])


def scoped_type_sync(rules: DataFrame, version: str, types: list[str]) -> DataFrame:
    """(rule_version, feature_type) rows with ``version`` admitting exactly ``types``; others as stored."""
    others = rules.filter(F.col("rule_version") != version).select(
        "rule_version", F.explode("feature_types").alias("feature_type")).distinct()
    spark = rules.sparkSession
    mine = spark.createDataFrame([(version, t) for t in dict.fromkeys(types)],
                                 "rule_version string, feature_type string")
    return others.unionByName(mine)

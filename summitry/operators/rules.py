"""Versioned admission rules and run lookups.

Rules and the run ledger are small fixed-size tables; a rule's thresholds and
types are read once and folded into the plan as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summitry.functions.text import ci


class UnknownRuleError(ValueError):
    pass


class UnknownRunError(ValueError):
    pass


@dataclass(frozen=True)
class Rule:
    version: str
    min_elevation_m: int | None
    min_prominence_m: int | None
    feature_types: tuple[str, ...]
    description: str | None = None

    @property
    def type_keys(self) -> list[str]:
        """Admitted types as comparison keys (lower-cased, trailing spaces removed)."""
        return sorted({t.rstrip(" ").lower() for t in self.feature_types if t is not None})


def load_rule(rules: DataFrame, version: str) -> Rule:
    """The rule row of ``version``; an unknown version is an error."""
    rows = rules.filter(F.col("rule_version") == version).limit(2).collect()
    if not rows:
        raise UnknownRuleError(f"Unknown rule version {version!r}")
    r = rows[0]
    return Rule(r["rule_version"], r["min_elevation_m"], r["min_prominence_m"],
                tuple(r["feature_types"] or ()), r["description"])


def run_started_at(runs: DataFrame, run_id: int):
    """Start time of ``run_id``; an unknown run is an error."""
    rows = runs.filter(F.col("run_id") == F.lit(run_id).cast("long")).select("started_at").limit(1).collect()
    if not rows:
        raise UnknownRunError(f"Unknown run {run_id}")
    return rows[0]["started_at"]


def newest_staged_run(places: DataFrame, runs: DataFrame) -> int:
    """The staged run with the latest start in the ledger (ties to the higher id).

    Runs staged but missing from the ledger sort last by start time.
    """
    staged = places.select("run_id").distinct()
    row = (
        staged.join(runs.select("run_id", "started_at"), "run_id", "left")
        .orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc())
        .limit(1).collect()
    )
    if not row:
        raise UnknownRunError("No staged run")
    return int(row[0]["run_id"])


def staged_runs_by_start(places: DataFrame, runs: DataFrame, limit: int | None = None) -> list[int]:
    """Staged run ids ordered by start time then id (oldest first).

    With ``limit`` only the newest ``limit`` runs are fetched (still oldest first).
    """
    staged = places.select("run_id").distinct()
    q = staged.join(runs.select("run_id", "started_at"), "run_id", "left")
    if limit is not None:
        newest = q.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc()).limit(limit).collect()
        return [int(r["run_id"]) for r in reversed(newest)]
    q = q.orderBy(F.col("started_at").asc_nulls_first(), F.col("run_id").asc())
    return [int(r["run_id"]) for r in q.collect()]


def admitted_places(places: DataFrame, rule: Rule) -> DataFrame:
    """Places whose feature type the rule admits, ignoring case and trailing spaces."""
    keys = rule.type_keys
    if not keys:
        return places.limit(0)
    return places.filter(ci("feature_type").isin(keys))

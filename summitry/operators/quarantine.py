"""Setting aside the rows that break the schema's rules, so that what is left can be published.

Rows go in three steps: those that fail a row check, then repeated rows and rows that share a key, then rows whose parent
is gone. Parents are settled before their children, so a parent that is set aside takes its children along. Every rule
compares values as the audits do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summitry.functions.text import ci, key_text
from summitry.operators import integrity as I
from summitry.session import cut_lineage
from summitry.sources.tables import Tables

DATASET_IDS = [1, 2, 3, 4]
CHECKS = {
    "ingest_run": I.run_checks, "staged_place": I.place_checks, "staged_point": lambda: I.bound_checks("point"),
    "elevation_sample": I.sample_checks, "peak": I.peak_checks, "area": I.area_checks, "peak_rule": I.rule_checks,
    "trip": I.trip_checks,
}
#: Keys besides the primary one; a row with a null in the last column has no such key.
OTHER_KEYS = {"peak": [["dataset_id", "external_id"]], "area": [["dataset_id", "external_id"]]}
DATASET_COLUMNS = {"ingest_run": ["dataset_id"], "peak": ["dataset_id", "elevation_dataset_id"], "area": ["dataset_id"]}
#: Keys at fault go to all tasks up to this number.
FEW_KEYS = 50_000
#: Parents before children: (table, [(columns, parent table)]); the parent's columns have the same names.
TABLES = [
    ("ingest_run", []), ("staged_place", [(["run_id"], "ingest_run")]),
    ("staged_point", [(["run_id", "place_id"], "staged_place")]), ("elevation_sample", []), ("peak_rule", []),
    ("peak", [(["rule_version"], "peak_rule")]), ("area", []),
    ("peak_area", [(["peak_id"], "peak"), (["area_id"], "area")]), ("trip", []),
    ("trip_peak", [(["trip_id"], "trip"), (["peak_id"], "peak")]),
]


def _fails(checks: list[tuple[str, Column]]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(~condition, F.lit(False)) for _, condition in checks], F.lit(False))


def _with_flag(df: DataFrame, flag: str, keys: list[Column], flagged: DataFrame) -> DataFrame:
    """``df`` with ``flag`` true where its ``keys`` are a row of ``flagged``, nulls equal.

    ``flagged`` are keys at fault, so they are few as a rule. Then they go to the rows; only if there are many, the rows are
    dealt out by key.
    """
    names = [f"_{flag}{i}" for i in range(len(keys))]
    faults = cut_lineage(flagged.toDF(*names))
    found = faults.count()
    if not found:
        return df.withColumn(flag, F.lit(False))
    marked = faults.withColumn(flag, F.lit(True))
    same = reduce(lambda a, b: a & b, [k.eqNullSafe(F.col(n)) for k, n in zip(keys, names)])
    return df.join(F.broadcast(marked) if found <= FEW_KEYS else marked, same, "left").drop(*names).withColumn(flag, F.coalesce(flag, F.lit(False)))


def _normal(rows: DataFrame, key: list[str]) -> list[Column]:
    types = dict(rows.dtypes)
    return [ci(c) if types[c] == "string" else F.col(c) for c in key]


def _found_twice(rows: DataFrame, key: list[Column]) -> DataFrame:
    """The values of ``key`` that several rows have."""
    return rows.groupBy(*[c.alias(f"k{n}") for n, c in enumerate(key)]).count().where("count > 1").drop("count")


def _count_equal(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` once each with ``_rows``, how often they come, in two parts.

    The first part has the rows that pass the checks and share no primary key. Equal rows have equal keys, so only the
    others need comparing with each other.
    """
    key = _normal(rows, I.KEYS[table])
    flagged = _with_flag(rows, "_again", key, _found_twice(rows.where("NOT _fails"), key))
    others = flagged.where("_fails OR _again").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return flagged.where("NOT (_fails OR _again)").select(*rows.columns, F.lit(1).cast("long").alias("_rows")), cut_lineage(others)


def _shares_a_key(single: DataFrame, others: DataFrame, table: str) -> DataFrame:
    """All rows with ``_shared``: whether another row has the same value of one of the table's keys.

    Those in ``single`` share no primary key.
    """
    rows = single.unionByName(others)
    key = _normal(rows, I.KEYS[table])
    shared = [("_shared0", key, _found_twice(others, key))]
    for i, columns in enumerate(OTHER_KEYS.get(table, []), 1):
        key = _normal(rows, columns)
        shared.append((f"_shared{i}", key, _found_twice(rows.where(F.col(columns[-1]).isNotNull()) if table == "area" else rows, key)))
    if table == "trip":
        # A diary note belongs to its trip, so notes with one id set all their trips aside.
        notes = rows.select("trip_id", F.explode("diary.note_id").alias("note"))
        trips = _with_flag(notes, "_twice", [ci("note")], _found_twice(notes, [ci("note")])).where("_twice").select("trip_id").distinct()
        shared.append(("_notes", [F.col("trip_id")], trips))
    for flag, key, found in shared:
        rows = _with_flag(rows, flag, key, found)
    flags = [flag for flag, _, _ in shared]
    return rows.withColumn("_shared", reduce(lambda a, b: a | b, map(F.col, flags))).drop(*flags)


def _is_orphan(rows: DataFrame, table: str, parents: list[tuple[list[str], str]], kept: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_orphan``: whether a reference without nulls points at no kept parent."""
    orphan = F.lit(False)
    for c in DATASET_COLUMNS.get(table, []):
        orphan = orphan | F.coalesce(~F.col(c).isin(DATASET_IDS), F.lit(False))
    children, flags = rows, []
    for i, (columns, parent) in enumerate(parents):
        def key(c: str) -> Column:
            return F.lower(c) if c == "trip_id" else F.col(c)

        keys = [key(c).alias(c) for c in columns]
        missing = children.select(*keys).dropna().distinct().join(kept[parent].select(*keys), columns, "left_anti")
        rows = _with_flag(rows, f"_missing{i}", [key(c) for c in columns], missing)
        orphan = orphan | F.col(f"_missing{i}")
        flags.append(f"_missing{i}")
    return rows.withColumn("_orphan", orphan).drop(*flags)


def quarantine(t: Tables) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(kept, set aside) of every table; rows set aside have ``quarantine_reason`` and ``quarantined_rows`` as well.

    The reason is check, duplicate or orphan. Of fully equal rows one is kept and the others count as duplicates. Kept
    rows and those set aside are together the input, unchanged.
    """
    kept, aside = {}, {}
    for table, parents in TABLES:
        df = getattr(t, table)
        fails = _fails(CHECKS[table]()) if table in CHECKS else F.lit(False)
        if table == "trip":
            bad_note = F.exists("diary", lambda d: F.coalesce(ci(d["visibility"]) != "private", F.lit(False)))
            fails = fails | F.coalesce(bad_note, F.lit(False))
        single, others = _count_equal(df.withColumn("_fails", fails), table)
        sound = _is_orphan(_shares_a_key(single, others.where("NOT _fails"), table), table, parents, kept)
        judged = cut_lineage(sound.withColumn("_reason", F.when(F.col("_shared"), "duplicate").when(F.col("_orphan"), "orphan")))
        kept[table] = judged.where("_reason IS NULL").select(*df.columns)
        parts = [
            others.where("_fails").select(*df.columns, F.lit("check").alias("quarantine_reason"), F.col("_rows").alias("quarantined_rows")),
            judged.where("_rows > 1").select(*df.columns, F.lit("duplicate").alias("quarantine_reason"),
                                             (F.col("_rows") - 1).alias("quarantined_rows")),
            judged.where("_reason IS NOT NULL").select(*df.columns, F.col("_reason").alias("quarantine_reason"),
                                                       F.lit(1).cast("long").alias("quarantined_rows"))]
        aside[table] = reduce(DataFrame.unionByName, parts)
    return kept, aside


def quarantine_report(aside: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, reason, quarantined_rows): how many rows were set aside, by primary key and reason."""
    parts = [df.select(F.lit(table).alias("table_name"), key_text(*[F.col(k) for k in I.KEYS[table]]).alias("row_key"),
                       F.col("quarantine_reason").alias("reason"), "quarantined_rows") for table, df in aside.items()]
    return reduce(DataFrame.union, parts).groupBy("table_name", "row_key", "reason").agg(
        F.sum("quarantined_rows").cast("long").alias("quarantined_rows"))

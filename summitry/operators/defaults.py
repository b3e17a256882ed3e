"""Column defaults of the catalogue schema, applied to rows written without those columns.

A default fills a column only when the writer left the column out; a column that
is present keeps its NULLs, as a database default does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOW = object()

# Defaults per table: a literal, or NOW for the write time.
DEFAULTS = {
    "ingest_run": {"status": "running", "started_at": NOW},
    "staged_place": {"loaded_at": NOW},
    "elevation_sample": {"sampled_at": NOW},
    "peak": {"is_active": True},
    "peak_area": {"resolved_at": NOW},
    "peak_rule": {"documented_at": NOW},
    "trip": {"privacy": "private", "created_at": NOW, "updated_at": NOW},
    "trip_peak": {"created_at": NOW},
    "diary_note": {"visibility": "private", "created_at": NOW, "updated_at": NOW},
}


def apply_defaults(rows: DataFrame, table: str, now) -> DataFrame:
    """Add each defaulted column of ``table`` that ``rows`` lacks; present columns stay as given."""
    out = rows
    for column, value in DEFAULTS.get(table, {}).items():
        if column in out.columns:
            continue
        out = out.withColumn(column, F.lit(now).cast("timestamp") if value is NOW else F.lit(value))
    return out

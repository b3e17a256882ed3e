"""Build small table folders for tests, with the exact column types of the shipped tables."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import sf_dir


def schema_of(spark, name: str):
    return spark.read.parquet(os.path.join(sf_dir("sf0.001"), f"{name}.parquet")).schema


def write_tables(spark, tables: dict[str, list[tuple]], base: str | None = None) -> str:
    """Write each table's rows (in the shipped column order) and copy the others empty."""
    root = tempfile.mkdtemp(prefix="summitry-tables-", dir=base)
    names = ["gml_member", "ingest_run", "staged_place", "staged_point", "elevation_sample", "height_call", "peak",
             "area", "peak_area", "peak_rule", "trip", "trip_peak"]
    for name in names:
        schema = schema_of(spark, name)
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root

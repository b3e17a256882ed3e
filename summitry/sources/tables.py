"""Access to the catalogue's tables stored as one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "gml_member", "ingest_run", "staged_place", "staged_point", "elevation_sample",
    "height_call", "height_service", "peak", "area", "peak_area", "peak_rule", "trip", "trip_peak",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``; Parquet carries the exact column types."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy attribute access to the tables of one folder: ``Tables(spark, root).peak``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]


class GivenTables(Tables):
    """Tables handed over as DataFrames, by name."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._cache = dict(tables)

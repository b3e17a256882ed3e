"""Streams give the batch result whatever the batch split, and resume after a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from summitry.functions.coords import COORD
from summitry.plans import catalogue, extract, lookup
from summitry.streaming import cache, staging, trips
from tests.conftest import sf_dir


def _split(spark, root, table, parts, seed):
    """Write ``table`` as ``parts`` files in a shuffled order into two arrival folders."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    shuffled = df.withColumn("_b", (F.rand(seed) * parts).cast("int"))
    first, second = tempfile.mkdtemp(prefix="arrive-"), tempfile.mkdtemp(prefix="arrive-")
    for b in range(parts):
        target = first if b < parts // 2 else second
        shuffled.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(target, f"part{b}"))
    return first, second


def _files(folder):
    return [os.path.join(dp, f) for dp, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")]


def _arrive(files, inbox):
    for i, f in enumerate(files):
        os.link(f, os.path.join(inbox, f"{os.path.basename(os.path.dirname(f))}-{i}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_yearly_stats_stream_survives_restart(spark):
    root = sf_dir("sf0.01")
    first, second = _split(spark, root, "trip", 6, 3)
    inbox, state = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="state-")
    _arrive(_files(first), inbox)
    trips.maintain_yearly_stats(spark, inbox, "*.parquet", state, max_files=1)
    _arrive(_files(second), inbox)
    got = trips.maintain_yearly_stats(spark, inbox, "*.parquet", state, max_files=1)
    assert _rows(got) == _rows(catalogue.yearly_trip_stats_query(spark, root))


def test_staging_stream_equals_batch(spark):
    root = sf_dir("sf0.001")
    first, second = _split(spark, root, "gml_member", 4, 5)
    inbox, state = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="state-")
    _arrive(_files(first), inbox)
    staging.stage_members_stream(spark, inbox, "*.parquet", state, max_files=1)
    _arrive(_files(second), inbox)
    got = staging.stage_members_stream(spark, inbox, "*.parquet", state, max_files=1)
    batch = extract.stage_extract_places_query(spark, root).select(*staging.STAGED_COLUMNS)
    assert _rows(got) == _rows(batch)


def test_cache_stream_equals_batch_dedupe(spark):
    root = sf_dir("sf0.1")
    first, second = _split(spark, root, "height_call", 4, 7)
    inbox, state = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="state-")
    store = spark.read.parquet(os.path.join(root, "elevation_sample.parquet"))
    _arrive(_files(first), inbox)
    cache.append_answers_stream(spark, inbox, "*.parquet", store, state, max_files=1)
    _arrive(_files(second), inbox)
    got = cache.append_answers_stream(spark, inbox, "*.parquet", store, state, max_files=1)
    expected = lookup.dedupe_height_replies_query(spark, root).join(store.select(*COORD), COORD, "left_anti") \
        .drop("answers")
    assert _rows(got.drop("sampled_at")) == _rows(expected)
    assert got.filter(F.col("sampled_at").isNull()).count() == 0

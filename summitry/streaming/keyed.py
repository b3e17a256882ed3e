"""Exactly-once keyed results from streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
value changed. Each batch is written to its own epoch folder (rewritten whole
when a batch is replayed after a restart), so the current result is the newest
epoch's row per key. The checkpoint keeps the source offsets and the state, so a
restart neither loses nor repeats input rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def write_epochs(stream: DataFrame, out_dir: str, checkpoint: str, mode: str = "update", name: str | None = None):
    """Start the stream; every batch lands in ``out_dir/epoch=<id>`` (idempotent on replay)."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"epoch={epoch_id}"))

    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    return w.trigger(availableNow=True).start()


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Current result: for each key, its row from the newest epoch that emitted it."""
    empty = spark.createDataFrame([], schema)
    try:
        df = spark.read.schema(f"{schema}, epoch long").parquet(out_dir)
    except AnalysisException as error:
        # No batch has been written yet; anything else that can't be read is an error.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    cols = empty.columns
    values = [c for c in cols if c not in keys]
    best = F.max_by(F.struct(*values), "epoch")
    return df.groupBy(*keys).agg(best.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_end(query) -> None:
    """Wait for an available-now stream to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def table_stream(spark: SparkSession, folder: str, pattern: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table: the Parquet files, or folders of them, in ``folder`` that match ``pattern``."""
    path = os.path.join(folder, pattern if "*" in pattern else f"{pattern}*")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)

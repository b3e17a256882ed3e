"""Session and shared-folder helpers.

Jobs never pick machine-local folders on their own: lineage is cut with
``DataFrame.checkpoint()`` into the folder named by ``spark.checkpoint.dir``,
and published tables go below a folder the caller names.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_local_shared: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "summitry", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, AQE with skew handling."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on for exact results on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Without it a local run gets a fresh folder,
    which it keeps; on a cluster that is an error, as executors share no local folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or _local_shared.get(sc.applicationId)
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = _local_shared[sc.applicationId] = tempfile.mkdtemp(prefix="summitry-shared-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "lineage"))
    return path


def new_location(spark: SparkSession, kind: str) -> str:
    """A folder that no earlier run used, below the shared folder."""
    return os.path.join(shared_dir(spark), kind, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_with_tasks(module_name: str) -> None:
    """Send a module's Python functions to executors by value.

    Functions used in pandas UDFs are otherwise pickled by reference, which
    needs the package installed on every executor.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])

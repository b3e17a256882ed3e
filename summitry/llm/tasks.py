"""Sending this package to the Python processes of the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

_sent: set[str] = set()
_kept: dict[tuple, Any] = {}


def send_package(spark: SparkSession) -> None:
    """Make the package importable in tasks, once per application, whether or not executors have it installed."""
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent))
    context.addPyFile(archive)
    _sent.add(context.applicationId)


def kept(key: tuple, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept in this Python process from task to task until another key is asked for.

    Processes outlive their stage, so the models of several stages would otherwise add up in an executor's memory.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def free_kept() -> None:
    """Give up what ``kept`` holds in this Python process, at the start of work that doesn't need it."""
    _kept.clear()


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each job's shuffle files as soon as it ends, for steps that are checkpointed or written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)

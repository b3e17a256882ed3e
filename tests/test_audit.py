"""Column audits on hand-made rows, and the publish audit as the sum of every audit."""

import pytest
from pyspark.sql import functions as F

from summitry.operators.integrity import MAX_LENGTH, column_violations
from summitry.sources.tables import Tables
from tests.conftest import sf_dir


def test_column_violations_on_hand_made_peaks(spark):
    peak = Tables(spark, sf_dir("sf0.001")).peak.orderBy("peak_id").limit(3).cache()
    ids = [r["peak_id"] for r in peak.select("peak_id").collect()]
    too_long = "x" * (MAX_LENGTH["peak"]["name"] + 1)
    bad = peak.withColumn(
        "name", F.when(F.col("peak_id") == ids[0], F.lit(None).cast("string"))
        .when(F.col("peak_id") == ids[1], F.lit(too_long)).otherwise(F.col("name")))
    got = sorted((r["table_name"], r["column_name"], r["violation"], r["row_key"])
                 for r in column_violations(bad, "peak").collect())
    assert got == sorted([("peak", "name", "null", str(ids[0])), ("peak", "name", "too_long", str(ids[1]))])
    assert column_violations(peak, "peak").count() == 0

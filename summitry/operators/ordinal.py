"""Dense 0-based ordinals over a total order, computed without a global window.

A single ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the sort key and the result is
made reliable with a checkpoint, so every later read sees the same partitions.
Each partition numbers its rows locally; a running total of the partition
sizes (one row per partition, so its size is bounded by the partition count)
is broadcast and added. The result depends only on the order, not on the
partitioning or on which executor ran a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summitry.session import cut_lineage


def with_ordinal(df: DataFrame, order_cols: list[str], name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely, otherwise ties are numbered in an
    unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols))
    local = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_mono", "_local", "_offset")
    )


def with_group_rank(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group in ``order_cols`` order.

    The global ordinal over (group, order) is range-partitioned, so a group holding
    a large share of all rows is spread over many tasks instead of one window
    partition. Each group's first ordinal is a pre-aggregated minimum joined back
    (one row per group; adaptive execution splits a hot group's side of the join).
    """
    keyed = df
    order_names = []
    for i, c in enumerate(order_cols):
        col_name = f"_o{i}"
        keyed = keyed.withColumn(col_name, c if not isinstance(c, str) else F.col(c))
        order_names.append(col_name)
    numbered = with_ordinal(keyed, list(group_cols) + order_names, "_ord")
    starts = numbered.groupBy(*group_cols).agg(F.min("_ord").alias("_start"))
    # NULL group values form one group, as in a window partition, so the join is null-safe.
    start_keys = [f"_g{i}" for i in range(len(group_cols))]
    starts = starts.select(*[F.col(c).alias(k) for c, k in zip(group_cols, start_keys)], "_start")
    same_group = [numbered[c].eqNullSafe(starts[k]) for c, k in zip(group_cols, start_keys)]
    return (
        numbered.join(starts, same_group)
        .withColumn(name, (F.col("_ord") - F.col("_start") + F.lit(1)).cast("long"))
        .drop("_ord", "_start", *start_keys, *order_names)
    )

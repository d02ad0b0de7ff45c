"""Consecutive numbering in a global order without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here the rows
are range-partitioned and sorted by Spark, each partition is counted, and a row's number
is the count of all earlier partitions plus its position in its own partition. Only the
per-partition counts (one row per partition) are combined in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerlens.session import checkpointed


def with_sequence(df: DataFrame, order: Sequence[Column | str], name: str = "seq",
                  start: int = 1) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in the order of ``order``.

    The order should be total (unique keys) for the numbers to be reproducible. The
    sorted, tagged rows are checkpointed, so the counts and the numbering read the same
    partitions even if an executor is lost and tasks rerun.
    """
    tagged = checkpointed(df.orderBy(*order)
                          .withColumn("_seq_pid", F.spark_partition_id())
                          .withColumn("_seq_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_seq_pid").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_seq_pid", F.coalesce(F.sum("_seq_n").over(before), F.lit(0))
                            .alias("_seq_off"))
    local = F.col("_seq_mid") - F.shiftleft(F.col("_seq_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_seq_pid")
            .withColumn(name, (F.col("_seq_off") + local + F.lit(start)).cast("long"))
            .drop("_seq_pid", "_seq_mid", "_seq_off"))


def max_id(df: DataFrame, column: str = "id") -> int:
    """The largest id of a table, 0 when it is empty (one number to the driver)."""
    return int(df.agg(F.max(column)).first()[0] or 0)


def with_new_ids(df: DataFrame, floor: int, order: Sequence[Column | str],
                 name: str = "id") -> DataFrame:
    """Distinct ids ``floor + 1``, ``floor + 2``, ... in the order of ``order``."""
    return with_sequence(df, order, name, floor + 1)

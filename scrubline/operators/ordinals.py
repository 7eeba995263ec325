"""Dense, gap-free row numbers in a global order without a single-task window.

``row_number() over (order by ...)`` with no partition moves every row into one
task.  Here the rows are range-partitioned on the order columns (balanced by
sampling, so even a hot value is split), numbered inside each partition, and
shifted by the row counts of all earlier partitions.  The per-partition counts
are one row per partition, so their running sum and the broadcast of the
offsets are bounded by the partition count, not by the data.

The numbered rows are checkpointed first: the counts and the numbering must
see exactly the same partitions, also when an executor is lost and a task runs
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.config import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def sequence_number(
    df: DataFrame,
    order: list[str],
    name: str = "seq_no",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (unique together)."""
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    numbered = local.join(F.broadcast(offsets), "_pid")
    value = F.col("_base") + F.col("_pos") + F.lit(start)
    return numbered.withColumn(name, value.cast("long")).drop("_pid", "_pos", "_base")

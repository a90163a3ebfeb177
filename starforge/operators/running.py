"""Running totals over an ordered sequence.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
``running_sum`` without partition keys instead range-partitions the rows by
the ordering, sums each range, turns the (few) range totals into offsets and
adds each range's offset to a running sum computed inside that range, so the
work is spread over all tasks however long the sequence is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.graph import ensure_checkpoint_dir


def running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all earlier rows of
    its partition in ``order_by`` order (ties broken by ``order_by`` only, so
    give a unique ordering)."""
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.sum(value).over(w).cast("bigint"))

    ensure_checkpoint_dir(df.sparkSession)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled anew each time a plan runs, so the rows are
    # stored with their range before anything refers to it.
    ranged = df.repartitionByRange(n, *order_by).withColumn("__range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("__range").agg(F.sum(value).alias("__total"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__range", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy("__range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    # One row per range: a bounded lookup, broadcast to every task.
    return (
        ranged.withColumn("__inner", F.coalesce(F.sum(value).over(inner), F.lit(0)))
        .join(F.broadcast(offsets), "__range")
        .withColumn(out, (F.col("__inner") + F.col("__offset")).cast("bigint"))
        .drop("__range", "__inner", "__offset")
    )

"""Gapless global row numbers without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window moves every row to a
single task. Instead the rows are range-partitioned on the order key, sorted
within each partition, and numbered locally; a prefix sum over the per-
partition counts (one row per partition, so its size is bounded by the
partition count) gives each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_gapless_index(df: DataFrame, order: list[Column | str], index_col: str = "row_number",
                       num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``index_col``: 1, 2, ... in the total order given by ``order``.

    Rows that tie on ``order`` get distinct consecutive numbers in an
    arbitrary but fixed order. The numbered partitions are checkpointed to the
    session's checkpoint folder, so the numbering is computed once and stays
    the same if executors are lost later.
    """
    n = _partitions(df, num_partitions)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    positioned = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per partition: bounded by n, so broadcasting it is safe.
    offsets = (
        positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_part", "_offset")
    )
    return (
        positioned.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(index_col, F.col("_offset") + local + F.lit(1))
        .drop("_pos", "_part", "_offset")
    )

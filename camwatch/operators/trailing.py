"""Trailing counts: per alarm, how many alarms of its camera fell in the W seconds before it.

A neighbour counts when ``0 < t - t' <= W`` (microsecond exact), so equal
times never count each other. The count is the difference of two running
counts over one ordered pass (rows before ``t`` minus rows before
``t - W``), which stays linear inside dense bursts where a sliding frame
would be re-aggregated row by row.

To keep a camera that raises a large share of alarms from landing in one
task, rows are split into (camera, time bucket) partitions with buckets at
least W wide; each bucket also sees, as context only, the previous bucket's
rows that lie within W of its lower edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camwatch.functions.numeric import micros_from_seconds
from camwatch.operators.events import with_bucket_context
from camwatch.operators.ordering import with_gapless_index

DEFAULT_BUCKET_SECONDS = 3_600  # one hour: a busy camera spans many tasks; context copies stay ~T/3600 of rows


def window_micros(window_seconds: float) -> int:
    if window_seconds is None or window_seconds < 0:
        raise ValueError("window_seconds must be >= 0")
    return micros_from_seconds(window_seconds)


def trailing_counts(alarms: DataFrame, window_seconds: float = 60.0, camera_col: str = "camera_id",
                    ts_col: str = "alarm_ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    count_col: str = "trailing_count") -> DataFrame:
    """Every input row with ``count_col``: same-camera rows at times in ``[t - W, t)``.

    Each repeated row is its own neighbour; W = 0 gives zeros.
    """
    w_us = window_micros(window_seconds)
    b_us = max(w_us + 1, micros_from_seconds(bucket_seconds), 1)
    # Each row in its bucket, plus a context copy in the next bucket when within W of the edge.
    pool = with_bucket_context(alarms.withColumn("_us", F.unix_micros(F.col(ts_col))), "_us", b_us, w_us)
    ordered = Window.partitionBy(camera_col, "_bucket").orderBy("_us")
    before_t = F.count(F.lit(1)).over(ordered.rangeBetween(Window.unboundedPreceding, -1))
    before_t_minus_w = F.count(F.lit(1)).over(ordered.rangeBetween(Window.unboundedPreceding, -(w_us + 1)))
    return (
        pool.withColumn(count_col, (before_t - before_t_minus_w).cast("long"))
        .where(F.col("_bucket") == F.col("_own_bucket"))
        .drop("_us", "_bucket", "_own_bucket")
    )


def recent_count_checksum(counts: DataFrame, order: Column | str, id_col: str = "alarm_id",
                          count_col: str = "trailing_count") -> DataFrame:
    """One row: ``rows_processed`` and ``checksum``, the sum over distinct ids of the count of each id's last row in ``order``."""
    order_c = F.col(order) if isinstance(order, str) else order
    per_id = counts.groupBy(id_col).agg(
        F.max_by(F.col(count_col), order_c).alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows_processed"),
        F.coalesce(F.sum("_kept"), F.lit(0)).cast("long").alias("checksum"),
    )


def first_rows(df: DataFrame, n: int | None, order: list[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows when ``n`` is None or 0), with ``row_index`` from 0."""
    if n is not None and n < 0:
        raise ValueError("row limit must be >= 0")
    numbered = with_gapless_index(df, order, index_col="_n")
    if n:
        numbered = numbered.where(F.col("_n") <= n)
    return numbered.withColumn("row_index", F.col("_n") - 1).drop("_n")

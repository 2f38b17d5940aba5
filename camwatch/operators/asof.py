"""As-of join: each row meets the latest earlier row of another table with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camwatch.functions.numeric import micros_from_seconds


def asof_join(rows: DataFrame, states: DataFrame, key: str, row_time: str, state_time: str,
              bucket_seconds: int = 3_600) -> DataFrame:
    """``rows`` with ``state``: the row of ``states`` of the same ``key`` whose time is the latest at or before theirs.

    ``state`` is a struct of all columns of ``states`` but the key, and NULL for rows with no earlier
    state or no time. Of states with equal times, the one with the greatest values wins. NULL keys match
    each other.

    A key may hold a large share of all rows, so both tables are cut into buckets of time. The state
    that is valid when a bucket begins comes from a summary with one row per key and bucket, and enters
    the bucket as a row of its own. Rows and states meet there in one sorted pass.
    """
    width = micros_from_seconds(bucket_seconds)

    def placed(df: DataFrame, time: str, row, state) -> DataFrame:
        us = F.unix_micros(time)
        return df.select(F.col(key).alias("_key"), F.floor(us / F.lit(width)).alias("_bucket"), us.alias("_us"),
                         row.alias("_row"), state.alias("_state"))

    values = [F.col(c) for c in states.columns if c != key]
    state = F.struct(F.unix_micros(state_time).alias("us"), F.struct(*values).alias("values"))
    row = F.struct(*rows.columns)
    dated = states.where(F.col(state_time).isNotNull())
    state_type, row_type = dated.select(state).schema[0].dataType, rows.select(row).schema[0].dataType
    both = placed(rows, row_time, row, F.lit(None).cast(state_type)).unionByName(
        placed(dated, state_time, F.lit(None).cast(row_type), state))

    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("_key", "_bucket").agg(F.max("_state").alias("_last"))
               .select("_key", "_bucket", F.max("_last").over(earlier).alias("_state")).where("_state is not null")
               .select("_key", "_bucket", (F.col("_bucket") * width).alias("_us"), F.lit(None).cast(row_type).alias("_row"),
                       "_state"))
    # The frame reaches to all rows of the same time, so a state counts at its own instant.
    until = Window.partitionBy("_key", "_bucket").orderBy("_us")
    met = both.unionByName(carried).withColumn("_state", F.when(F.col("_us").isNotNull(), F.max("_state").over(until)))
    return met.where("_row is not null").select("_row.*", F.col("_state.values").alias("state"))

"""The operators' queue: how many alarms wait to be acknowledged, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
MINUTE = 60_000_000


def waiting_times(alarms: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Per alarm that waits: ``since`` and ``until`` in microseconds, from its time to its first acknowledgement.

    Repeated alarm rows are copies and count once. Alarms without a disposition, or acknowledged at or
    before their own time, never wait.
    """
    raised = alarms.groupBy("alarm_id").agg(F.unix_micros(F.min("alarm_ts")).alias("since"))
    answered = dispositions.groupBy("alarm_id").agg(F.unix_micros(F.min("acknowledged_at")).alias("until"))
    return raised.join(answered, "alarm_id").where("until > since").select("since", "until")


def alarm_queue(alarms: DataFrame, dispositions: DataFrame) -> DataFrame:
    """One row per UTC hour in which some alarm waits: arrivals, most alarms waiting at once, and their mean.

    An alarm waits from its own time up to, but not including, its first acknowledgement. Each arrival
    and each acknowledgement is one step up or down. Steps are summed within minutes, minutes within
    hours, and hours one after the other, so a busy hour is shared by many tasks and only the last sum,
    of one row per hour, is done by one.
    """
    waits = waiting_times(alarms, dispositions)
    steps = waits.select(F.explode(F.array(
        F.struct(F.col("since").alias("us"), F.lit(1).alias("step"), F.lit(1).alias("arrived")),
        F.struct(F.col("until").alias("us"), F.lit(-1).alias("step"), F.lit(0).alias("arrived")))).alias("s")).select("s.*")
    # Each hour also gets a step of zero at its start, where alarms of earlier hours may still wait.
    hours = waits.agg(F.min(_start_of("since", HOUR)).alias("lo"), F.max(_start_of("until", HOUR)).alias("hi")).where(
        "lo is not null").select(F.explode(F.sequence("lo", "hi", F.lit(HOUR))).alias("us"), F.lit(0).alias("step"),
                                 F.lit(0).alias("arrived"))
    instants = (steps.unionByName(hours).groupBy("us").agg(F.sum("step").alias("step"), F.sum("arrived").alias("arrived"))
                .withColumn("hour", _start_of("us", HOUR)).withColumn("minute", _start_of("us", MINUTE)))

    level = F.sum("step").over(Window.partitionBy("hour", "minute").orderBy("us"))
    per_minute = instants.withColumn("level", level).groupBy("hour", "minute").agg(
        F.max("level").alias("peak"), F.sum("step").alias("step"), F.sum("arrived").alias("arrived"),
        F.sum(F.col("step") * (F.col("hour") + HOUR - F.col("us"))).alias("waited"))
    per_hour = per_minute.withColumn("before", _sum_before("minute", "hour")).groupBy("hour").agg(
        F.max(F.col("before") + F.col("peak")).alias("peak"), F.sum("step").alias("step"),
        F.sum("arrived").alias("arrived"), F.sum("waited").alias("waited"))
    return (per_hour.withColumn("before", _sum_before("hour"))
            .select(F.timestamp_micros("hour").alias("hour_start"), F.col("arrived").alias("arrived_count"),
                    (F.col("before") + F.col("peak")).alias("peak_waiting"),
                    ((F.col("before") * HOUR + F.col("waited")) / F.lit(float(HOUR))).alias("mean_waiting"))
            .where("peak_waiting > 0"))


def _start_of(us: str, length: int):
    return F.col(us) - F.pmod(F.col(us), F.lit(length))


def _sum_before(order: str, *keys: str):
    """The sum of all steps in earlier rows with the same ``keys``."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("step").over(earlier), F.lit(0))

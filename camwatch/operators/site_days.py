"""Daily figures per site, by the calendar day on the site's own clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camwatch.operators.dispositions import alarm_locations
from camwatch.operators.events import group_events
from camwatch.operators.reports import FALSE_ALARM, TRUE_ALARM

COUNTS = ["alarm_count", "incident_count", "true_alarm_count", "false_alarm_count", "dispatch_count"]


def known_zone(spark: SparkSession, zone: str) -> Column:
    """The time zone named in column ``zone``, or UTC where it holds no region name that Spark can convert by."""
    jvm = spark.sparkContext._jvm
    names = jvm.java.lang.String.join(",", jvm.java.time.ZoneId.getAvailableZoneIds())
    return F.when(F.array_contains(F.split(F.lit(names), ","), F.col(zone)), F.col(zone)).otherwise("UTC")


def site_daily(alarms: DataFrame, dispositions: DataFrame, cameras: DataFrame, sites: DataFrame,
               threshold_seconds: float = 60) -> DataFrame:
    """One row per site and local date with an alarm: alarms, incidents, operator outcomes and dispatches.

    Repeated alarm rows are copies and count once. An incident belongs to the date on which it starts, a
    disposition to that of its alarm; second dispositions count too. Alarms of a camera or site that is
    not listed are left out.
    """
    judged = dispositions.groupBy("alarm_id").agg(
        F.count_if(F.col("outcome") == TRUE_ALARM).alias("true_alarm_count"),
        F.count_if(F.col("outcome") == FALSE_ALARM).alias("false_alarm_count"),
        F.count("dispatched_at").alias("dispatch_count"))
    raised = alarm_locations(alarms).join(judged, "alarm_id", "left").select(
        "camera_id", F.col("alarm_ts").alias("at"), F.lit(1).alias("alarm_count"), *COUNTS[2:])
    incidents = group_events(alarms, threshold_seconds).select(
        "camera_id", F.col("start").alias("at"), F.lit(1).alias("incident_count"))
    located = cameras.select("camera_id", "site_id").join(
        sites.select("site_id", known_zone(sites.sparkSession, "timezone").alias("zone")), "site_id")
    daily = (raised.unionByName(incidents, allowMissingColumns=True).join(located, "camera_id")
             .groupBy("site_id", F.to_date(F.from_utc_timestamp("at", F.col("zone"))).alias("local_date"))
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]))
    return daily.join(sites.select("site_id", "customer_id", "site_name"), "site_id").select(
        "site_id", "local_date", "customer_id", "site_name", *COUNTS)

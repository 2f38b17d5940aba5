"""Incidents: events of a camera with their site, operator outcomes and first response times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camwatch.operators.asof import asof_join
from camwatch.operators.events import group_events

INCIDENT_COLUMNS = ["camera_id", "start", "end", "site_id", "customer_id", "alarm_count", "disposition_count",
                    "true_alarm_count", "false_alarm_count", "is_confirmed", "first_acknowledged_at",
                    "first_dispatched_at"]


def alarms_with_event(alarms: DataFrame, events: DataFrame) -> DataFrame:
    """``alarms`` with ``start``, the start of the event they belong to: their camera's latest start so far."""
    starts = events.select("camera_id", "start")
    return asof_join(alarms, starts, "camera_id", "alarm_ts", "start").withColumn("start", F.col("state.start")).drop("state")


def incident_outcomes(alarms: DataFrame, dispositions: DataFrame, cameras: DataFrame, sites: DataFrame,
                      threshold_seconds: float = 60) -> DataFrame:
    """One row per event: its alarms, how operators judged them, and when they first responded.

    A disposition belongs to the event of its alarm and counts once, however often the alarm row is
    repeated; second dispositions of an alarm count too. Outcomes compare as exact text. The first
    response times are the earliest recorded ones, clock skew included. Events of a camera or site
    that is not listed have no site and customer.
    """
    events = group_events(alarms, threshold_seconds).select("camera_id", "start", "end", "alarm_count").checkpoint()
    # Dealt by alarm_id once, for dropping repeated rows and for the join.
    members = (alarms_with_event(alarms.select("alarm_id", "camera_id", "alarm_ts"), events)
               .select("alarm_id", "camera_id", "start").repartition("alarm_id").distinct())
    outcomes = members.join(dispositions, "alarm_id").groupBy("camera_id", "start").agg(
        F.count("*").alias("disposition_count"),
        F.count_if(F.col("outcome") == "true_alarm").alias("true_alarm_count"),
        F.count_if(F.col("outcome") == "false_alarm").alias("false_alarm_count"),
        F.min("acknowledged_at").alias("first_acknowledged_at"),
        F.min("dispatched_at").alias("first_dispatched_at"))
    located = cameras.select("camera_id", "site_id").join(sites.select("site_id", "customer_id"), "site_id")
    counts = ["disposition_count", "true_alarm_count", "false_alarm_count"]
    return (events.join(outcomes, ["camera_id", "start"], "left").fillna(0, counts)
            .join(located, "camera_id", "left")
            .withColumn("is_confirmed", F.col("true_alarm_count") > 0)
            .select(*INCIDENT_COLUMNS))

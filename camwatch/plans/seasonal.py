"""Seasonal anomaly scoring job over the alarm feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from camwatch.operators import events as ev
from camwatch.operators.feed import type_feed
from camwatch.operators.seasonal import seasonal_scores
from camwatch.session import configure_session
from camwatch.sources.tables import read_table


def seasonal_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every camera's last 7 days of feed events against its 8-week weekday baseline."""
    configure_session(spark)
    alarms = type_feed(read_table(spark, data_dir, "alarm_feed"), on_error="fail").alarms
    events = ev.group_events(alarms, 60)
    return seasonal_scores(events, ev.feed_anchor(alarms)).orderBy("camera_id")

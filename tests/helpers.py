"""Small builders for hand-made test inputs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from camwatch.sources.tables import ALARM_FEED, ALARMS, CAMERAS, DISPOSITIONS, INGEST_REQUESTS, SITES

UTC = timezone.utc
BASE = datetime(2026, 6, 20, 12, 0, 0, tzinfo=UTC)


def at(seconds: float = 0, **delta) -> datetime:
    return BASE + timedelta(seconds=seconds, **delta)


def feed(spark, rows):
    """Feed rows (alarm_id, timestamp text, camera_id, alarm_type)."""
    return spark.createDataFrame(rows, ALARM_FEED)


def alarms(spark, rows):
    return spark.createDataFrame(rows, ALARMS)


def cameras(spark, rows):
    return spark.createDataFrame(rows, CAMERAS)


def sites(spark, rows):
    return spark.createDataFrame(rows, SITES)


def dispositions(spark, rows):
    return spark.createDataFrame(rows, DISPOSITIONS)


def requests(spark, bodies, start_id: int = 1):
    """Requests numbered from ``start_id`` with the given JSON bodies."""
    rows = [(start_id + i, at(3600 + i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, INGEST_REQUESTS)


def utc_rows(df, order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def micros(ts_col):
    return F.unix_micros(F.col(ts_col))

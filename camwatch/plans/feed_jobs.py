"""End-to-end jobs over the alarm CSV feed: event grouping with exports, and the trailing-count checksum."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from camwatch.functions.numeric import four_decimals
from camwatch.functions.timestamps import format_utc_iso
from camwatch.operators.events import (
    anomalous_cameras,
    camera_period_counts,
    feed_anchor,
    group_events,
    grouping_summary,
    number_events,
)
from camwatch.operators.feed import type_feed
from camwatch.operators.trailing import first_rows, recent_count_checksum, trailing_counts
from camwatch.session import configure_session
from camwatch.sources.csv_io import read_alarms_csv, write_csv

EVENTS_CSV_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("camera_id", StringType()),
    StructField("start", StringType()),
    StructField("end", StringType()),
    StructField("alarm_count", LongType()),
    StructField("alarm_types", StringType()),
])


def events_for_export(numbered_events: DataFrame) -> DataFrame:
    """Events as the events file holds them: ISO UTC times and comma-joined types."""
    return numbered_events.select(
        "event_id", "camera_id",
        format_utc_iso("start").alias("start"),
        format_utc_iso("end").alias("end"),
        "alarm_count",
        F.array_join("alarm_types", ",").alias("alarm_types"),
    )


def anomalies_for_export(anomalies: DataFrame) -> DataFrame:
    """Anomalies as text: integer counts, four-decimal rates and an empty field for a missing ratio."""
    return anomalies.select(
        "camera_id",
        F.col("prior_30d_events").cast("string").alias("prior_30d_events"),
        F.col("recent_7d_events").cast("string").alias("recent_7d_events"),
        four_decimals("prior_daily_rate").alias("prior_daily_rate"),
        four_decimals("recent_daily_rate").alias("recent_daily_rate"),
        F.coalesce(four_decimals("rate_ratio"), F.lit("")).alias("rate_ratio"),
        "reason",
    )


def write_events_csv(numbered_events: DataFrame, path: str) -> None:
    """Write events as the headed events CSV, in the order that ``number_events`` leaves them in."""
    write_csv(events_for_export(numbered_events), path)


def write_anomalies_csv(anomalies: DataFrame, path: str) -> None:
    """Write anomalous cameras as the headed anomalies CSV, in camera order."""
    write_csv(anomalies_for_export(anomalies), path, order_by=["camera_id"])


class GroupingRun(NamedTuple):
    events_path: str
    anomalies_path: str
    summary: DataFrame


def event_grouping_job(spark: SparkSession, feed_csv: str, out_dir: str,
                       threshold_seconds: float = 60) -> GroupingRun:
    """Read the alarm CSV, chain alarms into events, write the events and anomalies CSVs.

    Any timestamp without a zone fails the job. The events are computed once
    and checkpointed, since both outputs and the summary read them.
    """
    configure_session(spark)
    alarms = type_feed(read_alarms_csv(spark, feed_csv), on_error="fail").alarms
    events = group_events(alarms, threshold_seconds).checkpoint(eager=True)
    anomalies = anomalous_cameras(camera_period_counts(events, feed_anchor(events, "end")))
    events_path = f"{out_dir}/events"
    anomalies_path = f"{out_dir}/anomalies"
    write_events_csv(number_events(events), events_path)
    write_anomalies_csv(anomalies, anomalies_path)
    summary = grouping_summary(alarms, events, anomalies)
    return GroupingRun(events_path, anomalies_path, summary)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(header="true", escape='"').schema(EVENTS_CSV_SCHEMA).csv(path)


def trailing_count_job(spark: SparkSession, feed_csv: str, window_seconds: float = 60.0,
                       limit: int | None = None) -> DataFrame:
    """One row: rows processed and the checksum of trailing counts kept per alarm_id.

    Row order is the file's; with ``limit`` only the first ``limit`` rows are
    used (None or 0 means all). Where an alarm_id repeats, the last row in
    file order gives its count.
    """
    if window_seconds is None or window_seconds < 0:
        raise ValueError("window_seconds must be >= 0")
    configure_session(spark)
    feed = read_alarms_csv(spark, feed_csv, with_order=True)
    if limit:
        feed = first_rows(feed, limit, ["file_order"]).drop("row_index")
    alarms = type_feed(feed, on_error="fail", keep=("file_order",)).alarms
    counts = trailing_counts(alarms, window_seconds)
    return recent_count_checksum(counts, "file_order")

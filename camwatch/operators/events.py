"""Event grouping: chain each camera's alarms into events, number them, and flag rate changes.

Alarms of one camera chain into one event while each gap to the camera's
previous alarm is at most T; a larger gap starts a new event. A single camera
may raise a large share of all alarms, so the sort-and-sweep runs per
(camera, time bucket) rather than per camera: each bucket learns its
predecessor's last alarm time and last event start from a small per-bucket
summary, so no task ever holds a whole camera.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camwatch.functions.numeric import micros_from_seconds
from camwatch.functions.timestamps import format_utc_iso
from camwatch.operators.ordering import with_gapless_index

DAY_MICROS = 86_400_000_000
DEFAULT_BUCKET_SECONDS = 3_600  # one hour: a busy camera spans many tasks; context copies stay ~T/3600 of rows

EVENT_COLUMNS = ["camera_id", "start", "end", "alarm_count", "alarm_types"]


def _check_threshold(threshold_seconds: float) -> int:
    if threshold_seconds is None or threshold_seconds < 0:
        raise ValueError("threshold_seconds must be >= 0")
    return micros_from_seconds(threshold_seconds)


def with_bucket_context(rows: DataFrame, us_col: str, bucket_us: int, context_us: int) -> DataFrame:
    """Rows tagged with ``_own_bucket`` and ``_bucket``; a row within ``context_us`` of its
    bucket's upper edge appears a second time, in the next bucket, as context.

    The copy is made with ``explode`` from the one scan, so the input is read once.
    """
    own = F.floor(F.col(us_col) / F.lit(bucket_us)).cast("long")
    in_tail = F.col(us_col) >= (own + 1) * F.lit(bucket_us) - F.lit(context_us)
    return (rows.withColumn("_own_bucket", own)
            .withColumn("_bucket", F.explode(F.when(in_tail, F.array(own, own + 1)).otherwise(F.array(own)))))


def event_fragments(alarms: DataFrame, threshold_seconds: float = 60, camera_col: str = "camera_id",
                    ts_col: str = "alarm_ts", type_col: str = "alarm_type",
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pieces of events, one per (camera, bucket, event): first and last time, rows and type set.

    ``_start_us`` is the event's start when the event begins in this bucket
    and NULL for the piece that continues an event begun in an earlier
    bucket. A row starts an event when its gap to the previous row of its
    camera exceeds T (microsecond exact); the previous row is found in the
    bucket or among the copies of the previous bucket's last T microseconds.
    """
    t_us = _check_threshold(threshold_seconds)
    b_us = max(t_us + 1, micros_from_seconds(bucket_seconds), 1)
    rows = alarms.select(F.col(camera_col).alias("camera_id"), F.unix_micros(F.col(ts_col)).alias("_us"),
                         F.col(type_col).alias("_type"))
    tagged = with_bucket_context(rows, "_us", b_us, t_us)
    ordered = Window.partitionBy("camera_id", "_bucket").orderBy("_us")
    own = F.col("_bucket") == F.col("_own_bucket")
    prev = F.lag("_us").over(ordered)
    flagged = (
        tagged.withColumn("_start_here", F.when(own & (prev.isNull() | (F.col("_us") - prev > t_us)), F.col("_us")))
        .withColumn("_start_us", F.max("_start_here").over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(own)
    )
    return flagged.groupBy("camera_id", "_bucket", "_start_us").agg(
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.count(F.lit(1)).alias("_rows"),
        F.collect_set("_type").alias("_types"),
    )


def group_events(alarms: DataFrame, threshold_seconds: float = 60, camera_col: str = "camera_id",
                 ts_col: str = "alarm_ts", type_col: str = "alarm_type",
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per event: camera, start, end, alarm_count and the sorted distinct alarm types.

    ``end`` is the last alarm's time; every row counts, repeats included; types
    compare as exact text and sort in binary order. Pieces that continue an
    event from an earlier bucket take the latest start of the earlier buckets,
    found by a window over the per-bucket summary (one row per camera and
    bucket), so no task holds a whole camera. The pieces are checkpointed:
    they feed both the summary and the stitching, and are far smaller than
    the alarms whose sort produced them.
    """
    pieces = event_fragments(alarms, threshold_seconds, camera_col, ts_col, type_col,
                             bucket_seconds).checkpoint(eager=True)
    by_camera = Window.partitionBy("camera_id").orderBy("_bucket")
    carry = (
        pieces.groupBy("camera_id", "_bucket").agg(F.max("_start_us").alias("_last_start"))
        .withColumn("_carry", F.max("_last_start").over(by_camera.rowsBetween(Window.unboundedPreceding, -1)))
        .select("camera_id", "_bucket", "_carry")
    )
    return (
        pieces.join(carry, ["camera_id", "_bucket"])
        .groupBy("camera_id", F.coalesce("_start_us", "_carry").alias("_event_us"))
        .agg(
            F.max("_last_us").alias("_end_us"),
            F.sum("_rows").alias("alarm_count"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("_types")))).alias("alarm_types"),
        )
        .select(
            "camera_id",
            F.timestamp_micros("_event_us").alias("start"),
            F.timestamp_micros("_end_us").alias("end"),
            F.col("alarm_count").cast("long").alias("alarm_count"),
            "alarm_types",
        )
    )


def event_id_text(rank: Column) -> Column:
    """``EVT-`` and the rank zero-padded to at least six digits, never truncated."""
    return F.format_string("EVT-%06d", rank)


def number_events(events: DataFrame) -> DataFrame:
    """Add ``event_id`` EVT-000001, ... over all events in (camera_id, start) order, gapless."""
    numbered = with_gapless_index(events, ["camera_id", "start"], index_col="_rank")
    return numbered.withColumn("event_id", event_id_text(F.col("_rank"))).drop("_rank")


def feed_anchor(alarms: DataFrame, ts_col: str = "alarm_ts") -> DataFrame:
    """One row, ``anchor``: the latest alarm time in the input (NULL when empty)."""
    return alarms.agg(F.max(ts_col).alias("anchor"))


def camera_period_counts(events: DataFrame, anchor: DataFrame, recent_days: int = 7,
                         prior_days: int = 30) -> DataFrame:
    """Per camera, events starting in the recent period [A - 7d, A] and the prior one [A - 37d, A - 7d).

    ``anchor`` is a one-row frame with column ``anchor`` (see ``feed_anchor``);
    days are exact 24-hour spans. Cameras with no event in either period are absent.
    """
    a = F.unix_micros(F.col("anchor"))
    s = F.unix_micros(F.col("start"))
    recent_lo = a - F.lit(recent_days * DAY_MICROS)
    prior_lo = a - F.lit((recent_days + prior_days) * DAY_MICROS)
    placed = (
        events.select("camera_id", "start")
        .crossJoin(F.broadcast(anchor.select("anchor")))  # one row
        .where((s >= prior_lo) & (s <= a))
    )
    return (
        placed.groupBy("camera_id")
        .agg(
            F.count_if(s < recent_lo).alias("prior_30d_events"),
            F.count_if(s >= recent_lo).alias("recent_7d_events"),
        )
        .select("camera_id", "prior_30d_events", "recent_7d_events")
    )


ANOMALY_COLUMNS = [
    "camera_id", "prior_30d_events", "recent_7d_events", "prior_daily_rate",
    "recent_daily_rate", "rate_ratio", "reason",
]


def anomalous_cameras(counts: DataFrame, min_events: int = 5, high: float = 2.0, low: float = 0.5,
                      recent_days: int = 7, prior_days: int = 30) -> DataFrame:
    """Cameras whose recent daily event rate newly appeared, at least doubled, or at most halved.

    Rates are prior/30 and recent/7 in double precision and the ratio is
    recent rate over prior rate (NULL when there were no prior events).
    """
    p = F.col("prior_30d_events")
    r = F.col("recent_7d_events")
    prior_rate = p.cast("double") / F.lit(float(prior_days))
    recent_rate = r.cast("double") / F.lit(float(recent_days))
    rated = (
        counts.withColumn("prior_daily_rate", prior_rate)
        .withColumn("recent_daily_rate", recent_rate)
        .withColumn("rate_ratio", F.when(p > 0, F.col("recent_daily_rate") / F.col("prior_daily_rate")))
    )
    busy = (p >= min_events) | (r >= min_events)
    reason = (
        F.when((p == 0) & (r >= min_events), F.lit("new_spike"))
        .when((p > 0) & busy & (F.col("rate_ratio") >= high), F.lit("recent_rate_at_least_2x_prior"))
        .when((p > 0) & busy & (F.col("rate_ratio") <= low), F.lit("recent_rate_at_most_half_prior"))
    )
    return rated.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*ANOMALY_COLUMNS)


def grouping_summary(alarms: DataFrame, events: DataFrame, anomalies: DataFrame,
                     ts_col: str = "alarm_ts") -> DataFrame:
    """One row: alarms read, events written, anomalies written and the latest alarm time as UTC text."""
    a = alarms.agg(F.count(F.lit(1)).alias("alarms_read"), F.max(ts_col).alias("_max_ts"))
    e = events.agg(F.count(F.lit(1)).alias("events_written"))
    n = anomalies.agg(F.count(F.lit(1)).alias("anomalies_written"))
    return (
        a.crossJoin(e).crossJoin(n)  # three one-row aggregates
        .select(
            "alarms_read", "events_written", "anomalies_written",
            format_utc_iso("_max_ts").alias("max_timestamp_utc"),
        )
    )

"""Seasonal anomaly scoring: each camera's recent week against its own weekday baseline.

The fixed two-period rule compares a week with a flat 30-day average. Here
each camera's daily event counts over the baseline weeks give a mean and a
variance per weekday; the recent week's expected total is the sum of its
seven weekday means, and its band is that total plus or minus ``z``
standard deviations (weekday variances add; a Poisson floor keeps quiet
cameras from getting a zero-width band). A camera is flagged only when the
observed or expected total reaches ``min_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = [
    "camera_id", "baseline_days", "recent_7d_events", "expected_7d_events", "lower_band",
    "upper_band", "z_score", "direction", "is_anomalous",
]


def daily_event_counts(events: DataFrame, anchor: DataFrame, days: int) -> DataFrame:
    """Events per camera and UTC start date over the ``days`` dates ending at the anchor's date, zero-filled.

    The span starts no earlier than the first event of any camera: before it nothing was recorded.
    ``anchor`` is a one-row frame with column ``anchor``. Only cameras with
    at least one event in the span get rows.
    """
    recorded = events.agg(F.to_date(F.min("start")).alias("first"))  # one row
    bounds = (anchor.select(F.to_date("anchor").alias("hi")).crossJoin(recorded)
              .select("hi", F.greatest(F.date_sub("hi", days - 1), "first").alias("lo")))
    counted = (
        events.select("camera_id", F.to_date("start").alias("day"))
        .crossJoin(F.broadcast(bounds))  # one row
        .where((F.col("day") >= F.col("lo")) & (F.col("day") <= F.col("hi")))
        .groupBy("camera_id", "day").agg(F.count(F.lit(1)).alias("events"))
    )
    grid = (
        counted.select("camera_id").distinct()
        .crossJoin(F.broadcast(bounds))  # one row
        .select("camera_id", "hi", F.explode(F.sequence("lo", "hi")).alias("day"))
    )
    return (grid.join(counted, ["camera_id", "day"], "left")
            .select("camera_id", "day", "hi", F.coalesce("events", F.lit(0)).alias("events")))


def seasonal_scores(events: DataFrame, anchor: DataFrame, baseline_weeks: int = 8, z: float = 3.0,
                    min_events: int = 5, min_baseline_days: int = 14) -> DataFrame:
    """Per camera: recent 7-day events, expected events from weekday baselines, band, z-score and flag.

    ``baseline_days`` are the days really recorded before the recent week. With fewer than
    ``min_baseline_days`` a camera has no score: its z_score is null and its direction ``unscored``.
    """
    days = 7 * (baseline_weeks + 1)
    daily = daily_event_counts(events, anchor, days)
    recent_edge = F.date_sub("hi", 6)
    baseline = (
        daily.where(F.col("day") < recent_edge)
        .groupBy("camera_id", F.dayofweek("day").alias("dow"))
        .agg(F.avg("events").alias("mean"), F.var_pop("events").alias("var"), F.count(F.lit(1)).alias("n"))
    )
    recent = daily.where(F.col("day") >= recent_edge).select(
        "camera_id", F.dayofweek("day").alias("dow"), "events")
    per_camera = (
        recent.join(baseline, ["camera_id", "dow"], "left")
        .groupBy("camera_id")
        .agg(
            F.sum("events").cast("long").alias("recent_7d_events"),
            F.sum(F.coalesce("mean", F.lit(0.0))).alias("expected_7d_events"),
            F.sum(F.greatest(F.coalesce("var", F.lit(0.0)), F.coalesce("mean", F.lit(0.0)), F.lit(1.0))).alias("_var"),
            F.sum(F.coalesce("n", F.lit(0))).cast("long").alias("baseline_days"),
        )
    )
    sd = F.sqrt("_var")
    enough = F.col("baseline_days") >= min_baseline_days
    score = F.when(enough, (F.col("recent_7d_events") - F.col("expected_7d_events")) / sd)
    busy = F.greatest(F.col("recent_7d_events").cast("double"), F.col("expected_7d_events")) >= min_events
    return (
        per_camera.withColumn("lower_band", F.greatest(F.lit(0.0), F.col("expected_7d_events") - F.lit(z) * sd))
        .withColumn("upper_band", F.col("expected_7d_events") + F.lit(z) * sd)
        .withColumn("z_score", score)
        .withColumn("direction", F.when(~enough, F.lit("unscored")).when(F.col("z_score") > z, F.lit("above_band"))
                    .when(F.col("z_score") < -z, F.lit("below_band")).otherwise(F.lit("within_band")))
        .withColumn("is_anomalous", busy & F.col("direction").isin("above_band", "below_band"))
        .select(*SCORE_COLUMNS)
    )

"""Typing the alarm feed: zoned timestamp text to UTC instants, failing or quarantining bad rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camwatch.functions.timestamps import parse_zoned_timestamp, timestamp_error


class TypedFeed(NamedTuple):
    alarms: DataFrame
    quarantine: DataFrame | None


def type_feed(feed: DataFrame, on_error: str = "fail", keep: tuple[str, ...] = (),
              assume_utc: bool = False) -> TypedFeed:
    """Convert the feed's ``timestamp`` text into ``alarm_ts`` (UTC).

    ``on_error='fail'`` stops the job at the first row whose time has no zone
    or is not ISO-8601; ``'quarantine'`` leaves such rows out of ``alarms``
    and returns them, with their text and a reason, as ``quarantine``. Other
    columns keep their exact text. Extra columns named in ``keep`` are carried.
    With ``assume_utc`` a time without a zone is read as UTC instead of
    being an error (the lenient reading some exports need).
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    ts = parse_zoned_timestamp("timestamp")
    if assume_utc:
        ts = F.coalesce(ts, parse_zoned_timestamp(F.concat(F.col("timestamp"), F.lit("Z"))))
    parsed = feed.withColumn("alarm_ts", ts)
    out_cols = ["alarm_id", "camera_id", "alarm_ts", "alarm_type", *keep]
    if on_error == "fail":
        checked = parsed.withColumn(
            "alarm_ts",
            F.when(F.col("alarm_ts").isNotNull(), F.col("alarm_ts")).otherwise(
                F.raise_error(F.concat(
                    F.lit("alarm timestamp is not zoned ISO-8601: "),
                    F.coalesce(F.col("timestamp"), F.lit("NULL")),
                    F.lit(" (alarm_id "), F.coalesce(F.col("alarm_id"), F.lit("NULL")), F.lit(")"),
                )).cast("timestamp")
            ),
        )
        return TypedFeed(checked.select(*out_cols), None)
    good = parsed.where(F.col("alarm_ts").isNotNull()).select(*out_cols)
    bad = parsed.where(F.col("alarm_ts").isNull()).select(
        "alarm_id", "timestamp", "camera_id", "alarm_type", *keep,
        timestamp_error("timestamp", "alarm_ts").alias("reason"),
    )
    return TypedFeed(good, bad)

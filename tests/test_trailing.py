"""Trailing counts against a brute-force pair count, with bursts, ties and repeats."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from camwatch.operators.feed import type_feed
from camwatch.operators.trailing import recent_count_checksum, trailing_counts
from tests.helpers import alarms, at, feed
from tests.test_events import BOUNDARY_FEED


def brute_force(rows, w_us):
    out = []
    for i, (_, cam, ts) in enumerate(rows):
        out.append(sum(1 for (_, c2, t2) in rows if c2 == cam and 0 < (ts - t2) <= w_us))
    return out


def test_boundary_checksum(spark):
    typed = type_feed(feed(spark, BOUNDARY_FEED)).alarms
    counts = {r.alarm_id: r.trailing_count for r in trailing_counts(typed, 60).collect()}
    assert counts == {"a1": 0, "a2": 0, "a3": 2, "a4": 0, "a5": 0}


@pytest.mark.parametrize("window,bucket", [(60, 86_400), (60, 61), (2.5, 3), (0, 86_400), (0.0000015, 60)])
def test_matches_brute_force(spark, window, bucket):
    rng = random.Random(7)
    rows = []
    t = 0
    for i in range(400):
        t += rng.choice([0, 0, 1_000_000, 30_000_000, 60_000_000, 60_000_001, 59_999_999, 500_000_000, 1])
        rows.append((i, rng.choice([1, 1, 1, 2, 3]), t))
    base_us = int(at(0).timestamp()) * 1_000_000
    df = spark.createDataFrame([(i, c, base_us + us) for i, c, us in rows], "alarm_id long, camera_id long, us long")
    df = df.select("alarm_id", "camera_id", F.timestamp_micros("us").alias("alarm_ts"))
    got = {r.alarm_id: r.trailing_count for r in trailing_counts(df, window, bucket_seconds=bucket).collect()}
    from camwatch.functions.numeric import micros_from_seconds
    expected = brute_force(rows, micros_from_seconds(window))
    assert [got[i] for i in range(len(rows))] == expected


def test_repeated_rows_each_count_and_checksum_keeps_last(spark):
    df = alarms(spark, [(1, 1, at(0), "m"), (1, 1, at(0), "m"), (2, 1, at(10), "m"), (2, 1, at(70), "m")])
    counts = trailing_counts(df, 60).withColumn("order", F.unix_micros("alarm_ts"))
    got = sorted((r.alarm_id, r.trailing_count) for r in counts.collect())
    assert got == [(1, 0), (1, 0), (2, 1), (2, 2)]
    row = recent_count_checksum(counts, "order").first()
    assert (row.rows_processed, row.checksum) == (4, 1)


def test_negative_window_rejected(spark):
    with pytest.raises(ValueError):
        trailing_counts(alarms(spark, [(1, 1, at(0), "m")]), -1)

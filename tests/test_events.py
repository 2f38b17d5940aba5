"""Event grouping, numbering and the anomaly rule on hand-built inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from camwatch.operators.events import (
    anomalous_cameras,
    camera_period_counts,
    feed_anchor,
    group_events,
    grouping_summary,
    number_events,
)
from camwatch.operators.feed import type_feed
from camwatch.plans.feed_jobs import anomalies_for_export, events_for_export
from tests.helpers import alarms, at, feed

BOUNDARY_FEED = [
    ("a3", "2026-06-20T12:01:00Z", "CAM-1", "motion"),
    ("a5", "2026-06-20T12:00:30Z", "CAM-2", "vehicle"),
    ("a1", "2026-06-20T12:00:00Z", "CAM-1", "motion"),
    ("a4", "2026-06-20T12:02:00.000001Z", "CAM-1", "tamper"),
    ("a2", "2026-06-20T14:00:00+02:00", "CAM-1", "person"),
]


def test_chaining_example(spark):
    rows = alarms(spark, [(1, 1, at(0), "motion"), (2, 1, at(50), "motion"),
                          (3, 1, at(90), "person"), (4, 1, at(180), "motion")])
    got = group_events(rows, 60).orderBy("start").collect()
    assert [r.alarm_count for r in got] == [3, 1]


def test_boundaries_gap_exactly_t_joins_and_just_over_splits(spark):
    typed = type_feed(feed(spark, BOUNDARY_FEED)).alarms
    events = number_events(group_events(typed, 60))
    out = events_for_export(events).orderBy("event_id").collect()
    assert [tuple(r) for r in out] == [
        ("EVT-000001", "CAM-1", "2026-06-20T12:00:00Z", "2026-06-20T12:01:00Z", 3, "motion,person"),
        ("EVT-000002", "CAM-1", "2026-06-20T12:02:00.000001Z", "2026-06-20T12:02:00.000001Z", 1, "tamper"),
        ("EVT-000003", "CAM-2", "2026-06-20T12:00:30Z", "2026-06-20T12:00:30Z", 1, "vehicle"),
    ]


def test_zero_threshold_groups_only_equal_times_and_negative_is_rejected(spark):
    rows = alarms(spark, [(1, 1, at(0), "a"), (2, 1, at(0), "b"), (3, 1, at(0.000001), "a")])
    got = group_events(rows, 0).orderBy("start").collect()
    assert [r.alarm_count for r in got] == [2, 1]
    assert got[0].alarm_types == ["a", "b"]
    with pytest.raises(ValueError):
        group_events(rows, -1)


def test_chains_cross_bucket_edges(spark):
    # A chain of alarms 50 s apart across many one-minute buckets stays one event.
    rows = alarms(spark, [(i, 1, at(50 * i), "motion") for i in range(40)])
    got = group_events(rows, 60, bucket_seconds=60).collect()
    assert len(got) == 1 and got[0].alarm_count == 40
    # A 61 s gap that straddles a bucket edge still splits.
    rows = alarms(spark, [(1, 1, at(-30), "m"), (2, 1, at(31), "m"), (3, 1, at(200), "m")])
    assert group_events(rows, 60, bucket_seconds=60).count() == 3


def test_types_are_exact_text_sorted_in_binary_order(spark):
    rows = alarms(spark, [(1, 1, at(0), "person "), (2, 1, at(1), "Motion"), (3, 1, at(2), "motion"),
                          (4, 1, at(3), "motion")])
    got = group_events(rows, 60).collect()
    assert got[0].alarm_types == ["Motion", "motion", "person "]
    assert got[0].alarm_count == 4


def test_ids_are_gapless_across_partitions(spark):
    rows = alarms(spark, [(i, i % 7, at(1000 * i), "m") for i in range(300)])
    numbered = number_events(group_events(rows, 60)).collect()
    ids = sorted(int(r.event_id[4:]) for r in numbered)
    assert ids == list(range(1, 301))
    order = sorted(numbered, key=lambda r: (r.camera_id, r.start))
    assert [r.event_id for r in order] == [f"EVT-{i:06d}" for i in range(1, 301)]


def test_ids_past_six_digits_are_not_truncated(spark):
    from camwatch.operators.events import event_id_text
    got = spark.range(1).select(event_id_text(F.lit(1234567)).alias("x")).first().x
    assert got == "EVT-1234567"


def _counts(spark, pairs):
    return spark.createDataFrame(
        [(f"CAM-{i}", p, r) for i, (p, r) in enumerate(pairs)],
        "camera_id string, prior_30d_events long, recent_7d_events long")


def test_anomaly_rule_and_export(spark):
    flagged = [(0, 5), (15, 7), (60, 7), (5, 0), (960, 7)]
    quiet = [(0, 4), (4, 0), (1, 4), (30, 7)]
    out = anomalous_cameras(_counts(spark, flagged + quiet))
    text = {r.camera_id: r for r in anomalies_for_export(out).collect()}
    assert set(text) == {f"CAM-{i}" for i in range(5)}
    assert text["CAM-0"].rate_ratio == "" and text["CAM-0"].reason == "new_spike"
    assert (text["CAM-1"].rate_ratio, text["CAM-1"].reason) == ("2.0000", "recent_rate_at_least_2x_prior")
    assert (text["CAM-2"].rate_ratio, text["CAM-2"].reason) == ("0.5000", "recent_rate_at_most_half_prior")
    assert text["CAM-3"].rate_ratio == "0.0000"
    assert text["CAM-4"].rate_ratio == "0.0312"
    assert text["CAM-4"].prior_daily_rate == "32.0000"


def test_period_edges(spark):
    anchor = spark.createDataFrame([(at(0),)], "anchor timestamp")
    events = spark.createDataFrame(
        [("c", at(0, days=-7)), ("c", at(0, days=-37)), ("c", at(-0.000001, days=-37)), ("c", at(0))],
        "camera_id string, start timestamp")
    row = camera_period_counts(events, anchor).first()
    assert (row.prior_30d_events, row.recent_7d_events) == (1, 2)


def test_fail_mode_stops_on_naive_time_and_quarantine_keeps_it(spark):
    rows = feed(spark, [("x", "2026-06-20T12:00:00", "CAM-1", "m"), ("y", "2026-06-20T12:00Z", "CAM-1", "m"),
                        ("z", "2026-06-20", "CAM-1", "m")])
    with pytest.raises(Exception, match="not zoned"):
        type_feed(rows, on_error="fail").alarms.collect()
    typed = type_feed(rows, on_error="quarantine")
    assert [r.alarm_id for r in typed.alarms.collect()] == ["y"]
    reasons = {r.alarm_id: r.reason for r in typed.quarantine.collect()}
    assert reasons == {"x": "missing_zone", "z": "malformed"}


def test_offsets_give_the_same_instant(spark):
    rows = feed(spark, [("a", "2026-06-20T12:00:00Z", "c", "m"), ("b", "2026-06-20T14:00:00+02:00", "c", "m"),
                        ("c", "2026-06-20T06:30:00.000-05:30", "c", "m")])
    got = {r.alarm_ts for r in type_feed(rows).alarms.collect()}
    assert len(got) == 1


def test_summary_row(spark):
    typed = type_feed(feed(spark, BOUNDARY_FEED)).alarms
    events = group_events(typed, 60)
    anomalies = anomalous_cameras(camera_period_counts(events, feed_anchor(typed)))
    row = grouping_summary(typed, events, anomalies).first()
    assert tuple(row) == (5, 3, 0, "2026-06-20T12:02:00.000001Z")
    empty = typed.limit(0)
    e0 = group_events(empty, 60)
    row = grouping_summary(empty, e0, anomalous_cameras(camera_period_counts(e0, feed_anchor(empty)))).first()
    assert tuple(row) == (0, 0, 0, None)


def test_assume_utc_reads_naive_times_as_utc(spark):
    rows = feed(spark, [("x", "2026-06-20T12:00:00", "CAM-1", "m"), ("y", "2026-06-20T12:00:00Z", "CAM-1", "m"),
                        ("z", "2026-06-20", "CAM-1", "m")])
    typed = type_feed(rows, on_error="quarantine", assume_utc=True)
    got = {r.alarm_id: r.alarm_ts for r in typed.alarms.collect()}
    assert set(got) == {"x", "y"} and got["x"] == got["y"]
    assert [r.alarm_id for r in typed.quarantine.collect()] == ["z"]


def test_csv_exports_round_trip(spark, scratch):
    from camwatch.plans.feed_jobs import read_events_csv, write_anomalies_csv, write_events_csv
    typed = type_feed(feed(spark, BOUNDARY_FEED)).alarms
    write_events_csv(number_events(group_events(typed, 60)), f"{scratch}/events")
    back = [tuple(r) for r in read_events_csv(spark, f"{scratch}/events").orderBy("event_id").collect()]
    assert back[0] == ("EVT-000001", "CAM-1", "2026-06-20T12:00:00Z", "2026-06-20T12:01:00Z", 3, "motion,person")
    raw = b"".join(open(p, "rb").read() for p in sorted(__import__("glob").glob(f"{scratch}/events/part-*")))
    assert b'"motion,person"\r\n' in raw
    ids = [line.split(b",")[0] for line in raw.splitlines() if line.startswith(b"EVT-")]
    assert len(ids) == len(back) and ids == sorted(ids)  # the parts are in event order
    counts = spark.createDataFrame([("CAM-1", 0, 5)], "camera_id string, prior_30d_events long, recent_7d_events long")
    write_anomalies_csv(anomalous_cameras(counts), f"{scratch}/anomalies")
    text = b"".join(open(p, "rb").read() for p in sorted(__import__("glob").glob(f"{scratch}/anomalies/part-*")))
    assert text == (b"camera_id,prior_30d_events,recent_7d_events,prior_daily_rate,recent_daily_rate,rate_ratio,reason\r\n"
                    b"CAM-1,0,5,0.0000,0.7143,,new_spike\r\n")

"""Invariants on the shared tables: totals, independence from order and partitioning, retention months."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from camwatch.compare import diff_rows
from camwatch.operators import dispositions as disp
from camwatch.operators import events as ev
from camwatch.operators.trailing import trailing_counts
from camwatch.sources.tables import read_table


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _same(a, b):
    only_a, only_b = diff_rows(_rows(a), _rows(b), a.columns)
    assert not only_a and not only_b


def test_event_totals_and_gaps(spark, data_root):
    alarms = read_table(spark, f"{data_root}/odd", "alarms")
    events = ev.group_events(alarms, 60)
    assert events.agg(F.sum("alarm_count")).first()[0] == alarms.count()
    # A camera's events never overlap and are more than T apart.
    from pyspark.sql import Window
    w = Window.partitionBy("camera_id").orderBy("start")
    gaps = events.withColumn("_prev_end", F.lag("end").over(w)).where(F.col("_prev_end").isNotNull())
    assert gaps.where(F.unix_micros("start") - F.unix_micros("_prev_end") <= 60_000_000).count() == 0


def test_results_ignore_order_partitioning_and_bucket_width(spark, data_root):
    alarms = read_table(spark, f"{data_root}/sf0.001", "alarms")
    shuffled = alarms.repartition(7, F.rand(5)).sortWithinPartitions(F.rand(9))
    _same(ev.group_events(alarms, 60), ev.group_events(shuffled, 60, bucket_seconds=120))
    _same(ev.group_events(alarms, 60), ev.group_events(alarms, 60, bucket_seconds=86_400))
    _same(trailing_counts(alarms, 60), trailing_counts(shuffled, 60, bucket_seconds=61))


def test_retention_keeps_as_of_month_and_23_before():
    assert disp.first_kept_month(datetime(2026, 6, 15, tzinfo=timezone.utc)) == date(2024, 7, 1)
    assert disp.first_kept_month("2026-09-10T00:00:00Z") == date(2024, 10, 1)
    assert disp.first_kept_month("2026-01-01T00:30:00+01:00") == date(2024, 1, 1)

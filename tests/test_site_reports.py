"""The operators' queue against a count at every instant, and daily site figures on hand cases."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from camwatch.operators.alarm_queue import alarm_queue
from camwatch.operators.site_days import site_daily
from tests.helpers import alarms, at, cameras, dispositions, sites


def test_queue_equals_a_count_at_every_instant(spark):
    draw = random.Random(5)
    waits = [(i, s := draw.randrange(0, 30_000, 60), s + draw.choice([-5, 0, 1, 60, 600, 9_000])) for i in range(150)]
    waits.append((150, 60_000, 70_000))  # hours in which only an earlier alarm waits
    raised = [(i, 7, at(s), "motion") for i, s, _ in waits] + [(0, 7, at(waits[0][1]), "motion"), (999, 7, at(0), "motion")]
    judged = [(i, i, "ignored", 1, at(e), None) for i, _, e in waits] + [(1000, 3, "ignored", 1, at(10**6), None)]
    found = {r.h: (r.arrived_count, r.peak_waiting, round(r.mean_waiting * 3600)) for r in alarm_queue(
        alarms(spark, raised), dispositions(spark, judged)).withColumn("h", F.unix_seconds("hour_start")).collect()}
    zero, expected = int(at(0).timestamp()), {}
    for hour in range(0, 90_000, 3600):
        here = [(s, e) for _, s, e in waits if max(s, hour) < min(e, hour + 3600)]
        if here:
            peak = max(sum(s <= t < e for s, e in here) for t in range(hour, hour + 3600))
            expected[zero + hour] = (sum(s >= hour for s, _ in here), peak,
                                     sum(min(e, hour + 3600) - max(s, hour) for s, e in here))
    assert found == expected
    assert alarm_queue(alarms(spark, []), dispositions(spark, [])).count() == 0


def test_days_follow_the_site_clock(spark):
    def utc(*parts):
        return datetime(*parts, tzinfo=timezone.utc)

    # New York is four hours behind UTC in summer and five in winter.
    raised = [(1, 1, utc(2026, 7, 2, 3, 59, 30), "motion"), (1, 1, utc(2026, 7, 2, 3, 59, 30), "motion"),
              (2, 1, utc(2026, 7, 2, 4, 0, 10), "motion"), (3, 1, utc(2026, 1, 2, 4, 30), "motion"),
              (4, 2, utc(2026, 7, 2, 3, 0), "motion"), (5, 3, utc(2026, 7, 2, 3, 0), "motion"), (6, 4, utc(2026, 7, 2), "motion")]
    judged = [(1, 2, "true_alarm", 1, at(0), at(0)), (2, 2, "false_alarm", 1, at(0), None), (3, 1, "Ignored", 1, at(0), at(0))]
    found = site_daily(alarms(spark, raised), dispositions(spark, judged),
                       cameras(spark, [(1, 1, "a", "active", None), (2, 2, "b", "active", None), (3, 3, "c", "active", None),
                                       (4, 99, "d", "active", None)]),
                       sites(spark, [(1, 10, "c", "s1", "r", "America/New_York"), (2, 10, "c", "s2", "r", "+09:00"),
                                     (3, 11, "d", "s3", "r", "no zone")]))
    assert sorted(map(tuple, found.collect())) == [
        (1, date(2026, 1, 1), 10, "s1", 1, 1, 0, 0, 0), (1, date(2026, 7, 1), 10, "s1", 1, 1, 0, 0, 1),
        (1, date(2026, 7, 2), 10, "s1", 1, 0, 1, 1, 1), (2, date(2026, 7, 2), 10, "s2", 1, 1, 0, 0, 0),
        (3, date(2026, 7, 2), 11, "s3", 1, 1, 0, 0, 0)]

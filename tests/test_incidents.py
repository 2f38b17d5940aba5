"""As-of join against a scan of all states, and incidents on hand cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from camwatch.operators.asof import asof_join
from camwatch.operators.incidents import incident_outcomes
from tests.helpers import alarms, at, cameras, dispositions, sites


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3_600])
def test_asof_join_equals_a_scan(spark, bucket_seconds):
    draw = random.Random(bucket_seconds)
    keys = ["busy"] * 6 + ["quiet", None, "no states"]
    rows = [(i, draw.choice(keys), at(draw.randint(-50, 20_000) / 2)) for i in range(400)] + [(400, "busy", None)]
    states = [(draw.choice(keys[:-1]), at(draw.randint(0, 20_000) / 2), draw.randint(0, 9)) for _ in range(80)]
    # States of one instant: the greatest values hold.
    states += [("busy", at(5_000), 3), ("busy", at(5_000), 7), ("busy", at(5_000), None), ("busy", None, 1)]

    def latest(key, time):
        past = [(t, v if v is not None else -1) for k, t, v in states if k == key and t and time and t <= time]
        return max(past) if past else (None, None)

    joined = asof_join(spark.createDataFrame(rows, "id int, k string, t timestamp"),
                       spark.createDataFrame(states, "k string, since timestamp, v int"), "k", "t", "since", bucket_seconds)
    got = {r.id: (r.us, -1 if r.us is not None and r.v is None else r.v)
           for r in joined.select("id", F.unix_micros("state.since").alias("us"), "state.v").collect()}
    assert got == {i: (t and round(t.timestamp() * 1e6), v) for i, k, time in rows for t, v in [latest(k, time)]}


def test_a_busy_camera_spans_many_groups(spark):
    rows = spark.range(1000).select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 600).alias("t"))
    plan = asof_join(rows, rows.withColumnRenamed("t", "since"), "k", "t", "since")._jdf.queryExecution().toString()
    assert "hashpartitioning(_key" in plan and "_bucket" in plan.split("hashpartitioning(_key")[1][:40]


def test_incidents(spark):
    raised = [(1, 7, at(0), "person"), (1, 7, at(0), "person"), (2, 7, at(60), "motion"), (3, 7, at(120.000001), "motion"),
              (4, 8, at(0), "motion"), (5, 9, at(0), "motion")]
    judged = [(1, 1, "true_alarm", 5, at(30), None), (2, 1, "True_Alarm", 5, at(20), at(25)), (3, 2, "false_alarm", 5, at(90), at(95)),
              (4, 3, "false_alarm", 5, at(110), None), (5, 99, "true_alarm", 5, at(0), at(0))]
    found = incident_outcomes(alarms(spark, raised), dispositions(spark, judged),
                              cameras(spark, [(7, 1, "a", "active", None), (8, 2, "b", "active", None)]),
                              sites(spark, [(1, 100, "c", "s", "r", "UTC")]))
    wanted = ["camera_id", "site_id", "customer_id", "alarm_count", "disposition_count", "true_alarm_count",
              "false_alarm_count", "is_confirmed"]
    assert [tuple(r) for r in found.orderBy("camera_id", "start").select(*wanted).collect()] == [
        (7, 1, 100, 3, 3, 1, 1, True), (7, 1, 100, 1, 1, 0, 1, False), (8, None, None, 1, 0, 0, 0, False),
        (9, None, None, 1, 0, 0, 0, False)]
    first = found.where("camera_id = 7").orderBy("start").select(
        F.unix_seconds("first_acknowledged_at"), F.unix_seconds("first_dispatched_at")).first()
    assert tuple(first) == (int(at(20).timestamp()), int(at(25).timestamp()))

"""Seasonal scoring against a plain pandas computation of the same baseline and band."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pandas as pd

from camwatch.operators.seasonal import seasonal_scores


def _model(events: pd.DataFrame, anchor: datetime, weeks: int = 8, z: float = 3.0, min_events: int = 5):
    hi = anchor.date()
    lo = hi - timedelta(days=7 * (weeks + 1) - 1)
    recent_lo = hi - timedelta(days=6)
    days = [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]
    events = events.assign(day=events.start.dt.date)
    events = events[(events.day >= lo) & (events.day <= hi)]
    out = {}
    for cam, grp in events.groupby("camera_id"):
        counts = grp.groupby("day").size().to_dict()
        daily = [(d, counts.get(d, 0)) for d in days]
        base = {}
        for d, n in daily:
            if d < recent_lo:
                base.setdefault(d.isoweekday(), []).append(n)
        recent = [(d, n) for d, n in daily if d >= recent_lo]
        observed = sum(n for _, n in recent)
        expected = 0.0
        var = 0.0
        for d, _ in recent:
            vals = base.get(d.isoweekday(), [])
            mean = sum(vals) / len(vals) if vals else 0.0
            v = sum((x - mean) ** 2 for x in vals) / len(vals) if vals else 0.0
            expected += mean
            var += max(v, mean, 1.0)
        sd = math.sqrt(var)
        score = (observed - expected) / sd
        direction = "above_band" if score > z else "below_band" if score < -z else "within_band"
        out[cam] = (observed, expected, max(0.0, expected - z * sd), expected + z * sd, score, direction,
                    max(observed, expected) >= min_events and direction != "within_band")
    return out


def test_scores_match_model(spark):
    rng = random.Random(3)
    anchor = datetime(2026, 6, 28, 18, 0)
    rows = []
    for cam in ["steady", "spiking", "weekend", "new"]:
        for day in range(63):
            when = anchor - timedelta(days=day)
            n = {"steady": 3, "spiking": 2 if day >= 7 else 15, "weekend": 6 if when.isoweekday() >= 6 else 1,
                 "new": 0 if day >= 7 else 4}[cam]
            n = max(0, n + rng.choice([-1, 0, 0, 1]))
            for k in range(n):
                rows.append((cam, when.replace(hour=0) + timedelta(minutes=10 * k)))
    events = pd.DataFrame(rows, columns=["camera_id", "start"])
    sdf = spark.createDataFrame(events)
    anchor_df = spark.createDataFrame([(anchor,)], "anchor timestamp")
    got = {r.camera_id: r for r in seasonal_scores(sdf, anchor_df).collect()}
    expected = _model(events, anchor)
    assert set(got) == set(expected)
    for cam, (obs, exp, lo, hi, score, direction, flag) in expected.items():
        r = got[cam]
        assert r.recent_7d_events == obs
        assert math.isclose(r.expected_7d_events, exp, abs_tol=1e-9)
        assert math.isclose(r.lower_band, lo, abs_tol=1e-9) and math.isclose(r.upper_band, hi, abs_tol=1e-9)
        assert math.isclose(r.z_score, score, abs_tol=1e-9)
        assert (r.direction, r.is_anomalous) == (direction, flag), cam
    assert got["spiking"].is_anomalous and got["spiking"].direction == "above_band"
    assert not got["steady"].is_anomalous


def test_baseline_covers_recorded_days_only(spark):
    """37 recorded days: a steady camera stays unflagged, a tripled one is flagged, and too short a record scores none."""
    anchor = datetime(2026, 6, 14, 23, 0)
    rows = [(cam, anchor - timedelta(days=day, minutes=k)) for day in range(37) for cam in ("steady", "tripled")
            for k in range(6 if cam == "tripled" and day < 7 else 2)]
    anchors = spark.createDataFrame([(anchor,)], "anchor timestamp")
    found = {r.camera_id: r for r in seasonal_scores(spark.createDataFrame(rows, "camera_id string, start timestamp"), anchors).collect()}
    assert {c: (r.baseline_days == 30, r.direction, r.is_anomalous) for c, r in found.items()} == {
        "steady": (True, "within_band", False), "tripled": (True, "above_band", True)}
    assert found["steady"].expected_7d_events == 14
    short = [r for r in rows if r[1] > anchor - timedelta(days=12)]
    scores = seasonal_scores(spark.createDataFrame(short, "camera_id string, start timestamp"), anchors).collect()
    assert {(r.direction, r.is_anomalous, r.z_score) for r in scores} == {("unscored", False, None)}

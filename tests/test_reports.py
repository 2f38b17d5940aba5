"""Report boundaries: week-over-week ties, percentiles, confirmation window, zero-filled summaries."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from camwatch.operators import reports
from tests.helpers import alarms, at, cameras, dispositions, sites


def _rolling(spark, pairs):
    """Rolling rows for one camera: seven zero days, then (previous), six zero days, (current)."""
    rows = []
    d0 = date(2026, 6, 1)
    for i, (f, n) in enumerate(pairs):
        rows.append((1, "cam", d0 + timedelta(days=i), f, n, None))
    return spark.createDataFrame(rows, "camera_id long, camera_name string, alarm_date date, "
                                       "rolling_false_alarms_7d long, rolling_dispositions_7d long, "
                                       "false_alarm_rate_7d double")


def test_week_over_week_exact_ties(spark):
    cases = [((1, 4), (2, 4), 1.0, True), ((4, 4), (1, 4), -0.75, True), ((2, 4), (3, 4), 0.5, False),
             ((1, 3), (1, 2), 0.5, False), ((0, 4), (3, 4), None, False)]
    for prev, cur, change, flag in cases:
        seq = [prev] + [(0, 0)] * 6 + [cur]
        out = reports.week_over_week_change(_rolling(spark, seq)).orderBy("alarm_date").collect()
        last = out[-1]
        assert last.week_over_week_change == change, (prev, cur)
        assert last.is_week_over_week_change_gt_50pct is flag, (prev, cur)
    # A window without dispositions gives no row.
    out = reports.week_over_week_change(_rolling(spark, [(1, 4)] + [(0, 0)] * 7)).collect()
    assert len(out) == 1


def test_rate_rounds_halves_away_from_zero(spark):
    from camwatch.functions.numeric import round_ratio_half_away
    row = spark.range(1).select(
        round_ratio_half_away(F.lit(1), F.lit(8), 2).alias("a"),     # 0.125 -> 0.13
        round_ratio_half_away(F.lit(-1), F.lit(8), 2).alias("b"),    # -0.125 -> -0.13
        round_ratio_half_away(F.lit(1), F.lit(3), 4).alias("c"),
        round_ratio_half_away(F.lit(1), F.lit(0), 4).alias("d")).first()
    assert tuple(row) == (0.13, -0.13, 0.3333, None)


def _star(spark):
    s = sites(spark, [(1, 10, "Acme", "HQ", "north", "UTC"), (2, 20, "Beta", "Yard", "south", "UTC")])
    c = cameras(spark, [(100, 1, "gate", "active", date(2023, 1, 1)), (200, 2, "dock", "active", date(2023, 1, 1)),
                        (300, 2, "idle", "inactive", date(2023, 1, 1))])
    return s, c


def test_dispatch_percentiles(spark):
    s, c = _star(spark)
    a = alarms(spark, [(i, 100, at(i), "m") for i in range(1, 5)] + [(9, 200, at(9), "m")])
    ack = at(100)
    d = dispositions(spark, [
        (1, 1, "true_alarm", 1, ack, at(95)), (2, 2, "true_alarm", 1, ack, at(110)),
        (3, 3, "false_alarm", 1, ack, at(120)), (4, 4, "true_alarm", 1, ack, at(140)),
        (9, 9, "true_alarm", 1, ack, at(95)),
    ])
    out = {r.customer_id: r for r in reports.dispatch_percentiles(d, a, c, s).collect()}
    r10 = out[10]
    assert (r10.dispatched_alarm_count, r10.valid_dispatch_count, r10.invalid_negative_dispatch_count) == (4, 3, 1)
    assert (r10.p50_dispatch_seconds, r10.p95_dispatch_seconds) == (20.0, 38.0)
    r20 = out[20]
    assert (r20.dispatched_alarm_count, r20.valid_dispatch_count, r20.invalid_negative_dispatch_count) == (1, 0, 1)
    assert r20.p50_dispatch_seconds is None and r20.p95_dispatch_seconds is None
    approx = {r.customer_id: r for r in reports.approx_dispatch_percentiles(d, a, c, s).collect()}
    assert approx[10].p50_dispatch_seconds in (10.0, 20.0, 40.0)
    assert approx[20].p95_dispatch_seconds is None


def test_unconfirmed_window_is_closed(spark):
    s, c = _star(spark)
    latest = at(0)
    for offset, listed in ((0.0, False), (-0.000001, True)):
        a = alarms(spark, [(1, 100, latest, "m"), (2, 100, at(offset, days=-14), "m")])
        d = dispositions(spark, [(1, 2, "true_alarm", 1, latest, None)])
        p = spark.createDataFrame([(1, 1, "m", None, "v1", latest)],
                                  "prediction_id long, alarm_id long, predicted_class string, "
                                  "confidence decimal(4,3), model_version string, predicted_at timestamp")
        got = [r.camera_id for r in reports.cameras_without_confirmed(p, a, d, c, s).collect()]
        assert got == ([100] if listed else [])


def test_summary_lists_cameras_without_alarms(spark):
    s, c = _star(spark)
    a = alarms(spark, [(1, 100, at(0), "m"), (1, 100, at(0), "m"), (2, 200, at(5), "m")])
    d = dispositions(spark, [(1, 1, "false_alarm", 1, at(1), None), (2, 1, "ignored", 1, at(1), None)])
    got = [tuple(r) for r in reports.camera_alarm_summary(c, a, d, at(-10), at(10)).collect()]
    assert got == [(100, "gate", 4, 2), (200, "dock", 1, 0), (300, "idle", 0, 0)]
    since = [tuple(r) for r in reports.camera_alarm_summary_since(c, a, d, at(-10)).collect()]
    assert since == [(100, "gate", 2, 2), (200, "dock", 1, 0), (300, "idle", 0, 0)]


def test_grid_is_cameras_times_days(spark):
    s, c = _star(spark)
    a = alarms(spark, [(1, 100, at(0), "m"), (2, 999, at(0, days=3), "m")])
    d = dispositions(spark, [(1, 1, "false_alarm", 1, at(1), None)])
    grid = reports.daily_disposition_grid(a, d, c)
    assert grid.count() == 3 * 4
    assert grid.agg(F.sum("disposition_count")).first()[0] == 1


def test_approx_percentiles_within_one_percent_rank(spark, data_root):
    import math
    from camwatch.sources.tables import load_tables
    t = load_tables(spark, f"{data_root}/sf0.01")
    times = reports.dispatch_times(t["dispositions"], t["alarms"], t["cameras"], t["sites"]).collect()
    values = {}
    for r in times:
        if r.dispatch_us >= 0:
            values.setdefault(r.customer_id, []).append(r.dispatch_us / 1e6)
    got = {r.customer_id: r for r in reports.approx_dispatch_percentiles(
        t["dispositions"], t["alarms"], t["cameras"], t["sites"]).collect()}
    assert set(values) <= set(got)
    for cust, vals in values.items():
        vals.sort()
        k = len(vals)
        for q, value in ((0.5, got[cust].p50_dispatch_seconds), (0.95, got[cust].p95_dispatch_seconds)):
            i = max(1, math.floor((q - 0.01) * k))
            j = min(k, math.ceil((q + 0.01) * k))
            assert vals[i - 1] <= value <= vals[j - 1], (cust, q)


def test_exact_percentiles_equal_a_sort(spark):
    """Many equal values, values far apart, and values within one range of the first count."""
    draw = random.Random(5)
    values = {1: [0] * 500 + [7], 2: [draw.randrange(10**12) for _ in range(301)], 3: [draw.randrange(10**5) for _ in range(200)],
              4: [3_141_592], 5: [10**6, 2 * 10**6], 6: [-5]}
    rows = [(c, v) for c, many in values.items() for v in many] + [(2, -1)]
    found = {r.customer_id: r[1:] for r in reports.exact_percentiles(
        spark.createDataFrame(rows, "customer_id long, dispatch_us long"), (0, 0.5, 0.95, 1)).collect()}
    for customer, many in values.items():
        many = sorted(v for v in many if v >= 0)
        for q, got in zip((0, 50, 95, 100), found.pop(customer, ())):
            whole, part = divmod((len(many) - 1) * q, 100)
            exact = Decimal(many[whole] * 100 + (many[min(whole + 1, len(many) - 1)] - many[whole]) * part) / 10**8
            assert got == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert not found

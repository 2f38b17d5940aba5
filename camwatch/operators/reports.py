"""Operational reports over the relational tables (sites, cameras, alarms, dispositions, predictions).

Facts are aggregated to camera (or alarm) grain before they meet the
dimension tables, so the joins that follow are small. Dimension joins are
left to Spark's size-checked join selection and adaptive execution rather
than hard-wired broadcasts, because the camera and site tables grow with the
deployment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camwatch.functions.numeric import round_ratio_half_away
from camwatch.operators.ordering import with_gapless_index

FALSE_ALARM = "false_alarm"
TRUE_ALARM = "true_alarm"
DAY_MICROS = 86_400_000_000


def _ts(value: datetime | str) -> Column:
    return F.lit(value).cast("timestamp")


def with_site(facts: DataFrame, cameras: DataFrame, sites: DataFrame) -> DataFrame:
    """Camera-keyed rows with camera name, site and customer attached; unmatched rows are dropped."""
    cams = cameras.select("camera_id", "camera_name", "site_id")
    site_cols = sites.select("site_id", "site_name", "customer_id", "customer_name", "region")
    return facts.join(cams, "camera_id").join(site_cols, "site_id")


def alarms_with_site(alarms: DataFrame, cameras: DataFrame, sites: DataFrame) -> DataFrame:
    """Every alarm row whose camera and site are listed, with camera, site and customer details."""
    return with_site(alarms, cameras, sites).select(
        "alarm_id", "camera_id", "alarm_ts", "alarm_type", "camera_name",
        "site_id", "site_name", "customer_id", "customer_name", "region",
    )


def top_sites(alarms: DataFrame, cameras: DataFrame, sites: DataFrame, start, end, n: int = 10) -> DataFrame:
    """The ``n`` sites with the most alarm rows in ``[start, end)``, ties to the smaller site_id."""
    per_camera = (
        alarms.where((F.col("alarm_ts") >= _ts(start)) & (F.col("alarm_ts") < _ts(end)))
        .groupBy("camera_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_site = (
        per_camera.join(cameras.select("camera_id", "site_id"), "camera_id")
        .groupBy("site_id").agg(F.sum("n").alias("alarm_count"))
    )
    return (
        per_site.join(sites, "site_id")
        .select("site_id", "customer_id", "customer_name", "site_name", "region", "alarm_count")
        .orderBy(F.desc("alarm_count"), F.asc("site_id"))
        .limit(n)
    )


def dispositions_per_alarm(dispositions: DataFrame) -> DataFrame:
    """Per alarm_id: how many dispositions it has and how many are exactly ``false_alarm``."""
    return dispositions.groupBy("alarm_id").agg(
        F.count(F.lit(1)).alias("dispositions"),
        F.count_if(F.col("outcome") == FALSE_ALARM).alias("false_alarms"),
    )


def daily_disposition_grid(alarms: DataFrame, dispositions: DataFrame, cameras: DataFrame,
                           first_date=None, last_date=None) -> DataFrame:
    """Disposition and false-alarm pair counts for every camera and every UTC date, zero-filled.

    The calendar runs from the first to the last alarm date unless bounds are
    given. Each (alarm row, disposition) pair counts, so repeated alarm rows
    and second dispositions count each time.
    """
    per_alarm = dispositions_per_alarm(dispositions)
    daily = (
        alarms.select("alarm_id", "camera_id", F.to_date("alarm_ts").alias("alarm_date"))
        .join(per_alarm, "alarm_id")
        .groupBy("camera_id", "alarm_date")
        .agg(F.sum("dispositions").alias("disposition_count"),
             F.sum("false_alarms").alias("false_alarm_count"))
    )
    bounds = alarms.agg(F.to_date(F.min("alarm_ts")).alias("lo"), F.to_date(F.max("alarm_ts")).alias("hi"))
    if first_date is not None:
        bounds = bounds.withColumn("lo", F.lit(first_date).cast("date"))
    if last_date is not None:
        bounds = bounds.withColumn("hi", F.lit(last_date).cast("date"))
    grid = (
        cameras.select("camera_id", "camera_name")
        .crossJoin(F.broadcast(bounds))  # one row: the calendar bounds
        .select("camera_id", "camera_name",
                F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("alarm_date"))
    )
    return (
        grid.join(daily, ["camera_id", "alarm_date"], "left")
        .select(
            "camera_id", "camera_name", "alarm_date",
            F.coalesce("disposition_count", F.lit(0)).cast("long").alias("disposition_count"),
            F.coalesce("false_alarm_count", F.lit(0)).cast("long").alias("false_alarm_count"),
        )
    )


def rolling_false_alarm_rate(grid: DataFrame, days: int = 7) -> DataFrame:
    """Rolling sums over each date and the ``days - 1`` before it, and their ratio (4 decimals)."""
    w = Window.partitionBy("camera_id").orderBy("alarm_date").rowsBetween(-(days - 1), 0)
    return (
        grid.withColumn("rolling_false_alarms_7d", F.sum("false_alarm_count").over(w).cast("long"))
        .withColumn("rolling_dispositions_7d", F.sum("disposition_count").over(w).cast("long"))
        .withColumn("false_alarm_rate_7d",
                    round_ratio_half_away("rolling_false_alarms_7d", "rolling_dispositions_7d", 4))
        .select("camera_id", "camera_name", "alarm_date", "rolling_false_alarms_7d",
                "rolling_dispositions_7d", "false_alarm_rate_7d")
    )


def week_over_week_change(rolling: DataFrame, lag_days: int = 7) -> DataFrame:
    """The rate ``lag_days`` earlier, the relative change, and a flag for changes above 50%.

    The counts are lagged rather than the rounded rate, and the change and
    flag are computed in integers: with current f/n and previous pf/pn the
    change is (f*pn - pf*n) / (pf*n) and the flag is 2*|f*pn - pf*n| > pf*n,
    so an exact 50% change is not flagged. Rows with no dispositions in their
    window are dropped after the lag.
    """
    w = Window.partitionBy("camera_id").orderBy("alarm_date")
    f = F.col("rolling_false_alarms_7d").cast("decimal(38,0)")
    n = F.col("rolling_dispositions_7d").cast("decimal(38,0)")
    pf = F.col("_pf").cast("decimal(38,0)")
    pn = F.col("_pn").cast("decimal(38,0)")
    num = f * pn - pf * n
    den = pf * n
    return (
        rolling.withColumn("_pf", F.lag("rolling_false_alarms_7d", lag_days).over(w))
        .withColumn("_pn", F.lag("rolling_dispositions_7d", lag_days).over(w))
        .where(F.col("rolling_dispositions_7d") > 0)
        .withColumn("previous_week_false_alarm_rate_7d", round_ratio_half_away("_pf", "_pn", 4))
        .withColumn("week_over_week_change",
                    F.when((pf > 0) & (pn > 0), round_ratio_half_away(num, den, 4)))
        .withColumn("is_week_over_week_change_gt_50pct",
                    F.coalesce((pf > 0) & (pn > 0) & (F.abs(num) * 2 > den), F.lit(False)))
        .select("camera_id", "camera_name", "alarm_date", "rolling_false_alarms_7d",
                "rolling_dispositions_7d", "false_alarm_rate_7d", "previous_week_false_alarm_rate_7d",
                "week_over_week_change", "is_week_over_week_change_gt_50pct")
    )


def dispatch_times(dispositions: DataFrame, alarms: DataFrame, cameras: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per dispatch (disposition with ``dispatched_at``) matched row by row to its alarm,
    camera and site: customer and dispatch time in microseconds."""
    dispatched = dispositions.where(F.col("dispatched_at").isNotNull()).select(
        "alarm_id",
        (F.unix_micros("dispatched_at") - F.unix_micros("acknowledged_at")).alias("dispatch_us"))
    located = (
        alarms.select("alarm_id", "camera_id").join(dispatched, "alarm_id")
        .join(cameras.select("camera_id", "site_id"), "camera_id")
        .join(sites.select("site_id", "customer_id"), "site_id")
    )
    return located.select("customer_id", "dispatch_us")


def _customer_names(sites: DataFrame) -> DataFrame:
    return sites.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))


def _dispatch_counts(times: DataFrame) -> DataFrame:
    return times.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("dispatched_alarm_count"),
        F.count_if(F.col("dispatch_us") >= 0).alias("valid_dispatch_count"),
        F.count_if(F.col("dispatch_us") < 0).alias("invalid_negative_dispatch_count"),
    )


def _round_micros_to_centiseconds(x100: Column) -> Column:
    """Seconds, rounded to 2 decimals halves away from zero, from a value in units of 1e-8 s."""
    mag = F.floor((F.abs(x100) * 2 + F.lit(1_000_000)) / F.lit(2_000_000))
    return F.when(x100 < 0, -mag).otherwise(mag).cast("double") / F.lit(100.0)


RANGE_BITS = 20  # values are first counted in ranges of 2**20 microseconds, about a second


def exact_percentiles(times: DataFrame, quantiles=(0.5, 0.95)) -> DataFrame:
    """Per customer, continuous percentiles of valid (>= 0) dispatch times, rounded to 2 decimals.

    Quantiles are whole hundredths. Each needs only the two values around position q*(k-1), found by
    selection instead of a sort: values are counted per customer and range, the running counts tell
    which ranges hold the wanted positions, and only the values of those ranges are counted one by
    one. All counts are combined before they are shuffled, so a customer with most dispatches, or
    with most of them equal, costs no more than others.
    """
    if any(abs(q * 100 - round(q * 100)) > 1e-9 or not 0 <= q <= 1 for q in quantiles):
        raise ValueError("quantiles must be whole hundredths from 0 to 1")
    valid = times.where(F.col("dispatch_us") >= 0).withColumn("_range", F.shiftright("dispatch_us", RANGE_BITS))

    def running(counts: DataFrame, order: str, *keys: str) -> DataFrame:
        """Counts with the number of values before them, among those with the same ``keys``."""
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))

    def held(first, n):
        """The wanted places that lie among the ``n`` values from place ``first`` on."""
        return F.filter("_wanted", lambda w: (w["place"] >= first) & (w["place"] < first + n))

    ranges = running(valid.groupBy("customer_id", "_range").agg(F.count("*").alias("_n")), "_range", "customer_id")
    last = F.sum("_n").over(Window.partitionBy("customer_id")) - 1
    hundredths = [int(round(q * 100)) for q in quantiles]
    places = [F.struct(F.lit(h).alias("q"), F.lit(side).alias("side"), F.least(F.floor(last * h / 100) + side, last).alias("place"))
              for h in hundredths for side in (0, 1)]
    ranges = (ranges.withColumn("_last", last).withColumn("_wanted", F.array(*places))
              .withColumn("_wanted", held(F.col("_before"), F.col("_n"))).where(F.size("_wanted") > 0)
              .select("customer_id", "_range", "_last", "_wanted", F.col("_before").alias("_start")))
    values = valid.join(ranges.select("customer_id", "_range"), ["customer_id", "_range"], "left_semi").groupBy(
        "customer_id", "_range", "dispatch_us").agg(F.count("*").alias("_n"))
    found = (running(values, "dispatch_us", "customer_id", "_range").join(ranges, ["customer_id", "_range"])
             .select("customer_id", "_last", "dispatch_us", F.explode(held(F.col("_start") + F.col("_before"), F.col("_n"))).alias("w")))

    def value(h: int, side: int):
        return F.max(F.when((F.col("w.q") == h) & (F.col("w.side") == side), F.col("dispatch_us")))

    def between(h: int):
        # The place q*(k-1) lies this many hundredths of the way from the lower value to the upper.
        return _round_micros_to_centiseconds(value(h, 0) * 100 + (value(h, 1) - value(h, 0)) * (F.max("_last") * h % 100))

    return found.groupBy("customer_id").agg(*[between(h).alias(f"p{h}_dispatch_seconds") for h in hundredths])


def dispatch_percentiles(dispositions: DataFrame, alarms: DataFrame, cameras: DataFrame,
                         sites: DataFrame) -> DataFrame:
    """Per customer: dispatch counts (all, valid, negative) and exact P50 / P95 dispatch seconds."""
    times = dispatch_times(dispositions, alarms, cameras, sites).checkpoint()
    return (
        _dispatch_counts(times)
        .join(_customer_names(sites), "customer_id")
        .join(exact_percentiles(times), "customer_id", "left")
        .select("customer_id", "customer_name", "dispatched_alarm_count", "valid_dispatch_count",
                "invalid_negative_dispatch_count", "p50_dispatch_seconds", "p95_dispatch_seconds")
        .orderBy("customer_id")
    )


def approx_dispatch_percentiles(dispositions: DataFrame, alarms: DataFrame, cameras: DataFrame,
                                sites: DataFrame, accuracy: int = 1000) -> DataFrame:
    """As ``dispatch_percentiles`` but with mergeable quantile sketches: bounded memory per customer.

    ``percentile_approx`` keeps a rank error of at most 1/accuracy (0.1% by
    default); the values are unrounded seconds.
    """
    times = dispatch_times(dispositions, alarms, cameras, sites)
    sketch = (
        times.where(F.col("dispatch_us") >= 0)
        .groupBy("customer_id")
        .agg(F.percentile_approx("dispatch_us", [0.5, 0.95], accuracy).alias("_q"))
        .select("customer_id",
                (F.col("_q")[0] / F.lit(1e6)).alias("p50_dispatch_seconds"),
                (F.col("_q")[1] / F.lit(1e6)).alias("p95_dispatch_seconds"))
    )
    return (
        _dispatch_counts(times)
        .join(_customer_names(sites), "customer_id")
        .join(sketch, "customer_id", "left")
        .select("customer_id", "customer_name", "dispatched_alarm_count", "valid_dispatch_count",
                "invalid_negative_dispatch_count", "p50_dispatch_seconds", "p95_dispatch_seconds")
        .orderBy("customer_id")
    )


def cameras_without_confirmed(predictions: DataFrame, alarms: DataFrame, dispositions: DataFrame,
                              cameras: DataFrame, sites: DataFrame, days: int = 14) -> DataFrame:
    """Cameras with a prediction on any of their alarms but no ``true_alarm`` in [A - days, A].

    A is the latest alarm time. It is fetched first, so that the period is a constant and the scan of
    recent alarms skips older row groups. Camera status is ignored.
    """
    latest = alarms.agg(F.unix_micros(F.max("alarm_ts"))).first()[0] or 0
    predicted = alarms.select("alarm_id", "camera_id").join(
        predictions.select("alarm_id"), "alarm_id", "left_semi").select("camera_id").distinct()
    recent = alarms.where(F.col("alarm_ts") >= F.timestamp_micros(F.lit(latest - days * DAY_MICROS))).select(
        "alarm_id", "camera_id")
    confirmed = recent.join(
        dispositions.where(F.col("outcome") == TRUE_ALARM).select("alarm_id"), "alarm_id", "left_semi"
    ).select("camera_id")
    return (
        predicted.join(confirmed, "camera_id", "left_anti")
        .join(cameras.select("camera_id", "camera_name", "site_id"), "camera_id")
        .join(sites.select("site_id", "site_name", "customer_id", "customer_name"), "site_id")
        .select("camera_id", "camera_name", "site_id", "site_name", "customer_id", "customer_name")
        .orderBy("camera_id")
    )


def camera_alarm_summary(cameras: DataFrame, alarms: DataFrame, dispositions: DataFrame,
                         start, end) -> DataFrame:
    """For every camera, alarm-disposition pairs and false-alarm pairs in ``[start, end)``, worst first.

    An alarm without dispositions counts once; cameras without alarms get 0, 0.
    """
    per_alarm = dispositions_per_alarm(dispositions)
    in_range = alarms.where((F.col("alarm_ts") >= _ts(start)) & (F.col("alarm_ts") < _ts(end)))
    per_camera = (
        in_range.select("alarm_id", "camera_id").join(per_alarm, "alarm_id", "left")
        .groupBy("camera_id")
        .agg(F.sum(F.greatest(F.coalesce("dispositions", F.lit(0)), F.lit(1))).alias("a"),
             F.sum(F.coalesce("false_alarms", F.lit(0))).alias("f"))
    )
    return _summary_rows(cameras, per_camera)


def camera_alarm_summary_since(cameras: DataFrame, alarms: DataFrame, dispositions: DataFrame,
                               start) -> DataFrame:
    """Open-ended summary: alarm rows from ``start`` on (each once) and their false-alarm dispositions."""
    per_alarm = dispositions_per_alarm(dispositions)
    since = alarms.where(F.col("alarm_ts") >= _ts(start))
    per_camera = (
        since.select("alarm_id", "camera_id").join(per_alarm, "alarm_id", "left")
        .groupBy("camera_id")
        .agg(F.count(F.lit(1)).alias("a"), F.sum(F.coalesce("false_alarms", F.lit(0))).alias("f"))
    )
    return _summary_rows(cameras, per_camera)


def _summary_rows(cameras: DataFrame, per_camera: DataFrame) -> DataFrame:
    return (
        cameras.select("camera_id", "camera_name").join(per_camera, "camera_id", "left")
        .select("camera_id", "camera_name",
                F.coalesce("a", F.lit(0)).cast("long").alias("recent_alarms"),
                F.coalesce("f", F.lit(0)).cast("long").alias("recent_false_alarms"))
        .orderBy(F.desc("recent_false_alarms"), F.desc("recent_alarms"), F.asc("camera_id"))
    )

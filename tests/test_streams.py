"""Streams equal their batch answers, across several micro-batches and a restart from the checkpoint."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from camwatch.compare import diff_rows
from camwatch.operators import dispositions as disp
from camwatch.operators import events as ev
from camwatch.operators.feed import type_feed
from camwatch.operators.ingest import latest_per_camera
from camwatch.operators.trailing import trailing_counts
from camwatch.plans import catalog
from camwatch.plans.ingestion import AlarmStore
from camwatch.sources.tables import ALARMS, read_table, read_feed_with_row_index, table_path
from camwatch.sources.versioned import VersionedTable
from camwatch.streaming import jobs as streams
from tests.helpers import alarms, at, dispositions, feed


def _split(df, folder, order_col, pieces):
    """Write ``df`` as ``pieces`` files in ``order_col`` order, one file per piece (stream arrival order)."""
    total = df.count()
    step = max(1, -(-total // pieces))
    # A single-task window is fine here: it only splits small test inputs into files.
    ranked = df.withColumn("_i", F.row_number().over(Window.orderBy(order_col)) - 1)
    for p in range(pieces):
        part = ranked.where((F.col("_i") >= p * step) & (F.col("_i") < (p + 1) * step)).drop("_i")
        part.coalesce(1).write.parquet(f"{folder}/part-{p:03d}")
    return [f"{folder}/part-{p:03d}" for p in range(pieces)]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _same(a, b, drop=("ingested_at", "created_at")):
    cols = [c for c in a.columns if c not in drop]
    only_a, only_b = diff_rows(_rows(a.select(*cols)), _rows(b.select(*cols)), cols)
    assert not only_a and not only_b, (list(only_a.items())[:3], list(only_b.items())[:3])


@pytest.fixture()
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_ingest_stream_with_restart_equals_batch(spark, data_dir, scratch):
    reqs = read_table(spark, data_dir, "ingest_requests")
    # Redeliveries arrive again in a later file.
    src = f"{scratch}/requests"
    _split(reqs.unionByName(reqs.where(F.col("request_id") % 7 == 0)), src, "request_id", 4)
    base = read_table(spark, data_dir, "alarm_store")
    store = AlarmStore(spark, f"{scratch}/store", base, latest_n=20)
    stream = streams.read_stream(spark, "ingest_requests", f"{src}/part-*", max_files_per_trigger=1)
    # First run stops after two files; the second resumes from the checkpoint.
    q = stream.writeStream.foreachBatch(lambda b, i: store.apply(b)).option(
        "checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start()
    q.awaitTermination()
    streams.ingest_stream(streams.read_stream(spark, "ingest_requests", f"{src}/part-*", max_files_per_trigger=1),
                          store, f"{scratch}/ckpt")
    batch = AlarmStore(spark, f"{scratch}/batch", base).apply(reqs).store
    _same(store.current(), batch)
    _same(store.latest(), latest_per_camera(batch, 20))


def test_group_events_stream_equals_batch(spark, data_dir, scratch):
    raw = read_table(spark, data_dir, "alarms")
    # Keep rows within the 14-day lateness bound of the rows that arrive before them.
    earlier = Window.orderBy("alarm_id").rowsBetween(Window.unboundedPreceding, -1)
    alarms = (raw.withColumn("_seen", F.max("alarm_ts").over(earlier))
              .where(F.col("_seen").isNull() | (F.col("alarm_ts") >= F.col("_seen") - F.expr("INTERVAL 14 DAYS")))
              .drop("_seen"))
    assert alarms.count() > 0.9 * raw.count()
    src = f"{scratch}/alarms"
    _split(alarms, src, "alarm_id", 3)
    last = alarms.agg(F.max("alarm_ts")).first()[0]
    closing = [(0, -1, last + timedelta(days=15), "closing"), (0, -1, last + timedelta(days=30), "closing")]
    # The closing rows arrive last, in their own file, and advance both watermarks past every event.
    spark.createDataFrame(closing, ALARMS).coalesce(1).write.parquet(f"{src}/part-999")

    def arrived(files):
        return streams.read_stream(spark, "alarms", f"{src}/{files}", max_files_per_trigger=1)

    # Both queries stop after the first files and go on from their checkpoints.
    for files in ("part-000", "part-*"):
        streams.group_events_stream(arrived(files), f"{scratch}/events", f"{scratch}/ckpt", 60, "14 days")
    got = spark.read.parquet(f"{scratch}/events").where("camera_id <> -1")
    _same(got, ev.group_events(alarms, 60))


def test_events_that_span_hours_stay_whole(spark, scratch):
    # One camera chains over four hours, with gaps of exactly T and of a microsecond more at the hours' edges.
    steps = [*range(0, 14_400, 60), 14_400.000001, 14_460.000001, 30_000]
    rows = [(i, 7, at(s), "motion" if i % 2 else "person") for i, s in enumerate(steps)]
    closing = [(0, -1, at(days=15), "closing"), (0, -1, at(days=30), "closing")]
    alarms(spark, rows).repartition(3).write.parquet(f"{scratch}/in/a")
    alarms(spark, closing).write.parquet(f"{scratch}/in/b")
    streams.group_events_stream(streams.read_stream(spark, "alarms", f"{scratch}/in/*"), f"{scratch}/events",
                                f"{scratch}/ckpt", 60, "14 days")
    _same(spark.read.parquet(f"{scratch}/events").where("camera_id <> -1"), ev.group_events(alarms(spark, rows), 60))


def test_trailing_counts_stream_revises_earlier_rows(spark, data_dir, scratch):
    alarms = read_table(spark, data_dir, "alarms")
    src = f"{scratch}/alarms"
    # Arrival order by id is not time order: late rows revise counts already published.
    _split(alarms, src, "alarm_id", 3)
    stream = streams.read_stream(spark, "alarms", f"{src}/part-*", max_files_per_trigger=1)
    streams.trailing_counts_stream(stream, f"{scratch}/state", f"{scratch}/ckpt", 60.0)
    got = streams.read_trailing_counts_state(spark, f"{scratch}/state")
    _same(got, trailing_counts(alarms, 60.0).select("alarm_id", "camera_id", "alarm_ts", "trailing_count"))


def test_anomaly_flags_stream_equals_batch(spark, data_dir, scratch):
    feed = read_feed_with_row_index(spark, table_path(data_dir, "alarm_feed"))
    src = f"{scratch}/feed"
    _split(feed, src, "row_index", 3)
    stream = streams.read_stream(spark, "alarm_feed", f"{src}/part-*", max_files_per_trigger=1)
    streams.anomaly_flags_stream(stream, f"{scratch}/state", f"{scratch}/ckpt", 60)
    got = VersionedTable(spark, f"{scratch}/state").read("flags")
    typed = type_feed(read_table(spark, data_dir, "alarm_feed")).alarms
    expected = ev.anomalous_cameras(ev.camera_period_counts(ev.group_events(typed, 60), ev.feed_anchor(typed)))
    _same(got, expected)


def test_disposition_stream_replay_stores_once(spark, data_dir, scratch):
    d = read_table(spark, data_dir, "dispositions")
    alarms = read_table(spark, data_dir, "alarms")
    src = f"{scratch}/disp"
    _split(d, src, "disposition_id", 3)
    for _ in range(2):  # the second run finds everything committed and adds nothing
        stream = streams.read_stream(spark, "dispositions", f"{src}/part-*", max_files_per_trigger=1)
        streams.disposition_store_stream(stream, lambda: alarms, f"{scratch}/store", f"{scratch}/ckpt")
    got = disp.read_published_store(spark, f"{scratch}/store", appended=True)
    rows, orphans = disp.enrich_dispositions(d, alarms)
    _same(got, rows)
    assert disp.read_published_orphans(spark, f"{scratch}/store").count() == orphans.count()
    # Replaying a micro-batch that was already published stores nothing.
    taken = VersionedTable(spark, f"{scratch}/store").read("batches").first().batch
    assert disp.publish_store(spark, f"{scratch}/store", rows, orphans, taken) is None
    _same(disp.read_published_store(spark, f"{scratch}/store", appended=True), rows)


def test_rebuild_replaces_the_store(spark, data_dir, scratch):
    d = read_table(spark, data_dir, "dispositions")
    alarms = read_table(spark, data_dir, "alarms")
    rows, orphans = disp.enrich_dispositions(d, alarms)
    for _ in range(2):
        disp.publish_store(spark, f"{scratch}/built", rows, orphans)
    assert disp.read_published_store(spark, f"{scratch}/built").count() == rows.count()


def test_anomaly_flags_stream_with_late_rows_expiry_and_hour_edges(spark, scratch):
    import random
    from datetime import datetime, timedelta, timezone
    from camwatch.sources.tables import ALARM_FEED
    rng = random.Random(21)
    end = datetime(2026, 6, 14, 23, 0, tzinfo=timezone.utc)
    rows = []

    def add(camera, when):
        rows.append((f"ALM-{len(rows)}", when.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), camera, "motion"))

    for day in range(70):
        when = end - timedelta(days=day)
        rate = {"CAM-X": 2 if day >= 7 else 9, "CAM-Y": 6 if day >= 7 else 0, "CAM-Z": 0 if day >= 7 else 4}
        for camera, n in rate.items():
            for _ in range(n):
                add(camera, when - timedelta(seconds=rng.randint(0, 80_000)))
    # Chains across hour and day edges: 59:30 and 00:20 are 50 s apart, so the second is not a start.
    for day in (1, 3, 20):
        for edge in ((end - timedelta(days=day)).replace(minute=0, second=0, microsecond=0),
                     (end - timedelta(days=day)).replace(hour=0, minute=0, second=0, microsecond=0)):
            add("CAM-X", edge - timedelta(seconds=30))
            add("CAM-X", edge + timedelta(seconds=20))
    rng.shuffle(rows)
    src = f"{scratch}/feed"
    chunk = len(rows) // 4 + 1
    for i in range(4):
        spark.createDataFrame(rows[i * chunk:(i + 1) * chunk], ALARM_FEED).coalesce(1).write.parquet(f"{src}/part-{i}")
    stream = streams.read_stream(spark, "alarm_feed", f"{src}/part-*", max_files_per_trigger=1)
    streams.anomaly_flags_stream(stream, f"{scratch}/state", f"{scratch}/ckpt", 60)
    got = VersionedTable(spark, f"{scratch}/state").read("flags")
    typed = type_feed(spark.createDataFrame(rows, ALARM_FEED)).alarms
    expected = ev.anomalous_cameras(ev.camera_period_counts(ev.group_events(typed, 60), ev.feed_anchor(typed)))
    _same(got, expected)
    assert {r.camera_id for r in got.collect()} == {"CAM-X", "CAM-Y", "CAM-Z"}


def test_disposition_that_arrives_before_its_alarm_is_stored_later_once(spark, scratch):
    one = [(1, 10, "true_alarm", 5, at(9), None)], [(2, 11, "ignored", 5, at(9), None)]
    known = [alarms(spark, []), alarms(spark, [(10, 7, at(0), "m"), (11, 7, at(1), "m")])]
    for rows, table in zip(one, known):
        dispositions(spark, rows).write.mode("append").parquet(f"{scratch}/in")
        stream = streams.read_stream(spark, "dispositions", f"{scratch}/in")
        streams.disposition_store_stream(stream, lambda: table, f"{scratch}/store", f"{scratch}/ckpt")
    stored = disp.read_published_store(spark, f"{scratch}/store", appended=True)
    assert sorted(r.disposition_id for r in stored.collect()) == [1, 2]
    assert disp.read_published_orphans(spark, f"{scratch}/store").count() == 0


def test_waiting_dispositions_are_read_again_only_once_alarms_arrive(spark, scratch):
    alarms(spark, [(1, 7, at(1), "m")]).write.parquet(f"{scratch}/alarms")
    root = f"{scratch}/store"

    def arrive(i, alarm_id):
        dispositions(spark, [(i, alarm_id, "ignored", 5, at(9), None)]).write.mode("append").parquet(f"{scratch}/in")
        stream = streams.read_stream(spark, "dispositions", f"{scratch}/in")
        streams.disposition_store_stream(stream, lambda: spark.read.parquet(f"{scratch}/alarms"), root, f"{scratch}/ckpt")
        stored = disp.read_published_store(spark, root, appended=True).collect()
        return {r.disposition_id for r in stored}, {r.disposition_id for r in disp.read_published_orphans(spark, root).collect()}

    assert arrive(1, 2) == (set(), {1})
    first = set(disp.read_published_orphans(spark, root).inputFiles())
    assert arrive(2, 3) == (set(), {1, 2})
    assert first < set(disp.read_published_orphans(spark, root).inputFiles())  # left where it was
    assert disp.read_published_orphans(spark, root, untried=disp.state_of_files(spark.read.parquet(f"{scratch}/alarms"))) is None
    alarms(spark, [(2, 7, at(2), "m")]).write.mode("append").parquet(f"{scratch}/alarms")
    assert arrive(3, 1) == ({1, 3}, {2})


def test_streamed_store_folds_its_versions(spark, scratch, monkeypatch):
    monkeypatch.setattr(disp, "FOLD_AT", 2)
    table = alarms(spark, [(i, 7, at(i), "m") for i in range(5)])
    for i in range(5):
        rows, orphans = disp.enrich_dispositions(dispositions(spark, [(i, i, "ignored", 5, at(9), None)]), table)
        disp.publish_store(spark, f"{scratch}/store", rows, orphans, f"batch {i}")
        stored = disp.read_published_store(spark, f"{scratch}/store", appended=True)
        assert sorted(r.disposition_id for r in stored.collect()) == list(range(i + 1))
    # Five is 4 + 1: one version folded twice, and the newest.
    levels = VersionedTable(spark, f"{scratch}/store").read("levels")
    assert {(r.version, r.level) for r in levels.collect()} == {(4, 2), (5, 0)}


def test_trailing_counts_before_1970_and_under_a_second_checkpoint(spark, scratch):
    old = datetime(1969, 12, 31, 23, 59, 50, tzinfo=timezone.utc)
    for i, rows in enumerate([[(1, 7, old, "m"), (2, 7, old + timedelta(seconds=5), "m")],
                              [(3, 7, old + timedelta(seconds=20), "m")]]):
        alarms(spark, rows).write.parquet(f"{scratch}/in{i}")
        stream = streams.read_stream(spark, "alarms", f"{scratch}/in{i}")
        streams.trailing_counts_stream(stream, f"{scratch}/state", f"{scratch}/ckpt{i}")
    found = streams.read_trailing_counts_state(spark, f"{scratch}/state").collect()
    assert {r.alarm_id: r.trailing_count for r in found} == {1: 0, 2: 1, 3: 2}


def test_expiry_drops_whole_months_and_keeps_files(spark, scratch):
    times = [datetime(2024, 9, 30, 23, tzinfo=timezone.utc), datetime(2024, 10, 1, tzinfo=timezone.utc), at(0)]
    rows, _ = disp.enrich_dispositions(
        dispositions(spark, [(i, i, "ignored", 1, t, None) for i, t in enumerate(times)]),
        alarms(spark, [(i, 7, t, "m") for i, t in enumerate(times)]))
    disp.write_store_table(rows, "expiring_store", f"{scratch}/store")
    before = set(spark.table("expiring_store").inputFiles())
    assert disp.expire_months(spark, "expiring_store", "2026-09-10T00:00:00Z") == ["2024-09-01"]
    kept = spark.table("expiring_store")
    assert {r.disposition_id for r in kept.collect()} == {1, 2}
    assert set(kept.inputFiles()) < before == set(spark.read.parquet(f"{scratch}/store").inputFiles())
    assert disp.expire_months(spark, "expiring_store", "2026-09-10T00:00:00Z") == []
    disp.expire_months(spark, "expiring_store", "2040-01-01T00:00:00Z")
    assert spark.table("expiring_store").count() == 0


def test_anomaly_flags_stream_sets_unreadable_times_aside(spark, scratch):
    """Rows made up for the test: the first file has no readable time, the second one bad row among good ones."""
    good = [(f"made-up-{i}", f"2026-06-14T{i:02}:00:00Z", "gate 4", "m") for i in range(6)]
    for i, rows in enumerate([[("bad-1", "yesterday", "gate 4", "m")], [*good, ("bad-2", "2026-06-14T09:00:00", "gate 4", "m")]]):
        feed(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/part-{i}")
        stream = streams.read_stream(spark, "alarm_feed", f"{scratch}/in/part-*")
        streams.anomaly_flags_stream(stream, f"{scratch}/state", f"{scratch}/ckpt")
    table = VersionedTable(spark, f"{scratch}/state")
    assert [(r.camera_id, r.recent_7d_events) for r in table.read("flags").collect()] == [("gate 4", 6)]
    assert {r.alarm_id for r in table.read_all("quarantine").collect()} == {"bad-1", "bad-2"}


def _in_two_files(df, data_dir, table):
    """Write ``df`` as a folder of several Parquet files, as Spark writes tables."""
    df.repartition(2).write.parquet(table_path(data_dir, table))


def test_anomaly_flags_of_a_feed_in_several_files(spark, scratch):
    times = [at(days=-20), *[at(days=-i) for i in range(6)]]
    _in_two_files(feed(spark, [(f"A{i}", t.isoformat(), "CAM-1", "motion") for i, t in enumerate(times)]), scratch, "alarm_feed")
    flags = catalog.anomaly_flags_stream(spark, scratch)
    assert flags.count() == 1
    _same(flags, catalog.feed_anomalies(spark, scratch))


def test_dispositions_in_several_files_are_stored(spark, scratch):
    _in_two_files(alarms(spark, [(i, 7, at(i), "m") for i in range(4)]), scratch, "alarms")
    _in_two_files(dispositions(spark, [(i, i, "ignored", 5, at(9), None) for i in range(5)]), scratch, "dispositions")
    stored = catalog.disposition_store_stream(spark, scratch).collect()
    assert sorted((r.disposition_id, r.camera_id, r.alarm_ts.second) for r in stored) == [(i, 7, i) for i in range(4)]


def test_trailing_counts_of_alarms_in_several_files(spark, scratch):
    _in_two_files(alarms(spark, [(i, 7, at(20 * i), "m") for i in range(5)]), scratch, "alarms")
    counts = {r.alarm_id: r.trailing_count for r in catalog.trailing_counts_stream(spark, scratch).collect()}
    assert counts == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}

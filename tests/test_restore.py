"""The alarm store survives an export and a restore; ingestion metrics follow from admission."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from camwatch.operators.ingest import admit_requests, alarm_json_lines, write_alarms_json
from camwatch.operators.outcomes import ingest_request_metrics
from camwatch.plans.restore import restore_alarm_store
from camwatch.sources.tables import read_table


def _values(store):
    return {r.alarm_id: json.loads(r.line) for r in alarm_json_lines(store).collect()}


def test_an_exported_store_comes_back(spark, data_root, scratch):
    store = read_table(spark, f"{data_root}/sf0.001", "alarm_store")
    write_alarms_json(store, f"{scratch}/export")
    restored = restore_alarm_store(spark, f"{scratch}/export", f"{scratch}/store", f"{scratch}/rejected")
    assert spark.read.parquet(f"{scratch}/rejected").isEmpty()
    assert _values(restored) == _values(store)
    fields = ["alarm_id", "camera_id", "event_ts", "alarm_type"]
    assert restored.select(*fields).exceptAll(store.select(*fields)).isEmpty() and restored.count() == store.count()
    again = restore_alarm_store(spark, f"{scratch}/export", f"{scratch}/again", f"{scratch}/rejected-again", restored)
    assert _values(again) == _values(store) and again.count() == store.count()


def test_lines_end_at_line_feeds_only(spark, scratch):
    def alarm(i, **changed):
        return {"alarm_id": f"A{i}", "camera_id": "c", "timestamp": "2026-06-01T00:00:00Z", "alarm_type": "motion"} | changed

    # Made up for the test, with characters inside strings that some readers take for line ends.
    bodies = [json.dumps(alarm(1, alarm_type="a b\u0085c\x0bd"), ensure_ascii=False), json.dumps([alarm(2), alarm(3)]) + "\r",
              json.dumps([alarm(4), alarm(5, camera_id="")]), "{cut", "", "[]", json.dumps(alarm(2, camera_id="later"))]
    with open(f"{scratch}/lines.txt", "w", newline="", encoding="utf-8") as out:
        out.write("\n".join(bodies))
    restored = restore_alarm_store(spark, f"{scratch}/lines.txt", f"{scratch}/store", f"{scratch}/rejected")
    assert {r.alarm_id: (r.camera_id, r.alarm_type) for r in restored.collect()} == {
        "A1": ("c", "a b\u0085c\x0bd"), "A2": ("later", "motion"), "A3": ("c", "motion")}
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert sorted((r.body, *r.reasons) for r in rejected) == sorted(
        [(bodies[2], "camera_id"), ("{cut", "malformed"), ("", "malformed"), ("[]", "empty")])


def test_ingestion_metrics(spark, data_root):
    requests = read_table(spark, f"{data_root}/sf0.001", "ingest_requests")
    hours = Counter(r.h for r in requests.select(F.date_trunc("hour", "received_at").alias("h")).collect())
    by_hour = {}
    for r in admit_requests(requests).withColumn("h", F.date_trunc("hour", "received_at")).collect():
        by_hour.setdefault(r.h, []).append(r)
    rows = ingest_request_metrics(requests).collect()
    assert [r.hour_start for r in rows] == sorted(by_hour) == sorted(hours)
    for r in rows:
        kept = Counter(a.status for a in by_hour[r.hour_start])
        n = len(by_hour[r.hour_start])
        assert (r.request_count, r.accepted_count, r.invalid_count, r.empty_count) == (
            n, kept["accepted"], kept["invalid"], kept["empty"])
        assert abs(r.error_rate - (n - kept["accepted"]) / n) <= 0.00005
        assert r.ingested_items == sum(a.ingested_count or 0 for a in by_hour[r.hour_start])
        assert r.redelivery_count == hours[r.hour_start] - n

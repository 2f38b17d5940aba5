"""Ingestion against a plain-Python model of the rules, on the shared tables and on hand cases."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from camwatch.operators import ingest
from camwatch.plans.ingestion import AlarmStore, single_item_upsert
from camwatch.sources.tables import read_table
from tests.helpers import at, requests

ALLOWED = {"alarm_id", "camera_id", "timestamp", "alarm_type", "metadata"}
_PAT = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})")


def model_time(text):
    if not isinstance(text, str):
        return None
    m = _PAT.fullmatch(text)
    if not m:
        return None
    canonical = f"{m.group(1)}T{m.group(2)}{m.group(3) or ':00'}{m.group(5)}".replace("Z", "+00:00")
    try:
        return datetime.fromisoformat(canonical).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def model_errors(item):
    if not isinstance(item, dict):
        return ["not_object"]
    errs = set()
    if any(k not in ALLOWED for k in item):
        errs.add("unknown_key")
    for f in ("alarm_id", "camera_id", "alarm_type"):
        if not isinstance(item.get(f), str) or len(item[f]) < 1:
            errs.add(f)
    if model_time(item.get("timestamp")) is None:
        errs.add("timestamp")
    if item.get("metadata") is not None and not isinstance(item["metadata"], dict):
        errs.add("metadata")
    return sorted(errs)


def model_items(body):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if isinstance(v, dict):
        return [v]
    if isinstance(v, list):
        return v
    return None


def model_admit(body):
    items = model_items(body)
    if items is None:
        return "invalid", None, ["malformed"]
    if not items:
        return "empty", 0, ["empty"]
    codes = sorted({c for it in items for c in model_errors(it)})
    return ("invalid" if codes else "accepted"), len(items), codes


def _naive(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _store_rows(df):
    return {r.alarm_id: (r.camera_id, _naive(r.event_ts), r.alarm_type,
                         None if r.metadata is None else json.loads(r.metadata)) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_requests_match_the_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    reqs = read_table(spark, data_dir, "ingest_requests")
    bodies = {r.request_id: r.body for r in reqs.collect()}

    admitted = {r.request_id: (r.status, r.item_count, list(r.reasons), r.ingested_count)
                for r in ingest.admit_requests(reqs).collect()}
    assert set(admitted) == set(bodies)
    for rid, body in bodies.items():
        status, count, reasons = model_admit(body)
        assert admitted[rid][:3] == (status, count, reasons), (rid, body[:200])
        assert admitted[rid][3] == (count if status == "accepted" else None)

    validated = {(r.request_id, r.position): r for r in ingest.validate_items(reqs).collect()}
    expected_items = {(rid, pos): it for rid, body in bodies.items()
                      for pos, it in enumerate(model_items(body) or [])}
    assert set(validated) == set(expected_items)
    for key, item in expected_items.items():
        row = validated[key]
        assert list(row.errors) == model_errors(item), (key, item)
        if row.is_valid:
            assert (row.alarm_id, row.camera_id, row.alarm_type) == (item["alarm_id"], item["camera_id"],
                                                                     item["alarm_type"])
            assert _naive(row.event_ts) == model_time(item["timestamp"])
            assert (None if row.metadata is None else json.loads(row.metadata)) == item.get("metadata")

    items = {(r.request_id, r.position): json.loads(r.item) for r in ingest.request_items(reqs).collect()}
    assert items == expected_items

    # Whole-request upsert, last arrival winning.
    base = read_table(spark, data_dir, "alarm_store")
    store = _store_rows(base)
    single = dict(store)
    for (rid, pos), item in sorted(expected_items.items()):
        if not model_errors(item):
            row = (item["camera_id"], model_time(item["timestamp"]), item["alarm_type"], item.get("metadata"))
            single[item["alarm_id"]] = row
            if model_admit(bodies[rid])[0] == "accepted":
                store[item["alarm_id"]] = row
    applied = AlarmStore(spark, f"{spark.sparkContext.getCheckpointDir()}/t-{folder}-{id(reqs)}", base).apply(reqs)
    assert _store_rows(applied.store) == store
    assert _store_rows(single_item_upsert(base, reqs)) == single


EMPTY_STORE = ("alarm_id string, camera_id string, event_ts timestamp, alarm_type string, metadata string, "
               "ingested_at timestamp")


def made_up_alarm(number, minute, **changes):
    """An alarm item made up for the test."""
    return {"alarm_id": f"made-up-{number}", "camera_id": "gate 4", "timestamp": f"2025-02-03T04:{minute:02}:05+01:00",
            "alarm_type": "tamper"} | changes


def test_admission_of_whole_requests(spark):
    one, two = made_up_alarm(1, 10), made_up_alarm(2, 11)
    text = json.dumps(one)
    bodies = {
        text: ("accepted", 1, []), f" {text}\n": ("accepted", 1, []), json.dumps([one, two]): ("accepted", 2, []),
        "[]": ("empty", None, ["empty"]), " [ ] ": ("empty", None, ["empty"]),
        json.dumps(made_up_alarm(3, 12, timestamp="2025-02-03T04:12:05")): ("invalid", None, ["timestamp"]),
        json.dumps(made_up_alarm(3, 12, timestamp="2025-02-03T04:12:05Z\n")): ("invalid", None, ["timestamp"]),
    } | {body: ("invalid", None, ["malformed"]) for body in [
        text + json.dumps(two), text + "\n" + json.dumps(two), text + " and more", f"[{text}]]", f"{text},{text}", "[] x",
        text[:-5], "", f'{text}, "c": 1', f"{text}], [{text}"]}
    found = {r.request_id: (r.status, r.ingested_count, list(r.reasons))
             for r in ingest.admit_requests(requests(spark, list(bodies))).collect()}
    assert found == dict(enumerate(bodies.values(), start=1))


@pytest.mark.parametrize("stored", [0, 3, 5, 8])
def test_recent_alarms_are_numbered_from_the_oldest(spark, stored):
    store = spark.createDataFrame([(f"a{i}", "gate 4", at(i), "m", None, at(0)) for i in range(stored)], EMPTY_STORE)
    wanted = [(n, f"a{i}") for n, i in enumerate(range(max(0, stored - 5), stored), start=1)]
    for found in (ingest.recent_alarms(store, "gate 4", 5),
                  ingest.recent_alarms_from_latest(ingest.latest_per_camera(store, 6), 6, store, "gate 4", 5)):
        assert [(r.position, r.alarm_id) for r in found.collect()] == wanted
    with pytest.raises(ValueError):
        ingest.recent_alarms(store, "gate 4", 0)


def test_a_reopened_store_keeps_its_number_of_buckets(spark, scratch):
    base = spark.createDataFrame([(f"made-up-{i}", "gate 4", at(i), "m", None, at(0)) for i in range(50)], EMPTY_STORE)
    AlarmStore(spark, f"{scratch}/s", base, buckets=16).apply(requests(spark, [json.dumps(made_up_alarm(1, 1))]))
    again = AlarmStore(spark, f"{scratch}/s", base, buckets=5)
    again.apply(requests(spark, [json.dumps([made_up_alarm(i, 2) for i in range(20)])], start_id=2))
    assert again.buckets == 16
    assert again.current().count() == again.current().select("alarm_id").distinct().count() == 50


def test_one_bad_item_rejects_the_request_and_last_arrival_wins(spark, scratch):
    good = {"alarm_id": "ALM-1", "camera_id": "CAM-1", "timestamp": "2026-06-20T12:00:00Z", "alarm_type": "m"}
    extra = dict(good, alarm_id="ALM-9", colour="red")
    later_first = [dict(good, timestamp="2026-06-20T12:05:00Z", metadata={"a": 1}), good]
    reqs = requests(spark, [json.dumps([good, dict(good, alarm_id="ALM-2"), extra]), json.dumps(later_first)])
    empty = spark.createDataFrame([], "alarm_id string, camera_id string, event_ts timestamp, alarm_type string, "
                                      "metadata string, ingested_at timestamp")
    store = AlarmStore(spark, f"{scratch}/s", empty)
    out = store.apply(reqs)
    rows = out.store.collect()
    assert [(r.alarm_id, _naive(r.event_ts), r.metadata) for r in rows] == [("ALM-1", datetime(2026, 6, 20, 12), None)]
    ingested = {r.request_id: r.ingested_count for r in store.ingested().collect()}
    assert ingested == {2: 2}
    assert {r.request_id for r in store.quarantine().collect()} == {1}
    # Replaying the same requests publishes nothing new.
    again = store.apply(reqs)
    assert again.version is None
    assert store.table.committed_versions() == [out.version]


def test_repeated_key_keeps_last_value(spark):
    body = '{"alarm_id": "ALM-1", "alarm_id": "ALM-2", "camera_id": "C", "timestamp": "2026-06-20T12:00Z", "alarm_type": "m"}'
    row = ingest.validate_items(requests(spark, [body])).first()
    assert row.is_valid and row.alarm_id == "ALM-2"


def test_type_errors_are_not_coerced(spark):
    bad = {"alarm_id": 5, "camera_id": "", "timestamp": 1718880000, "alarm_type": "  ", "metadata": [1]}
    row = ingest.validate_items(requests(spark, [json.dumps(bad), json.dumps([3])])).orderBy("request_id").collect()
    assert list(row[0].errors) == ["alarm_id", "camera_id", "metadata", "timestamp"]
    assert list(row[1].errors) == ["not_object"]


def test_equal_times_rank_by_id(spark):
    tie = spark.createDataFrame([(i, "C", at(0), "m", None, at(0)) for i in ("a", "b")], EMPTY_STORE)
    assert [r.alarm_id for r in ingest.recent_alarms(tie, "C", 1).collect()] == ["b"]


def test_json_lines_round_trip(spark, data_root):
    base = read_table(spark, f"{data_root}/sf0.001", "alarm_store")
    lines = ingest.alarm_json_lines(base)
    first = json.loads(lines.first().line)
    assert list(first) == ["alarm_id", "alarm_type", "camera_id", "metadata", "timestamp"]
    bodies = lines.select(F.monotonically_increasing_id().alias("request_id"), F.lit(None).cast("timestamp")
                          .alias("received_at"), F.col("line").alias("body"))
    back = ingest.validate_items(bodies)
    assert back.where(~F.col("is_valid")).count() == 0
    restored = back.select("alarm_id", "camera_id", "event_ts", "alarm_type", "metadata")
    assert _store_rows(restored) == _store_rows(base)
    for line in lines.limit(50).collect():
        meta = json.loads(line.line)["metadata"]
        if isinstance(meta, dict):
            assert list(meta) == sorted(meta)


def test_a_batch_writes_only_its_alarms_until_changes_are_folded_in(spark, scratch):
    base = spark.createDataFrame([(f"made-up-{i}", "gate 4", at(i), "m", None, at(0)) for i in range(200)], EMPTY_STORE)
    store = AlarmStore(spark, f"{scratch}/store", base, buckets=16, merge_after=2)

    def apply(number, kind):
        version = store.apply(requests(spark, [json.dumps(made_up_alarm(7, number, alarm_type=kind))], start_id=number)).version
        rows = _store_rows(store.current())
        assert len(rows) == 200 and rows["made-up-7"][2] == kind
        return version

    apply(1, "a")
    first = store.table.bucket_paths("store")
    assert len(first) == 16
    for number, kind in ((2, "b"), (3, "c")):
        version = apply(number, kind)
        assert store.table.bucket_paths("store") == first
        assert store.table.read_buckets("changes", [version]).count() == 1
    apply(4, "d")  # two sets of changes have gathered
    assert store.table.bucket_paths("changes") == {}
    assert len(set(store.table.bucket_paths("store").values()) - set(first.values())) == 1
    apply(5, "e")


def test_latest_buffer_matches_recomputation_over_many_batches(spark, scratch):
    """Random upserts over a few cameras, with moves and older times; the served top-N always equals a recount."""
    import random
    from camwatch.operators.ingest import latest_per_camera
    rng = random.Random(11)
    cols = "alarm_id string, camera_id string, event_ts timestamp, alarm_type string, metadata string, ingested_at timestamp"
    base = spark.createDataFrame([(f"A{i}", f"C{i % 3}", at(i * 10), "m", None, at(0)) for i in range(30)], cols)
    store = AlarmStore(spark, f"{scratch}/store", base, latest_n=3, buckets=4, latest_depth=4, merge_after=2)
    next_id = 1
    for _ in range(6):
        items = []
        for _ in range(rng.randint(1, 6)):
            alarm = f"A{rng.randint(0, 40)}"
            camera = f"C{rng.randint(0, 3)}"
            ts = f"2026-06-20T{rng.randint(10, 14):02d}:{rng.randint(0, 59):02d}:00Z"
            items.append({"alarm_id": alarm, "camera_id": camera, "timestamp": ts, "alarm_type": "m"})
        store.apply(requests(spark, [json.dumps(items)], start_id=next_id))
        next_id += 1
        got = sorted((r.camera_id, r.recency_rank, r.alarm_id) for r in store.latest().collect())
        want = sorted((r.camera_id, r.recency_rank, r.alarm_id) for r in latest_per_camera(store.current(), 3).collect())
        assert got == want

"""An alarm CSV export laid over the alarm store."""

from __future__ import annotations

from pyspark.sql import functions as F

from camwatch.plans.feed_seed import seed_alarm_store
from tests.helpers import at


def test_last_valid_row_of_an_alarm_holds(spark, scratch):
    # Made up for the test.
    lines = ["camera_id,alarm_id,note,timestamp,alarm_type",
             "new,A1,x,2026-06-01T12:00:00+02:00,motion", "older,A2,x,2026-06-05T00:00:00Z,motion",
             "later,A2,x,2026-06-01T00:00:00.000001Z,person ", "c,A2,x,2026-06-01,motion", ",A3,x,noon,motion", " ,A4,x,2026-06-01T00:00:00Z, "]
    with open(f"{scratch}/feed.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    stored = spark.createDataFrame([("A1", "old", at(0), "tamper", '{"a":1}', at(0)), ("A9", "kept", at(0), "tamper", "{}", at(0))],
                                   "alarm_id string, camera_id string, event_ts timestamp, alarm_type string, metadata string, ingested_at timestamp")

    def values(store):
        return sorted(map(tuple, store.select("alarm_id", "camera_id", "alarm_type", "metadata",
                                              F.date_format("event_ts", "MM-dd HH:mm:ss.SSSSSS")).collect()))

    seeded = seed_alarm_store(spark, f"{scratch}/feed.csv", stored, f"{scratch}/store", f"{scratch}/rejected")
    assert values(seeded) == [("A1", "new", "motion", None, "06-01 10:00:00.000000"),
                              ("A2", "later", "person ", None, "06-01 00:00:00.000001"),
                              ("A4", " ", " ", None, "06-01 00:00:00.000000"), ("A9", "kept", "tamper", "{}", "06-20 12:00:00.000000")]
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert sorted((r.alarm_id, r.reasons) for r in rejected) == [("A2", ["timestamp"]), ("A3", ["camera_id", "timestamp"])]
    again = seed_alarm_store(spark, f"{scratch}/feed.csv", seeded, f"{scratch}/again", f"{scratch}/rejected-again")
    assert values(again) == values(seeded)

"""Headed CSV with quoted line breaks, and rows that do not have the header's fields."""

from __future__ import annotations

import csv

import pytest

from camwatch.sources.csv_io import alarms_csv_parts, read_alarms_csv
from camwatch.sources.tables import ALARM_FEED

ROWS = [["ALM-1", "2026-06-01T00:00:00Z", "CAM-1", "mo\ntion", "x"], ["ALM-2", "t\r\n", 'C"A,M', " person ", ""],
        ["", "", "", "", ""], ["ALM-3", "t", "c", "é", "\n\n"]]


def _write(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out).writerows([["alarm_id", "timestamp", "camera_id", "alarm_type", "note"], *rows])


def test_quoted_line_breaks_stay_in_their_field(spark, scratch):
    _write(f"{scratch}/alarms.csv", ROWS)
    found = read_alarms_csv(spark, f"{scratch}/alarms.csv", with_order=True).orderBy("file_order")
    with open(f"{scratch}/alarms.csv", newline="", encoding="utf-8") as file:
        expected = [[r[c].replace("\r\n", "\n") for c in ALARM_FEED.names] for r in csv.DictReader(file)]
    assert [list(r)[:4] for r in found.collect()] == expected


def test_rows_with_other_fields_fail_or_are_set_aside(spark, scratch):
    _write(f"{scratch}/alarms.csv", [*ROWS, ["ALM-4", "too", "few"], ["ALM-5", "t", "c", "a", "n", "too many"]])
    with pytest.raises(Exception, match="(?i)malformed"):
        read_alarms_csv(spark, f"{scratch}/alarms.csv").select("alarm_id").collect()
    parts = alarms_csv_parts(spark, f"{scratch}/alarms.csv")
    assert {r.alarm_id for r in parts.alarms.collect()} == {"ALM-1", "ALM-2", "ALM-3", ""}
    assert sorted((r.record.strip(), r.reason) for r in parts.malformed.collect()) == [
        ("ALM-4,too,few", "not 5 fields"), ("ALM-5,t,c,a,n,too many", "not 5 fields")]

"""Physical-plan checks: pruning reaches the scan, no Python in the hot paths, no single-task windows."""

from __future__ import annotations

import re

from camwatch.operators import audit
from camwatch.operators import dispositions as disp
from camwatch.operators import events as ev
from camwatch.operators import reports
from camwatch.operators.trailing import trailing_counts
from camwatch.sources.tables import load_tables, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    # A Window node lists "[...], [partition keys], [order keys]"; an empty partition list means one task.
    return [line for line in plan.splitlines() if re.search(r"Window \[.*\], \[\], \[", line)]


def test_event_grouping_and_trailing_counts_stay_partitioned(spark, data_root):
    alarms = read_table(spark, f"{data_root}/sf0.001", "alarms")
    for df in (ev.event_fragments(alarms, 60), ev.group_events(alarms, 60), trailing_counts(alarms, 60)):
        plan = _plan(df)
        assert not _unpartitioned_windows(plan)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_reports_read_only_needed_columns(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    df = reports.top_sites(t["alarms"], t["cameras"], t["sites"], "2026-06-01", "2026-06-22", 10)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "alarms.parquet" in line or "ReadSchema" in line]
    alarm_schema = [line for line in plan.splitlines() if "FileScan parquet" in line and "alarm_ts" in line]
    assert alarm_schema and all("alarm_type" not in line for line in alarm_schema), scans
    assert any("PushedFilters" in line and "alarm_ts" in line for line in alarm_schema)


def test_lookup_prunes_months(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    rows, orphans = disp.enrich_dispositions(t["dispositions"], t["alarms"])
    disp.publish_store(spark, f"{scratch}/store", rows, orphans)
    store = disp.read_published_store(spark, f"{scratch}/store")
    found = disp.lookup_dispositions(store, 7, "2026-06-01T00:00:00Z", "2026-06-15T00:00:00Z")
    plan = _plan(found)
    assert "PartitionFilters: [isnotnull(alarm_month" in plan or re.search(r"PartitionFilters: \[.*alarm_month", plan)
    assert found.count() == rows.where("camera_id = 7 and alarm_ts >= '2026-06-01' and alarm_ts < '2026-06-15'").count()


def test_audit_reads_each_table_once_for_its_own_rules(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    plan = audit.audit_constraints(t)._jdf.queryExecution().optimizedPlan().toString()
    # Alarms are read for their own rules, and as the keys that dispositions and predictions refer to.
    assert {name: plan.count(column) for name, column in {"dispositions": "Relation [disposition_id", "alarms": "Relation [alarm_id",
            "model_predictions": "Relation [prediction_id"}.items()} == {"dispositions": 1, "alarms": 3, "model_predictions": 1}


def test_audit_deals_all_values_of_a_key_over_many_tasks(spark, data_root):
    plan = _plan(audit.audit_constraints(load_tables(spark, f"{data_root}/sf0.001")))
    # A join on one key would gather the values of the other keys, for which it is null, in one task.
    assert "Join" not in plan and plan.count("REPARTITION_BY_NUM") == len(audit.RULES)


def test_percentiles_sort_no_dispatches_globally(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    times = reports.dispatch_times(t["dispositions"], t["alarms"], t["cameras"], t["sites"])
    assert "rangepartitioning" not in _plan(reports.exact_percentiles(times))

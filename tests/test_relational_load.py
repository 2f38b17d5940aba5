"""Loaded tables keep all rules, rejected rows are accounted for, and reports join alarms without a shuffle."""

from __future__ import annotations

from collections import Counter

import pytest

from camwatch.operators import reports
from camwatch.operators.audit import RULES, audit_constraints
from camwatch.plans.relational_load import load_relational_tables
from camwatch.sources.tables import load_tables


def by_hand(tables):
    """(table, key, reason) of every rejected row, by one pass over the rows in order of their key."""
    loaded, found = {}, Counter()
    for table, rules in RULES.items():
        seen = {c: set() for c in (rules.key, *rules.unique)}
        for row in sorted(tables[table], key=lambda r: (r[rules.key] is None, r[rules.key])):
            if any(v is None for c, v in row.items() if c not in rules.nullable):
                reason = "not_null"
            elif any(row[c] not in values for c, values in rules.allowed.items()):
                reason = "check"
            elif any(row[c] not in loaded[parent] for c, (parent, _) in rules.references.items()):
                reason = "foreign_key"
            elif any(row[c] in values for c, values in seen.items()):
                reason = "duplicate"
            else:
                for c, values in seen.items():
                    values.add(row[c])
                continue
            found[table, row[rules.key], reason] += 1
        loaded[table] = seen[rules.key]
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_hold_after_loading(spark, data_root, scratch, folder):
    tables = load_tables(spark, f"{data_root}/{folder}")
    loaded = load_relational_tables(spark, tables, scratch)
    rows = {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}
    assert {(r.table_name, r.row_key, r.reason): r.rejected_count for r in loaded.report.collect()} == by_hand(rows)
    assert all(r.violations == 0 for r in audit_constraints(loaded.tables).collect())
    for name, df in tables.items():
        assert loaded.tables[name].schema.names == df.columns
        assert loaded.tables[name].count() + loaded.rejected[name].count() == df.count()


def test_reports_on_loaded_tables_move_no_alarms(spark, data_root, scratch):
    t = load_relational_tables(spark, load_tables(spark, f"{data_root}/sf0.001"), scratch).tables
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        times = reports.dispatch_times(t["dispositions"], t["alarms"], t["cameras"], t["sites"])
        plan = times._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [alarm_id" in plan and "hashpartitioning(alarm_id" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

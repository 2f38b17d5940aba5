"""Constraint audit: the relational schema's keys and rules, counted as violations.

Parquet enforces no keys, so this job counts what a database would have
refused: duplicate keys, NULLs, dangling references and values outside the
allowed sets. A table is read once: every value of its key columns is counted,
and so are the rows that break its NULL and value checks.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rules(NamedTuple):
    """A table's key, further unique columns, columns that may be NULL, references and allowed values."""
    key: str
    unique: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    references: dict[str, tuple[str, str]] = {}
    allowed: dict[str, tuple[str, ...]] = {}


RULES = {
    "sites": Rules("site_id"),
    "cameras": Rules("camera_id", references={"site_id": ("sites", "site_id")}, allowed={"status": ("active", "inactive")}),
    "alarms": Rules("alarm_id", references={"camera_id": ("cameras", "camera_id")}),
    "dispositions": Rules("disposition_id", unique=("alarm_id",), nullable=("dispatched_at",),
                          references={"alarm_id": ("alarms", "alarm_id")},
                          allowed={"outcome": ("false_alarm", "true_alarm", "ignored")}),
    "model_predictions": Rules("prediction_id", references={"alarm_id": ("alarms", "alarm_id")}),
}


def _audit_table(name: str, rules: Rules, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[name]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns if c not in rules.nullable])
    broken = {"not_null": missing} | {f"check_{c}": ~F.col(c).isin(*values) for c, values in rules.allowed.items()}
    keys = list(dict.fromkeys([rules.key, *rules.unique, *rules.references]))
    # Each row gives an entry per key column, and one without a value per other rule, which counts if the row breaks it.
    entries = [(F.col(k), F.lit(1)) for k in keys]
    entries += [(F.lit(None).cast("long"), F.when(rule, 1).otherwise(0)) for rule in broken.values()]
    place = {c: i for i, c in enumerate([*keys, *broken])}
    held = df.select(F.stack(F.lit(len(entries)), *[x for i, e in enumerate(entries) for x in (F.lit(i), *e)])
                     .alias("_of", "_value", "_row"))
    for column, (parent, key) in rules.references.items():
        # Known keys are counted along as no rows. A join would gather all entries of other columns in one task.
        held = held.unionByName(tables[parent].select(F.lit(place[column]).alias("_of"), F.col(key).alias("_value"), F.lit(0).alias("_row")))
    # An aggregation holds all values of its task, so they are dealt over many partitions, which Spark does not merge.
    partitions = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = held.where("_value is not null or _row = 1").repartition(partitions, "_of", "_value")
    counts = held.groupBy("_of", "_value").agg(F.sum("_row").alias("_rows"), F.min("_row").alias("_unknown"))

    def total(column: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_of") == place[column], value)), F.lit(0))

    def repeated(key: str) -> Column:
        return total(key, F.when(F.col("_value").isNull(), F.col("_rows")).otherwise(F.greatest(F.col("_rows") - 1, F.lit(0))))

    found = {"primary_key": repeated(rules.key)} | {c: total(c, F.col("_rows")) for c in broken}
    found |= {f"unique_{c}": repeated(c) for c in rules.unique}
    found |= {"foreign_key": total(c, F.when(F.col("_value").isNotNull() & (F.col("_unknown") == 1), F.col("_rows")))
              for c in rules.references}
    checks = counts.agg(*[value.alias(c) for c, value in found.items()])
    return checks.select(F.explode(F.create_map(*[x for c in found for x in (F.lit(c), F.col(c))]))
                         .alias("constraint_name", "violations")).select(
        F.lit(name).alias("table_name"), "constraint_name", F.col("violations").cast("long").alias("violations"))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, constraint_name) with the number of violations, zeros included."""
    return reduce(DataFrame.unionByName, [_audit_table(name, rules, tables) for name, rules in RULES.items()])

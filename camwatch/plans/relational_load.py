"""Load the relational tables with their rules enforced, stored so that joins on alarm_id need no shuffle."""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camwatch.operators.audit import RULES, Rules
from camwatch.session import configure_session

JOINED_ON = "alarm_id"


class Loaded(NamedTuple):
    tables: dict[str, DataFrame]
    rejected: dict[str, DataFrame]
    report: DataFrame


def judged_rows(df: DataFrame, rules: Rules, loaded: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``_reason``: the first rule that a row breaks, or NULL if it can be loaded.

    The rules are, in order: not_null, check (allowed values), foreign_key (into ``loaded``), and
    duplicate. Of rows that share a unique value, the one with the smallest key is loaded.
    """
    def marked(rows: DataFrame, broken, reason: str) -> DataFrame:
        return rows.withColumn("_reason", F.coalesce("_reason", F.when(broken, F.lit(reason))))

    rows = df.withColumn("_reason", F.lit(None).cast("string"))
    missing = [F.col(c).isNull() for c in df.columns if c not in rules.nullable]
    rows = marked(rows, reduce(lambda a, b: a | b, missing), "not_null")
    for column, values in rules.allowed.items():
        rows = marked(rows, ~F.col(column).isin(*values), "check")
    for column, (parent, key) in rules.references.items():
        known = loaded[parent].select(F.col(key).alias(column), F.lit(True).alias("_known"))
        rows = marked(rows.join(known, column, "left"), F.col("_known").isNull(), "foreign_key").select(*df.columns, "_reason")
    for column in (rules.key, *rules.unique):
        # Rejected rows sort last, so they never stand for a value.
        order = Window.partitionBy(column).orderBy(F.col("_reason").isNotNull(), rules.key, *df.columns)
        rows = marked(rows.withColumn("_place", F.row_number().over(order)), F.col("_place") > 1, "duplicate").drop("_place")
    return rows


def load_relational_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, buckets: int | None = None) -> Loaded:
    """Write the rows of ``tables`` that keep all rules under ``root``, and the others apart with their reasons.

    A table is loaded after those it refers to, so a rejected row takes its dependants along. Tables
    with an ``alarm_id`` are stored in ``buckets`` by it (as many as there are shuffle partitions by
    default): reports on the loaded tables join them without moving a row. Such tables are known to the
    session's catalog under a name of their own. The report has one row per table_name, row_key and
    reason with rejected_count.
    """
    configure_session(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"camwatch_{uuid.uuid4().hex[:12]}"
    loaded, rejected, reports = {}, {}, []
    for table, rules in RULES.items():
        judged = judged_rows(tables[table], rules, loaded).persist()
        try:
            judged.where("_reason is not null").withColumnRenamed("_reason", "reason").write.mode("error").parquet(
                f"{root}/rejected/{table}")
            good, path = judged.where("_reason is null").drop("_reason"), f"{root}/loaded/{table}"
            if JOINED_ON in good.columns:
                (good.repartition(buckets, JOINED_ON).write.mode("error").format("parquet").bucketBy(buckets, JOINED_ON)
                 .sortBy(JOINED_ON).option("path", path).saveAsTable(f"{name}_{table}"))
                loaded[table] = spark.table(f"{name}_{table}")
            else:
                good.write.mode("error").parquet(path)
                loaded[table] = spark.read.parquet(path)
        finally:
            judged.unpersist()
        rejected[table] = spark.read.parquet(f"{root}/rejected/{table}")
        reports.append(rejected[table].groupBy(F.lit(table).alias("table_name"), F.col(rules.key).alias("row_key"), "reason")
                       .agg(F.count("*").alias("rejected_count")))
    return Loaded(loaded, rejected, reduce(DataFrame.unionByName, reports))

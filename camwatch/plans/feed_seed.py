"""Load an alarm CSV export into the alarm store, so that the store also covers the export's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camwatch.functions.timestamps import parse_zoned_timestamp
from camwatch.operators.ingest import upsert_alarms
from camwatch.session import configure_session
from camwatch.sources.csv_io import read_alarms_csv

FILLED = ["alarm_id", "camera_id", "alarm_type"]


def seed_alarm_store(spark: SparkSession, csv: str, current: DataFrame, target: str, rejected: str) -> DataFrame:
    """Write ``current`` with the alarms of headed CSV at ``csv`` laid over it to ``target``, and return it.

    Of rows that share an alarm_id the last one in file order holds, whatever its time, and takes the
    place of a stored alarm entirely; its metadata is null. Rows with an empty field, or with a time
    that is not ISO-8601 with a zone, go to ``rejected`` with the fields at fault. The store is one Spark write,
    whose files appear when all are complete. Loading again changes nothing but ``ingested_at``.
    """
    configure_session(spark)
    faults = [F.when(F.col(c) == "", F.lit(c)) for c in FILLED] + [F.when(F.col("event_ts").isNull(), F.lit("timestamp"))]
    rows = (read_alarms_csv(spark, csv, with_order=True).withColumn("event_ts", parse_zoned_timestamp("timestamp"))
            .withColumn("reasons", F.array_compact(F.array(*faults))))
    (rows.where(F.size("reasons") > 0).select("file_order.file", *FILLED, "timestamp", "reasons")
     .write.mode("error").parquet(rejected))
    loaded = (rows.where(F.size("reasons") == 0).groupBy("alarm_id")
              .agg(F.max_by(F.struct("camera_id", "event_ts", "alarm_type"), "file_order").alias("last"))
              .select("alarm_id", "last.*", F.lit(None).cast("string").alias("metadata")))
    upsert_alarms(current, loaded).write.mode("error").parquet(target)
    return spark.read.parquet(target)

"""Rebuild the alarm store from text files of ingestion requests, such as its own JSON-lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camwatch.operators.ingest import (
    STATUS_ACCEPTED,
    accepted_items,
    admit_requests,
    exploded_items,
    latest_arrivals,
    parsed_requests,
    stamped,
    upsert_alarms,
    validate_exploded,
)
from camwatch.session import configure_session
from camwatch.sources.request_files import read_request_lines


def restore_alarm_store(spark: SparkSession, files: str, target: str, rejected: str,
                        current: DataFrame | None = None) -> DataFrame:
    """Load the requests in ``files`` into a new store at ``target`` and return it.

    Every line is a request of its own, an alarm or an array of alarms, and is accepted only if all of
    its alarms are valid. Where alarms share an id, the last line holds. Other lines go to ``rejected``
    with their file and reasons. With ``current``, the loaded alarms are added to that store's rows.

    The store is one Spark write, whose files appear when all of them are complete, after the rejected
    lines have been written. Loading the same files again gives the same alarms with a new load time.
    """
    configure_session(spark)
    lines = read_request_lines(spark, files)
    parsed = parsed_requests(lines).persist()
    validated = validate_exploded(exploded_items(parsed)).persist()
    admitted = admit_requests(lines, validated, parsed).persist()
    try:
        (admitted.where(F.col("status") != STATUS_ACCEPTED).join(parsed.select("request_id", "body"), "request_id")
         .select("request_id.file", "status", "reasons", "body").write.mode("error").parquet(rejected))
        loaded = latest_arrivals(accepted_items(validated, admitted))
        store = stamped(loaded) if current is None else upsert_alarms(current, loaded)
        store.write.mode("error").parquet(target)
    finally:
        for df in (admitted, validated, parsed):
            df.unpersist()
    return spark.read.parquet(target)

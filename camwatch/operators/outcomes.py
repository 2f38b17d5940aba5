"""Reports on how requests and predictions fared: ingestion health and model outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camwatch.functions.numeric import round_ratio_half_away
from camwatch.operators.ingest import STATUS_ACCEPTED, STATUS_EMPTY, STATUS_INVALID, admit_requests


def ingest_request_metrics(requests: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: distinct requests by status, their error rate, alarms ingested, redeliveries."""
    hour = F.date_trunc("hour", "received_at").alias("hour_start")

    def number(status: str, name: str):
        return F.count_if(F.col("status") == status).alias(name)

    admitted = admit_requests(requests).groupBy(hour).agg(
        F.count("*").alias("request_count"), number(STATUS_ACCEPTED, "accepted_count"),
        number(STATUS_INVALID, "invalid_count"), number(STATUS_EMPTY, "empty_count"),
        F.coalesce(F.sum("ingested_count"), F.lit(0)).alias("ingested_items"))
    received = requests.groupBy(hour).agg(F.count("*").alias("rows"))
    return admitted.join(received, "hour_start").select(
        "hour_start", "request_count", "accepted_count", "invalid_count", "empty_count",
        round_ratio_half_away(F.col("invalid_count") + F.col("empty_count"), "request_count", 4).alias("error_rate"),
        "ingested_items", (F.col("rows") - F.col("request_count")).alias("redelivery_count")).orderBy("hour_start")


def model_outcomes(predictions: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Per model version, class and tenth of confidence: predictions, and how operators judged their alarms.

    A prediction counts once whether or not its alarm was judged. Each pair of a prediction and a
    disposition of its alarm counts as true or false alarm if the outcome is exactly that.
    """
    # One row per alarm, so that the join gives each prediction once.
    judged = dispositions.where(F.col("outcome").isin("true_alarm", "false_alarm")).groupBy("alarm_id").agg(
        F.count_if(F.col("outcome") == "true_alarm").alias("true"), F.count_if(F.col("outcome") == "false_alarm").alias("false"))
    band = F.least(F.floor(F.col("confidence") * 10), F.lit(9)).cast("long").alias("confidence_band")
    counted = predictions.join(judged, "alarm_id", "left").groupBy("model_version", "predicted_class", band).agg(
        F.count("*").alias("prediction_count"), F.coalesce(F.sum("true"), F.lit(0)).alias("true_alarm_count"),
        F.coalesce(F.sum("false"), F.lit(0)).alias("false_alarm_count"))
    return counted.withColumn("true_alarm_share", round_ratio_half_away(
        "true_alarm_count", F.col("true_alarm_count") + F.col("false_alarm_count"), 4))

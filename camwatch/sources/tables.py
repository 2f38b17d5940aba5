"""Readers for the relational alarm tables and the alarm feed, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SITES = StructType([
    StructField("site_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("customer_name", StringType()),
    StructField("site_name", StringType()),
    StructField("region", StringType()),
    StructField("timezone", StringType()),
])
CAMERAS = StructType([
    StructField("camera_id", LongType()),
    StructField("site_id", LongType()),
    StructField("camera_name", StringType()),
    StructField("status", StringType()),
    StructField("installed_at", DateType()),
])
ALARMS = StructType([
    StructField("alarm_id", LongType()),
    StructField("camera_id", LongType()),
    StructField("alarm_ts", TimestampType()),
    StructField("alarm_type", StringType()),
])
DISPOSITIONS = StructType([
    StructField("disposition_id", LongType()),
    StructField("alarm_id", LongType()),
    StructField("outcome", StringType()),
    StructField("operator_id", LongType()),
    StructField("acknowledged_at", TimestampType()),
    StructField("dispatched_at", TimestampType()),
])
MODEL_PREDICTIONS = StructType([
    StructField("prediction_id", LongType()),
    StructField("alarm_id", LongType()),
    StructField("predicted_class", StringType()),
    StructField("confidence", DecimalType(4, 3)),
    StructField("model_version", StringType()),
    StructField("predicted_at", TimestampType()),
])
ALARM_FEED = StructType([
    StructField("alarm_id", StringType()),
    StructField("timestamp", StringType()),
    StructField("camera_id", StringType()),
    StructField("alarm_type", StringType()),
])
ALARM_STORE = StructType([
    StructField("alarm_id", StringType()),
    StructField("camera_id", StringType()),
    StructField("event_ts", TimestampType()),
    StructField("alarm_type", StringType()),
    StructField("metadata", StringType()),
    StructField("ingested_at", TimestampType()),
])
INGEST_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

SCHEMAS: dict[str, StructType] = {
    "sites": SITES,
    "cameras": CAMERAS,
    "alarms": ALARMS,
    "dispositions": DISPOSITIONS,
    "model_predictions": MODEL_PREDICTIONS,
    "alarm_feed": ALARM_FEED,
    "alarm_store": ALARM_STORE,
    "ingest_requests": INGEST_REQUESTS,
}

RELATIONAL = ("sites", "cameras", "alarms", "dispositions", "model_predictions")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table data."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table with its declared types, columns bound by name."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


def load_tables(spark: SparkSession, data_dir: str, names=RELATIONAL,
                register_views: bool = False) -> dict[str, DataFrame]:
    """The named tables with declared types; optionally also as temp views for SQL."""
    tables = {name: read_table(spark, data_dir, name) for name in names}
    if register_views:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


def read_feed_with_row_index(spark: SparkSession, path: str) -> DataFrame:
    """The alarm feed's four text columns plus ``row_index``, the row's position in its file.

    For a table stored as one Parquet file this is the stored row order; the
    index comes from the scan itself, so no sort or shuffle is needed.
    """
    df = spark.read.parquet(path)
    return df.select(
        F.col("_metadata.row_index").alias("row_index"),
        *[F.col(f.name).cast("string").alias(f.name) for f in ALARM_FEED.fields],
    )

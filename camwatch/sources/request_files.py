"""Ingestion requests kept as text files, one request body per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """One request per line of the text files at ``path``: request_id, received_at and body.

    Only line feeds end a line: JSON text may hold other characters that Unicode counts as line ends,
    and a carriage return before the feed is blank space to JSON. ``request_id`` is a struct that sorts
    requests by file and line; ``received_at`` is the load time.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"))
    return spark.read.option("lineSep", "\n").text(path).select(
        place.alias("request_id"), F.current_timestamp().alias("received_at"), F.col("value").alias("body"))

"""Headed CSV in and out in the common spreadsheet dialect (minimal quoting, CRLF)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from camwatch.sources.tables import ALARM_FEED

# Writer options matching the usual CSV dialect: quote only fields holding a
# comma, quote or line break; double embedded quotes; CRLF line ends; empty
# strings stay empty; no whitespace trimming.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


MALFORMED = "_malformed"


class AlarmsCsv(NamedTuple):
    alarms: DataFrame
    malformed: DataFrame


def read_alarms_csv(spark: SparkSession, path: str, with_order: bool = False, split_files: bool = False) -> DataFrame:
    """Read headed alarm CSV, binding columns by header name and ignoring extra ones.

    A row whose number of fields is not the header's fails the job; ``alarms_csv_parts`` sets such
    rows aside instead. Quoted fields may hold line breaks, so each file is read by one task. Where
    no field does, ``split_files`` lets several tasks share a large file. Line breaks of two characters
    within a field read as line feeds.

    Every column is text; an empty field reads as the empty string. With
    ``with_order`` the result also carries ``file_order``, a struct that sorts
    rows in file order (part file name, split offset, then position within the
    split) without shuffling anything.
    """
    raw = _reader(spark, split_files).option("mode", "FAILFAST").schema(_header(spark, path)).csv(path)
    return raw.select(*_alarm_fields(), *([_file_order()] if with_order else []))


def alarms_csv_parts(spark: SparkSession, path: str, split_files: bool = False) -> AlarmsCsv:
    """The rows of headed alarm CSV, and apart from them the malformed ones: file, alarm_id, record and reason."""
    header = _header(spark, path)
    read = _reader(spark, split_files).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED)
    rows = read.schema(StructType([*header.fields, StructField(MALFORMED, StringType())])).csv(path)
    # Spark gives the whole record of a row with too few or too many fields.
    malformed = rows.where(F.col(MALFORMED).isNotNull()).select(
        F.col("_metadata.file_path").alias("file"), "alarm_id", F.col(MALFORMED).alias("record"),
        F.lit(f"not {len(header)} fields").alias("reason"))
    return AlarmsCsv(rows.where(F.col(MALFORMED).isNull()).select(*_alarm_fields()), malformed)


def _reader(spark: SparkSession, split_files: bool) -> DataFrameReader:
    # Without column pruning every field is parsed, so that a malformed row is always noticed.
    return spark.read.options(**CSV_READ_OPTIONS, multiLine=str(not split_files), columnPruning="false")


def _header(spark: SparkSession, path: str) -> StructType:
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).schema
    missing = [f.name for f in ALARM_FEED.fields if f.name not in header.names]
    if missing:
        raise ValueError(f"alarm CSV at {path} lacks columns {missing}")
    return header


def _alarm_fields() -> list[Column]:
    return [F.coalesce(F.col(f.name), F.lit("")).alias(f.name) for f in ALARM_FEED.fields]


def _file_order() -> Column:
    return F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("pos")).alias("file_order")


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write ``df`` as headed CSV part files; with ``order_by`` the parts are in that order."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("error").options(**CSV_WRITE_OPTIONS).csv(path)

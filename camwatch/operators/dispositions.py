"""Disposition store: dispositions carrying their alarm's camera and time, stored by UTC month.

Lookups by camera and alarm-time range read only the months that overlap
the range (partition pruning on ``alarm_month``) and, within a month, skip
row groups by the camera/time sort.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camwatch.sources.versioned import VersionedTable

STORE_COLUMNS = [
    "disposition_id", "alarm_id", "camera_id", "alarm_ts", "outcome", "operator_id",
    "acknowledged_at", "dispatched_at", "created_at", "alarm_month",
]
LOOKUP_COLUMNS = STORE_COLUMNS[:8]
FOLD_AT = 8
STORE_SCHEMA = ("disposition_id long, alarm_id long, camera_id long, alarm_ts timestamp, outcome string, operator_id long, "
                "acknowledged_at timestamp, dispatched_at timestamp, created_at timestamp, alarm_month date")


def alarm_locations(alarms: DataFrame) -> DataFrame:
    """One row per alarm_id with its camera and time; exact repeats of an alarm collapse to one."""
    return alarms.select("alarm_id", "camera_id", "alarm_ts").dropDuplicates(["alarm_id"])


def month_start(ts: Column) -> Column:
    """First day of the timestamp's UTC month (session zone is UTC)."""
    return F.trunc(F.to_date(ts), "month")


def enrich_dispositions(dispositions: DataFrame, alarms: DataFrame, created_at=None) -> tuple[DataFrame, DataFrame]:
    """(store rows, orphans): dispositions with camera, alarm time and month; and those matching no alarm.

    Alarms are first cut to the ids the dispositions name (a semi-join, which
    Spark broadcasts when the dispositions are a small micro-batch), so only
    matched alarms are de-duplicated rather than the whole alarms table.
    """
    wanted = dispositions.select("alarm_id").distinct()
    located = alarm_locations(alarms.join(wanted, "alarm_id", "left_semi"))
    stamp = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    rows = (
        dispositions.join(located, "alarm_id")
        .withColumn("created_at", stamp)
        .withColumn("alarm_month", month_start(F.col("alarm_ts")))
        .select(*STORE_COLUMNS)
    )
    orphans = dispositions.join(located.select("alarm_id"), "alarm_id", "left_anti")
    return rows, orphans


def _by_month(rows: DataFrame):
    """A writer of store rows partitioned by month, each month's files sorted by camera and time.

    Range-partitioning on (month, camera, time) gives several evenly sized
    files per busy month instead of one task per month.
    """
    order = ["alarm_month", "camera_id", "alarm_ts"]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .write.mode("error").format("parquet").partitionBy("alarm_month"))


def write_store(rows: DataFrame, path: str) -> None:
    """Write store rows to a new folder, by month."""
    _by_month(rows).save(path)


def write_store_table(rows: DataFrame, table: str, path: str) -> None:
    """Write store rows as ``table`` of the session's catalog, by month, with its files under ``path``."""
    _by_month(rows).option("path", path).saveAsTable(table)


def expire_months(spark, table: str, as_of, months: int = 24) -> list[str]:
    """Drop the months that retention no longer keeps from the catalog's ``table``; returns them.

    The catalog drops them in one step. No file is rewritten or deleted: those of dropped months are left to
    the owner of the folder.
    """
    first = first_kept_month(as_of, months).isoformat()
    stored = [r.partition.split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]  # one per month
    expired = sorted(month for month in stored if month < first)
    if expired:
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION (alarm_month = DATE'{m}')" for m in expired))
    return expired


def publish_store(spark, root: str, rows: DataFrame, orphans: DataFrame, batch: str | None = None,
                  alarm_files: str = "") -> int | None:
    """Publish store rows and their orphan report as one version of the store at ``root``.

    A full build publishes the next version, which replaces the store for
    readers; a stream publishes one version per micro-batch, and a ``batch``
    already published is skipped, so a replay stores nothing twice. Returns
    the version written, or None when skipped.

    Streamed versions are folded in levels: the batch that would be the
    FOLD_AT-th version of a level takes in the others' rows and joins the next
    level. Readers thus meet few versions however long the stream runs, and a
    row is rewritten once per level.

    A streamed version also records which ``alarm_files`` (see ``state_of_files``)
    its orphans were tried against. Orphans tried against the same files earlier
    keep waiting where they are; ``orphans`` takes the place of all others.
    """
    table = VersionedTable(spark, root)
    if batch is not None and table.has_batch(batch):
        return None
    v = table.next_version()
    datasets = {}
    if batch is not None:
        levels, level = _version_levels(table), 0
        while len(same := [old for old, own in levels.items() if own == level]) >= FOLD_AT - 1:
            folded = table.read_all("store", STORE_SCHEMA, same)
            rows = rows if folded is None else rows.unionByName(folded.select(*STORE_COLUMNS))
            levels = {old: own for old, own in levels.items() if own != level}
            level += 1
        waiting = {old: files for old, files in _waiting_versions(table).items() if files and files == alarm_files}
        datasets = {"batches": table.with_batch(batch),
                    "waiting": spark.createDataFrame([*waiting.items(), (v, alarm_files)],
                                                     "version int, alarm_files string").coalesce(1),
                    "levels": spark.createDataFrame([*levels.items(), (v, level)], "version int, level int").coalesce(1)}
    table.write(v, datasets, writers={
        "store": lambda path: write_store(rows, path),
        "orphans": lambda path: orphans.write.mode("error").parquet(path),
    })
    return v


def _version_levels(table: VersionedTable) -> dict[int, int]:
    """The versions that make up a streamed store, oldest first, and how often each was folded."""
    levels = table.read_if_written("levels")
    if levels is None:
        return dict.fromkeys(table.committed_versions(), 0)
    return {r.version: r.level for r in levels.orderBy("version").collect()}  # a few rows per level


def read_published_store(spark, root: str, appended: bool = False) -> DataFrame:
    """The store at ``root``: the latest build, or with ``appended`` the rows of every published batch."""
    table = VersionedTable(spark, root)
    if table.latest() is None:
        raise FileNotFoundError(f"no published disposition store at {root}")
    df = table.read_all("store", STORE_SCHEMA, list(_version_levels(table)) if appended else [table.latest()])
    return df.select(*STORE_COLUMNS)


def state_of_files(df: DataFrame) -> str:
    """A short name for the set of files that ``df`` reads; empty if it reads none."""
    files = sorted(df.inputFiles())
    return hashlib.sha256("\n".join(files).encode()).hexdigest() if files else ""


def _waiting_versions(table: VersionedTable) -> dict[int, str]:
    """The versions whose orphans still match no alarm, and the alarm files these were last tried against."""
    waiting = table.read_if_written("waiting")
    if waiting is None:
        latest = table.latest()
        return {} if latest is None else {latest: ""}
    return {r.version: r.alarm_files for r in waiting.collect()}  # a row per batch since alarms last arrived


def read_published_orphans(spark, root: str, untried: str | None = None) -> DataFrame | None:
    """Dispositions that match no alarm as of the newest version; None if there are none to read.

    With ``untried``, only those not yet tried against the alarm files of that state.
    """
    table = VersionedTable(spark, root)
    versions = [v for v, files in _waiting_versions(table).items() if not untried or files != untried]
    return table.read_all("orphans", versions=versions)


def read_store(spark, path: str, keep_from=None) -> DataFrame:
    """The store as a DataFrame; with ``keep_from`` only months on or after it (pruned at listing)."""
    df = spark.read.parquet(path)
    if keep_from is not None:
        df = df.where(F.col("alarm_month") >= F.lit(keep_from).cast("date"))
    return df.select(*STORE_COLUMNS)


def first_kept_month(as_of: datetime | date | str, months: int = 24) -> date:
    """First month kept by a retention of ``months`` months including as_of's own UTC month."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, datetime) and as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc)
    index = as_of.year * 12 + (as_of.month - 1) - (months - 1)
    return date(index // 12, index % 12 + 1, 1)


def lookup_dispositions(store: DataFrame, camera_id: int, start, end, outcome: str | None = None) -> DataFrame:
    """One camera's store rows with alarm_ts in ``[start, end)``, optionally of one outcome.

    The explicit month range lets Spark prune partitions; a filter on
    ``alarm_ts`` alone would not.
    """
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    cond = (
        (F.col("alarm_month") >= month_start(lo)) & (F.col("alarm_month") <= month_start(hi - F.expr("interval 1 microsecond")))
        & (F.col("camera_id") == F.lit(camera_id))
        & (F.col("alarm_ts") >= lo) & (F.col("alarm_ts") < hi)
    )
    if outcome is not None:
        cond = cond & (F.col("outcome") == F.lit(outcome))
    return store.where(cond).select(*LOOKUP_COLUMNS)

"""Applying ingestion requests to the versioned alarm store, batch or micro-batch at a time.

Each application parses and validates the requests, admits or rejects each
request whole, upserts accepted items by alarm_id (last arrival wins), and
publishes one new store version together with the ids of the requests it
applied, the quarantined requests and the per-request ingested counts.
Requests whose ids an earlier version already applied are skipped, so
redeliveries and replayed micro-batches change nothing.

The store is hash-bucketed by alarm_id. A batch does not rewrite buckets: it
adds its alarms as a set of changes, which readers lay over the buckets. Once
``merge_after`` sets have gathered, the next batch folds them into the buckets
they touch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camwatch.operators.ingest import (
    STATUS_ACCEPTED,
    STORE_COLUMNS,
    exploded_items,
    validate_exploded,
    accepted_items,
    admit_requests,
    latest_arrivals,
    latest_per_camera,
    parsed_requests,
    stamped,
    upsert_alarms,
)
from camwatch.session import configure_session
from camwatch.sources.versioned import BUCKET, VersionedTable, hash_bucket

STORE = "store"
CHANGES = "changes"
APPLIED = "applied"
QUARANTINE = "quarantine"
INGESTED = "ingested"
LATEST = "latest"
LAYOUT = "layout"
CAMERA_ROWS = "camera_rows"


APPLIED_RANGE = 1 << 20  # request ids per applied-id bucket


def id_range(col: str) -> Column:
    """The applied-id bucket of a request id: its range of APPLIED_RANGE consecutive ids."""
    return F.floor(F.col(col) / F.lit(APPLIED_RANGE)).cast("long")


class Applied(NamedTuple):
    version: int | None
    store: DataFrame


class AlarmStore:
    """The alarm store at ``root``; before the first version it is ``base`` (the initial table)."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame, latest_n: int | None = None,
                 buckets: int = 64, latest_depth: int | None = None, merge_after: int = 16):
        configure_session(spark)
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.base = base.select(*STORE_COLUMNS)
        self.merge_after = merge_after
        self.latest_n = latest_n
        self.latest_depth = latest_depth or (2 * latest_n if latest_n else None)
        kept = self.table.read(LAYOUT) if self.table.latest() is not None else None
        self.buckets = buckets if kept is None else kept.first().buckets  # a stored table keeps its own number

    def current(self) -> DataFrame:
        """Every alarm as of the newest version."""
        return self._rows()

    def _rows(self, buckets: list[int] | None = None) -> DataFrame:
        """The alarms of ``buckets`` (all by default): stored rows, with later changes in their place."""
        if self.table.bucket_paths(STORE) is None:
            return self.base
        stored = self.table.read_buckets(STORE, buckets)
        stored = self.base.limit(0) if stored is None else stored.select(*STORE_COLUMNS)
        changes = self.table.read_buckets(CHANGES)
        if changes is None:
            return stored
        if buckets is not None:
            changes = changes.where(hash_bucket("alarm_id", self.buckets).isin(buckets))
        newest = changes.groupBy("alarm_id").agg(
            F.max_by(F.struct(*STORE_COLUMNS[1:]), "change").alias("row")).select("alarm_id", "row.*")
        return stored.join(newest.select("alarm_id"), "alarm_id", "left_anti").unionByName(newest)

    def latest(self) -> DataFrame:
        """The latest-alarms-per-camera table (top ``latest_n``) as of the current version."""
        if self.latest_n is None:
            raise ValueError("this store keeps no latest-alarms table")
        return self._buffer().where(F.col("recency_rank") <= self.latest_n)

    def _buffer(self) -> DataFrame:
        kept = self.table.read(LATEST)
        return latest_per_camera(self.base, self.latest_depth) if kept is None else kept

    def _camera_rows(self) -> DataFrame:
        kept = self.table.read(CAMERA_ROWS)
        if kept is None:
            return self.base.groupBy("camera_id").agg(F.count(F.lit(1)).alias("rows"))
        return kept

    def applied_ids(self) -> DataFrame | None:
        """Every request id applied so far."""
        return self.table.read_buckets(APPLIED)

    def quarantine(self) -> DataFrame | None:
        return self.table.read_all(QUARANTINE)

    def ingested(self) -> DataFrame | None:
        return self.table.read_all(INGESTED)

    def _applied_in(self, ranges: list[int]) -> DataFrame | None:
        return self.table.read_buckets(APPLIED, ranges)

    def apply(self, requests: DataFrame, batch_time=None) -> Applied:
        """Apply ``requests`` (request_id, received_at, body) and publish a new version.

        Nothing is written when every request was applied before.
        """
        requests = requests.select("request_id", "received_at", "body")
        # Applied ids are kept by id range; ids grow with arrival, so a batch
        # looks up (and later rewrites) only the few ranges its own ids fall in.
        ranges = [r[0] for r in requests.select(id_range("request_id")).distinct().collect()]
        seen = self._applied_in(ranges)
        fresh = requests if seen is None else requests.join(seen.select("request_id"), "request_id", "left_anti")
        parsed = parsed_requests(fresh).persist()
        held = [parsed]
        try:
            if parsed.isEmpty():
                return Applied(None, self.current())
            validated = validate_exploded(exploded_items(parsed)).persist()
            held.append(validated)
            admitted = admit_requests(fresh, validated, parsed).persist()
            held.append(admitted)
            incoming = latest_arrivals(accepted_items(validated, admitted)).persist()
            held.append(incoming)
            version = self.table.next_version()
            applied = admitted.select("request_id")
            if seen is not None:
                applied = seen.select("request_id").unionByName(applied)
            datasets = {
                LAYOUT: self.spark.range(1).select(F.lit(self.buckets).alias("buckets")),
                QUARANTINE: admitted.where(F.col("status") != STATUS_ACCEPTED)
                .join(parsed.select("request_id", "body"), "request_id"),
                INGESTED: admitted.where(F.col("status") == STATUS_ACCEPTED)
                .select("request_id", "received_at", "ingested_count"),
            }
            if self.latest_n is not None:
                old_rows = self._rows(self._buckets_of(incoming)).join(
                    incoming.select("alarm_id"), "alarm_id", "left_semi")
                buffer, camera_rows = refresh_latest_buffer(
                    self._buffer(), self._camera_rows(), old_rows, incoming, self.latest_n, self.latest_depth,
                    lambda: upsert_alarms(self._rows(), incoming, batch_time))
                datasets[LATEST] = buffer
                datasets[CAMERA_ROWS] = camera_rows
            self.table.write(version, datasets, bucketed={
                **self._upserted(incoming, version, batch_time),
                APPLIED: (applied.withColumn(BUCKET, id_range("request_id")), ranges),
            })
            return Applied(version, self.current())
        finally:
            for df in held:
                df.unpersist()


    def _buckets_of(self, alarms: DataFrame) -> list[int]:
        return [r[0] for r in alarms.select(hash_bucket("alarm_id", self.buckets)).distinct().collect()]  # at most `buckets`

    def _upserted(self, incoming: DataFrame, version: int, batch_time) -> dict[str, tuple[DataFrame | None, list[int]]]:
        """What ``version`` writes of the store: the batch's alarms alone, or the buckets that changes have touched."""
        waiting = self.table.bucket_paths(CHANGES)
        if waiting is not None and len(waiting) < self.merge_after:
            changes = stamped(incoming, batch_time).withColumn("change", F.lit(version)).withColumn(BUCKET, F.lit(version))
            return {STORE: (None, []), CHANGES: (changes, [version])}
        if waiting is None:  # the first version takes in the whole initial table
            touched = list(range(self.buckets))
        else:
            changes = self.table.read_buckets(CHANGES)
            ids = incoming.select("alarm_id")
            touched = self._buckets_of(ids if changes is None else ids.unionByName(changes.select("alarm_id")))
        merged = upsert_alarms(self._rows(touched), incoming, batch_time)
        return {STORE: (merged.withColumn(BUCKET, hash_bucket("alarm_id", self.buckets)), touched),
                CHANGES: (None, list(waiting or ()))}


def refresh_latest_buffer(buffer: DataFrame, camera_rows: DataFrame, old_rows: DataFrame, incoming: DataFrame,
                          n: int, depth: int, store_after) -> tuple[DataFrame, DataFrame]:
    """Update the per-camera buffer of newest alarms (up to ``depth``) without reading the store.

    The buffer always holds a prefix of each camera's alarms in recency
    order. After an upsert, rows that were replaced leave it, and an incoming
    row joins it when it is newer than the camera's oldest buffered row (or
    the buffer held all of the camera's rows); the result is again a prefix.
    Only a camera whose buffer falls short of ``min(n, its row count)`` is
    recomputed from the store (``store_after()``), and the store is read only
    when such a camera exists. Returns (buffer, per-camera row counts).
    """
    # Row counts per camera after the upsert: +1 where an alarm lands, -1 where it left.
    moves = incoming.select("camera_id", F.lit(1).alias("d")).unionByName(
        old_rows.select("camera_id", F.lit(-1).alias("d")))
    rows_after = (
        camera_rows.select("camera_id", F.col("rows").alias("d")).unionByName(moves)
        .groupBy("camera_id").agg(F.sum("d").alias("rows"))
        .where(F.col("rows") > 0)
    )
    order_key = F.struct(F.col("event_ts"), F.col("alarm_id"))
    stats = (
        buffer.groupBy("camera_id").agg(F.count(F.lit(1)).alias("_b"), F.min(order_key).alias("_low"))
        .join(camera_rows, "camera_id", "left")
        .select("camera_id", "_low", (F.col("_b") >= F.coalesce(F.col("rows"), F.lit(0))).alias("_complete"))
    )
    cols = ["alarm_id", "camera_id", "event_ts", "alarm_type", "metadata"]
    surviving = buffer.select(*cols).join(incoming.select("alarm_id"), "alarm_id", "left_anti")
    joining = (
        incoming.select(*cols).join(stats, "camera_id", "left")
        .where(F.col("_low").isNull() | F.col("_complete") | (order_key > F.col("_low")))
        .select(*cols)
    )
    merged = latest_per_camera(surviving.unionByName(joining), depth)
    short = (
        merged.groupBy("camera_id").agg(F.count(F.lit(1)).alias("_b"))
        .join(rows_after, "camera_id", "right")
        .where(F.coalesce(F.col("_b"), F.lit(0)) < F.least(F.col("rows"), F.lit(n)))
        .select("camera_id")
    ).persist()
    if short.isEmpty():
        short.unpersist()
        return merged, rows_after
    rebuilt = latest_per_camera(store_after().join(short, "camera_id", "left_semi"), depth)
    result = merged.join(short, "camera_id", "left_anti").unionByName(rebuilt)
    return result, rows_after


def single_item_upsert(current: DataFrame, requests: DataFrame, batch_time=None) -> DataFrame:
    """Upsert every valid item as if it were its own request (an invalid sibling does not block it)."""
    validated = validate_exploded(exploded_items(parsed_requests(requests)))
    return upsert_alarms(current, latest_arrivals(validated), batch_time)

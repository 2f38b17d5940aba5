"""Structured Streaming jobs: ingestion, derived-table upkeep, event grouping and the disposition store.

Every job keeps a checkpoint, so a stopped job resumes where it left off.
Jobs whose output must be replaced (not appended) write it through
``foreachBatch`` into versioned tables, published atomically per micro-batch
and idempotent on replay. ``run`` drives a query until its available input
is consumed; pass ``once=False`` to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from camwatch.functions.numeric import micros_from_seconds
from camwatch.operators.dispositions import enrich_dispositions, publish_store, read_published_orphans, state_of_files
from camwatch.operators.events import (
    DAY_MICROS,
    anomalous_cameras,
    camera_period_counts,
    with_bucket_context,
)
from camwatch.operators.feed import type_feed
from camwatch.operators.trailing import trailing_counts
from camwatch.plans.ingestion import AlarmStore
from camwatch.session import configure_session
from camwatch.sources.tables import SCHEMAS, table_path
from camwatch.sources.versioned import BUCKET, VersionedTable


def read_stream(spark: SparkSession, table: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet table ``table`` from ``folder`` with the table's fixed schema.

    Files are taken in arrival order, ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Table ``table`` of a folder of tables as a stream, whether it is one Parquet file or a folder of them.

    Spark streams a single file only if its path is a pattern, so the name is written as one.
    """
    return read_stream(spark, table, table_path(data_dir, f"{{{table}}}"))


def run(query: StreamingQuery, once: bool = True) -> StreamingQuery:
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def ingest_stream(requests: DataFrame, store: AlarmStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Apply each micro-batch of ingestion requests to ``store`` as one published version.

    No watermark: requests are never dropped for lateness. A replayed
    micro-batch finds its request ids applied and writes nothing.
    """
    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        store.apply(batch)

    writer = requests.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, once).start(), once)


EVENT_PIECES = ("camera_id long, start timestamp, end timestamp, alarm_count long, alarm_types array<string>")


def _append(df: DataFrame, path: str, checkpoint: str, once: bool) -> StreamingQuery:
    """Append the stream to Parquet files at ``path``; their log makes each micro-batch appear whole and once."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, once).start(), once)


def group_events_stream(alarms: DataFrame, sink_path: str, checkpoint: str, threshold_seconds: float = 60,
                        lateness: str = "14 days", once: bool = True) -> list[StreamingQuery]:
    """Chain streamed alarms into per-camera events with session windows; append each event once closed.

    Two queries work in a row, so that no task keeps all open alarms of a busy camera:

    - The first chains alarms per camera and hour, and appends each piece to files once the watermark
      (latest alarm time minus ``lateness``) passes its last alarm plus the gap.
    - The second chains pieces that lie within the gap of each other. Pieces arrive at most an hour and
      a gap after later ones, which is all that it waits for.

    ``end`` is the last alarm's time. An event is appended once a piece that starts over an hour later
    has closed. Alarms later than the lateness bound may be dropped. Returns both queries.
    """
    if threshold_seconds <= 0:
        raise ValueError("streaming grouping needs a positive gap")
    spark = alarms.sparkSession
    gap_us, hour_us = micros_from_seconds(threshold_seconds), 3_600_000_000
    pieces_path = f"{checkpoint}/pieces"
    hour = F.floor(F.unix_micros("alarm_ts") / F.lit(hour_us)).alias("hour")
    pieces = (
        alarms.withWatermark("alarm_ts", lateness)
        .groupBy("camera_id", hour, F.session_window("alarm_ts", f"{gap_us} microseconds"))
        .agg(F.min("alarm_ts").alias("start"), F.max("alarm_ts").alias("end"), F.count(F.lit(1)).alias("alarm_count"),
             F.collect_set("alarm_type").alias("alarm_types"))
        .select("camera_id", "start", "end", "alarm_count", "alarm_types")
    )
    first = _append(pieces, pieces_path, f"{checkpoint}/pieces-query", once)
    make_folder(spark, pieces_path)
    length = F.unix_micros("end") - F.unix_micros("start") + F.lit(gap_us)
    events = (
        spark.readStream.schema(EVENT_PIECES).parquet(pieces_path)
        .withWatermark("start", f"{hour_us + gap_us} microseconds")
        .groupBy("camera_id", F.session_window("start", F.concat(length, F.lit(" microseconds"))))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("alarm_count").alias("alarm_count"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("alarm_types")))).alias("alarm_types"))
        .select("camera_id", "start", "end", "alarm_count", "alarm_types")
    )
    return [first, _append(events, sink_path, f"{checkpoint}/events-query", once)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` unless it exists, so that a stream can wait there for its first files."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def batch_name(batch: DataFrame, checkpoint: str, batch_id: int) -> str:
    """A micro-batch's name across restarts: its query's id, which lives in the checkpoint, and its number.

    A new checkpoint numbers its batches from 0 again, but belongs to another query.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query or checkpoint}/{batch_id}"


def event_starts(times: DataFrame, threshold_seconds: float, bucket_us: int) -> DataFrame:
    """Times (camera_id, ``_us``) that start an event: no time of the camera in [t - T, t).

    Works per (camera, bucket) with copies of the previous bucket's last T as
    context, so a busy camera spans many tasks.
    """
    t_us = micros_from_seconds(threshold_seconds)
    tagged = with_bucket_context(times, "_us", bucket_us, t_us)
    ordered = Window.partitionBy("camera_id", "_bucket").orderBy("_us")
    prev = F.lag("_us").over(ordered)
    own = F.col("_bucket") == F.col("_own_bucket")
    return (tagged.withColumn("_starts", own & (prev.isNull() | (F.col("_us") - prev > t_us)))
            .where(F.col("_starts")).select("camera_id", "_us"))


def anomaly_flags_stream(feed: DataFrame, state_root: str, checkpoint: str, threshold_seconds: float = 60,
                         recent_days: int = 7, prior_days: int = 30, bucket_seconds: int = 3_600,
                         state_bucket_seconds: int = 86_400, once: bool = True) -> StreamingQuery:
    """Keep the anomalous-camera table current as feed rows arrive in any order.

    State, bucketed by time (``state_bucket_seconds``, a day by default): the
    distinct (camera, time) pairs that event starts depend on, and the event
    starts themselves. A micro-batch rewrites the buckets it received rows in
    and recomputes starts only for those and the bucket after each (a new
    row can end the next bucket's first event), with the bucket before as
    context; the computation itself runs per (camera, ``bucket_seconds``).
    Buckets older than the latest time minus 37 days (and T, for times)
    leave the tables whole. The flag table is
    then rebuilt from the retained starts, so a camera that stops meeting a
    rule disappears. No row is refused for lateness: rows too old to affect
    any period are simply outside the kept span. Rows whose time has no zone
    or is no time are published with their reason as dataset ``quarantine``
    of the micro-batch's version.
    """
    table = VersionedTable(feed.sparkSession, state_root)
    b_us = micros_from_seconds(state_bucket_seconds)
    compute_us = micros_from_seconds(bucket_seconds)
    t_us = micros_from_seconds(threshold_seconds)
    if t_us >= min(b_us, compute_us):
        raise ValueError("threshold must be shorter than a bucket")
    span_us = (recent_days + prior_days) * DAY_MICROS

    def hour(col: str = "_us"):
        return F.floor(F.col(col) / F.lit(b_us)).cast("long")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure_session(spark)
        name = batch_name(batch, checkpoint, batch_id)
        if table.has_batch(name):
            return  # replay of a micro-batch already published
        typed = type_feed(batch, on_error="quarantine")
        rows = (typed.alarms
                .select("camera_id", F.unix_micros("alarm_ts").alias("_us")).distinct()
                .withColumn(BUCKET, hour())).persist()
        held = [rows]  # batch-scoped caches, released when the batch is published
        try:
            prev_anchor = table.read("anchor")
            batch_max = rows.agg(F.max("_us").alias("_a"))
            anchor_df = batch_max if prev_anchor is None else prev_anchor.unionByName(batch_max)
            anchor = anchor_df.agg(F.max("_a")).first()[0]
            if anchor is None and batch.isEmpty():
                return
            newest = anchor or 0  # without any readable time there is nothing to keep or expire
            arrived = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())  # hours in this batch
            affected = sorted(set(arrived) | {h + 1 for h in arrived})
            context = sorted(set(affected) | {h - 1 for h in affected})
            old_times = table.read_buckets("times", context)
            merged = rows.select("camera_id", "_us")
            if old_times is not None:
                merged = old_times.select("camera_id", "_us").unionByName(merged)
            merged = merged.distinct().withColumn(BUCKET, hour()).persist()
            held.append(merged)
            keep_times_from = (newest - span_us - t_us) // b_us
            keep_starts_from = (newest - span_us) // b_us
            stored_times = table.bucket_paths("times") or {}
            stored_starts = table.bucket_paths("starts") or {}
            new_times = merged.where(F.col(BUCKET).isin(arrived) & (F.col(BUCKET) >= keep_times_from))
            starts = (event_starts(merged.select("camera_id", "_us"), threshold_seconds, compute_us)
                      .withColumn(BUCKET, hour())
                      .where(F.col(BUCKET).isin(affected) & (F.col(BUCKET) >= keep_starts_from))).persist()
            held.append(starts)
            expired_times = [h for h in stored_times if h < keep_times_from]
            expired_starts = [h for h in stored_starts if h < keep_starts_from]
            starts_now = table.read_buckets("starts", [h for h in stored_starts
                                                       if h >= keep_starts_from and h not in set(affected)])
            all_starts = starts.select("camera_id", "_us")
            if starts_now is not None:
                all_starts = starts_now.select("camera_id", "_us").unionByName(all_starts)
            anchor_row = spark.range(1).select(F.lit(anchor).cast("long").alias("_a"))
            flags = anomalous_cameras(
                camera_period_counts(all_starts.select("camera_id", F.timestamp_micros("_us").alias("start")),
                                     anchor_row.select(F.timestamp_micros("_a").alias("anchor")),
                                     recent_days, prior_days),
                recent_days=recent_days, prior_days=prior_days)
            table.write(table.next_version(), {
                "flags": flags,
                "anchor": anchor_row,
                "quarantine": typed.quarantine,
                "batches": table.with_batch(name),
            }, bucketed={
                "times": (new_times, sorted(set(arrived) | set(expired_times))),
                "starts": (starts, sorted(set(affected) | set(expired_starts))),
            })
        finally:
            for df in held:
                df.unpersist()

    writer = feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, once).start(), once)


def trailing_counts_stream(alarms: DataFrame, state_root: str, checkpoint: str, window_seconds: float = 60.0,
                           bucket_seconds: int = 3_600, state_bucket_seconds: int = 86_400,
                           once: bool = True) -> StreamingQuery:
    """Keep every alarm's trailing count current as alarms stream in, late rows included.

    The state is a table bucketed by time (one bucket per
    ``state_bucket_seconds``; smaller buckets mean smaller rewrites per
    micro-batch but more folders). A new row changes counts of its camera's
    rows up to W after it, so a micro-batch reads the buckets that received
    rows, the bucket after each (W is shorter than a bucket) and the bucket
    before as context, recounts the first two kinds (split into
    ``bucket_seconds`` pieces per camera), and publishes only those buckets;
    every other bucket carries over untouched.
    """
    table = VersionedTable(alarms.sparkSession, state_root)
    b_us = micros_from_seconds(state_bucket_seconds)
    if micros_from_seconds(window_seconds) >= b_us:
        raise ValueError("window must be shorter than a bucket")

    def time_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.floor(F.unix_micros("alarm_ts") / F.lit(b_us)).cast("long"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        configure_session(batch.sparkSession)
        name = batch_name(batch, checkpoint, batch_id)
        if table.has_batch(name):
            return  # replay of a micro-batch already published
        fresh = time_bucket(batch.select("alarm_id", "camera_id", "alarm_ts")).persist()
        try:
            arrived = [r[0] for r in fresh.select(BUCKET).distinct().collect()]  # time buckets in this batch
            touched = sorted(set(arrived) | {k + 1 for k in arrived})
            context = sorted(set(touched) | {k - 1 for k in touched})
            stored = table.read_buckets("counts", context)
            rows = fresh.drop(BUCKET)
            if stored is not None:
                rows = stored.select("alarm_id", "camera_id", "alarm_ts").unionByName(rows)
            recounted = time_bucket(
                trailing_counts(rows, window_seconds, bucket_seconds=bucket_seconds)
            ).where(F.col(BUCKET).isin(touched))
            table.write(table.next_version(),
                        {"batches": table.with_batch(name)},
                        bucketed={"counts": (recounted.select("alarm_id", "camera_id", "alarm_ts",
                                                              "trailing_count", BUCKET), touched)})
        finally:
            fresh.unpersist()

    writer = alarms.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, once).start(), once)


def read_trailing_counts_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The trailing-count stream's current result: one row per alarm row with its count."""
    return VersionedTable(spark, state_root).read_buckets("counts").select(
        "alarm_id", "camera_id", "alarm_ts", "trailing_count")


def disposition_store_stream(dispositions: DataFrame, alarms: Callable[[], DataFrame], store_root: str, checkpoint: str,
                             once: bool = True) -> StreamingQuery:
    """Append streamed dispositions, enriched from the alarms table, into the monthly store.

    ``alarms`` opens the alarms table; it is called for every micro-batch, so
    alarms that arrive while the stream runs are seen. Each micro-batch is
    published as its own store version, holding its rows (by month) and the
    dispositions that match no alarm. These wait and are tried again once the
    alarms table has other files; until then no batch reads them.
    A replayed batch is recognised and writes nothing, so no disposition is
    stored twice. Read the result with
    ``read_published_store(spark, store_root, appended=True)``.
    """
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        configure_session(batch.sparkSession)
        table = alarms()
        files = state_of_files(table)
        waiting = read_published_orphans(batch.sparkSession, store_root, untried=files)
        tried = batch if waiting is None else batch.unionByName(waiting)
        rows, orphans = enrich_dispositions(tried, table)
        publish_store(batch.sparkSession, store_root, rows, orphans, batch_name(batch, checkpoint, batch_id), files)

    writer = dispositions.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, once).start(), once)

"""Runnable jobs over a folder of tables, one function per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet file per table (``alarms.parquet``, ...).
Each function applies the job's standard parameters; jobs that write files
or tables put them in a fresh folder under the session's checkpoint root
and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camwatch.operators import alarm_queue, audit, dispositions as disp, events as ev, incidents, ingest, outcomes, reports, site_days
from camwatch.operators.feed import type_feed
from camwatch.operators.trailing import trailing_counts as _trailing_counts
from camwatch.plans.feed_jobs import write_anomalies_csv
from camwatch.plans.ingestion import AlarmStore, single_item_upsert
from camwatch.plans.relational_load import load_relational_tables as load_with_rules
from camwatch.session import configure_session, scratch_dir
from camwatch.sources.tables import load_tables, read_feed_with_row_index, read_table, table_path
from camwatch.sources.versioned import VersionedTable
from camwatch.streaming import jobs as streams

THRESHOLD_SECONDS = 60
WINDOW_SECONDS = 60.0
LATEST_N = 20
TOP_SITES_RANGE = ("2026-06-01T00:00:00Z", "2026-06-22T00:00:00Z")
SUMMARY_RANGE = ("2026-06-07T00:00:00Z", "2026-06-22T00:00:00Z")
SUMMARY_SINCE = "2026-06-07T00:00:00Z"
LOOKUP = (7, "2026-06-01T00:00:00Z", "2026-06-15T00:00:00Z")
RETENTION_AS_OF = "2026-09-10T00:00:00Z"
RECENT_CAMERA = "CAM-00013"


def _ts(text: str):
    return F.lit(text).cast("timestamp")


def _session(spark: SparkSession) -> SparkSession:
    return configure_session(spark)


# ---- alarm feed -----------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alarm_feed")


def _typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_feed(_feed(spark, data_dir), on_error="fail").alarms


def feed_alarms_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with UTC ``alarm_ts``; rows without a zone go to a quarantine folder."""
    _session(spark)
    typed = type_feed(_feed(spark, data_dir), on_error="quarantine")
    typed.quarantine.write.mode("error").parquet(f"{scratch_dir(spark, 'feed_quarantine')}")
    return typed.alarms


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    return ev.group_events(_typed_feed(spark, data_dir), THRESHOLD_SECONDS)


def numbered_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.number_events(feed_events(spark, data_dir)).select("event_id", "camera_id", "start")


def feed_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    alarms = _typed_feed(spark, data_dir)
    events = ev.group_events(alarms, THRESHOLD_SECONDS)
    return ev.camera_period_counts(events, ev.feed_anchor(alarms)).orderBy("camera_id")


def feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.anomalous_cameras(feed_period_counts(spark, data_dir)).orderBy("camera_id")


def feed_anomalies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomalies CSV and return its rows as read back, all text."""
    path = scratch_dir(spark, "anomalies_csv")
    write_anomalies_csv(feed_anomalies(spark, data_dir), path)
    back = spark.read.options(header="true", escape='"').csv(path)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ev.ANOMALY_COLUMNS]).orderBy("camera_id")


def feed_grouping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    alarms = _typed_feed(spark, data_dir)
    events = ev.group_events(alarms, THRESHOLD_SECONDS)
    anomalies = ev.anomalous_cameras(ev.camera_period_counts(events, ev.feed_anchor(alarms)))
    return ev.grouping_summary(alarms, events, anomalies)


def feed_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    return _trailing_counts(_typed_feed(spark, data_dir), WINDOW_SECONDS).select(
        "alarm_id", "camera_id", "alarm_ts", "trailing_count")


def first_feed_rows(spark: SparkSession, data_dir: str, n: int | None = 4000) -> DataFrame:
    """The first ``n`` feed rows in stored order (all rows for None or 0), numbered from 0."""
    if n is not None and n < 0:
        raise ValueError("n must be >= 0")
    rows = read_feed_with_row_index(spark, table_path(data_dir, "alarm_feed"))
    if n:
        rows = rows.where(F.col("row_index") < n)
    return rows.select("row_index", "alarm_id", "timestamp", "camera_id", "alarm_type")


# ---- relational reports -----------------------------------------------------

def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    _session(spark)
    return load_tables(spark, data_dir)


def alarms_with_site(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.alarms_with_site(t["alarms"], t["cameras"], t["sites"])


def top_sites_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.top_sites(t["alarms"], t["cameras"], t["sites"], _ts(TOP_SITES_RANGE[0]),
                             _ts(TOP_SITES_RANGE[1]), 10)


def daily_disposition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.daily_disposition_grid(t["alarms"], t["dispositions"], t["cameras"])


def rolling_false_alarm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_false_alarm_rate(daily_disposition_grid(spark, data_dir))


def rolling_false_alarm_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.week_over_week_change(rolling_false_alarm_rate(spark, data_dir)).orderBy(
        "camera_id", "alarm_date")


def dispatch_percentiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.dispatch_percentiles(t["dispositions"], t["alarms"], t["cameras"], t["sites"])


def approx_dispatch_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.approx_dispatch_percentiles(t["dispositions"], t["alarms"], t["cameras"], t["sites"])


def unconfirmed_cameras_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.cameras_without_confirmed(t["model_predictions"], t["alarms"], t["dispositions"],
                                             t["cameras"], t["sites"], 14)


def camera_alarm_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.camera_alarm_summary(t["cameras"], t["alarms"], t["dispositions"],
                                        _ts(SUMMARY_RANGE[0]), _ts(SUMMARY_RANGE[1]))


def camera_alarm_summary_since(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.camera_alarm_summary_since(t["cameras"], t["alarms"], t["dispositions"], _ts(SUMMARY_SINCE))


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_constraints(_tables(spark, data_dir))


def load_relational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the relational tables with their rules enforced and report the rows kept out."""
    return load_with_rules(spark, _tables(spark, data_dir), scratch_dir(spark, "relational")).report


def relational_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ev.group_events(t["alarms"], THRESHOLD_SECONDS)


def incident_outcomes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return incidents.incident_outcomes(t["alarms"], t["dispositions"], t["cameras"], t["sites"], THRESHOLD_SECONDS)


def alarm_queue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return alarm_queue.alarm_queue(t["alarms"], t["dispositions"])


def site_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return site_days.site_daily(t["alarms"], t["dispositions"], t["cameras"], t["sites"], THRESHOLD_SECONDS)


def model_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return outcomes.model_outcomes(t["model_predictions"], t["dispositions"])


# ---- disposition store -------------------------------------------------------

def build_disposition_store(spark: SparkSession, data_dir: str) -> str:
    """Publish the monthly disposition store and its orphan report; return the store's root."""
    t = _tables(spark, data_dir)
    root = scratch_dir(spark, "disposition_store")
    rows, orphans = disp.enrich_dispositions(t["dispositions"], t["alarms"])
    disp.publish_store(spark, root, rows, orphans)
    return root


def disposition_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return disp.read_published_store(spark, build_disposition_store(spark, data_dir))


def expire_disposition_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disposition store as a catalog table, without the months older than two years."""
    t = _tables(spark, data_dir)
    name = f"disposition_store_{uuid.uuid4().hex[:12]}"
    disp.write_store_table(disp.enrich_dispositions(t["dispositions"], t["alarms"])[0], name, scratch_dir(spark, name))
    disp.expire_months(spark, name, RETENTION_AS_OF, 24)
    return spark.table(name)


def lookup_camera_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = build_disposition_store(spark, data_dir)
    camera, start, end = LOOKUP
    return disp.lookup_dispositions(disp.read_published_store(spark, root), camera, _ts(start), _ts(end))


def lookup_false_alarm_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One camera's false alarms in a time range of the disposition store."""
    root = build_disposition_store(spark, data_dir)
    camera, start, end = LOOKUP
    return disp.lookup_dispositions(disp.read_published_store(spark, root), camera, _ts(start), _ts(end), "false_alarm")


# ---- ingestion ----------------------------------------------------------------

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    return read_table(spark, data_dir, "ingest_requests")


def _store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alarm_store")


def ingest_request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.request_items(_requests(spark, data_dir))


def validate_ingest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_items(_requests(spark, data_dir)).drop("received_at")


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    admitted = ingest.admit_requests(_requests(spark, data_dir))
    quarantine = admitted.where(F.col("status") != ingest.STATUS_ACCEPTED)
    quarantine.write.mode("error").parquet(scratch_dir(spark, "request_quarantine"))
    return admitted


def ingest_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.ingest_request_metrics(_requests(spark, data_dir))


def upsert_alarm_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid item upserted as its own request; published as a new store version."""
    requests = _requests(spark, data_dir)
    table = VersionedTable(spark, scratch_dir(spark, "alarm_store_upsert"))
    table.write(table.next_version(), {"store": single_item_upsert(_store_table(spark, data_dir), requests)})
    return table.read("store")


def alarm_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    store = AlarmStore(spark, scratch_dir(spark, "alarm_store"), _store_table(spark, data_dir))
    return store.apply(requests).store


def alarm_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    root = scratch_dir(spark, "alarm_store_stream")
    store = AlarmStore(spark, f"{root}/store", _store_table(spark, data_dir))
    requests = streams.stream_table(spark, data_dir, "ingest_requests")
    streams.ingest_stream(requests, store, f"{root}/checkpoint")
    return store.current()


def refresh_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    root = scratch_dir(spark, "latest_stream")
    store = AlarmStore(spark, f"{root}/store", _store_table(spark, data_dir), latest_n=LATEST_N)
    requests = streams.stream_table(spark, data_dir, "ingest_requests")
    streams.ingest_stream(requests, store, f"{root}/checkpoint")
    return store.latest()


def _write_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_dir(spark, "latest_alarms")
    ingest.latest_per_camera(_store_table(spark, data_dir), LATEST_N).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def latest_alarms_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    return _write_latest(spark, data_dir)


def recent_alarms_for_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    latest = _write_latest(spark, data_dir)
    return ingest.recent_alarms_from_latest(latest, LATEST_N, _store_table(spark, data_dir), RECENT_CAMERA, 20)


def export_alarm_store_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store as JSON lines (text files) and return (alarm_id, line)."""
    _session(spark)
    store = _store_table(spark, data_dir)
    ingest.write_alarms_json(store, scratch_dir(spark, "alarm_store_json"))
    return ingest.alarm_json_lines(store)


def store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    return ev.group_events(_store_table(spark, data_dir), THRESHOLD_SECONDS, ts_col="event_ts")


# ---- other streams ---------------------------------------------------------------

def anomaly_flags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    root = scratch_dir(spark, "anomaly_flags")
    feed = streams.stream_table(spark, data_dir, "alarm_feed")
    streams.anomaly_flags_stream(feed, f"{root}/state", f"{root}/checkpoint", THRESHOLD_SECONDS)
    return VersionedTable(spark, f"{root}/state").read("flags").orderBy("camera_id")


def trailing_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    root = scratch_dir(spark, "trailing_stream")
    alarms = streams.stream_table(spark, data_dir, "alarms")
    streams.trailing_counts_stream(alarms, f"{root}/state", f"{root}/checkpoint", WINDOW_SECONDS)
    return streams.read_trailing_counts_state(spark, f"{root}/state")


def disposition_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    _session(spark)
    root = scratch_dir(spark, "disposition_stream")
    dispositions = streams.stream_table(spark, data_dir, "dispositions")
    streams.disposition_store_stream(dispositions, lambda: read_table(spark, data_dir, "alarms"), f"{root}/store", f"{root}/checkpoint")
    return disp.read_published_store(spark, f"{root}/store", appended=True)

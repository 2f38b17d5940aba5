"""Alarm ingestion: request bodies to items, item validation, request admission, upsert and reads.

Bodies are parsed once into Spark's VARIANT type, so type checks (a number
is not a string, metadata must be an object) are made on the parsed value
and never by coercion. Objects that repeat a key keep its last value
(``configure_session`` enables this).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camwatch.functions.timestamps import format_utc_iso, parse_zoned_timestamp

ALLOWED_KEYS = ["alarm_id", "camera_id", "timestamp", "alarm_type", "metadata"]
STRING_FIELDS = ["alarm_id", "camera_id", "alarm_type"]

STATUS_ACCEPTED = "accepted"
STATUS_INVALID = "invalid"
STATUS_EMPTY = "empty"

STORE_COLUMNS = ["alarm_id", "camera_id", "event_ts", "alarm_type", "metadata", "ingested_at"]


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _variant_kind(v: Column) -> Column:
    """Upper-case JSON kind of a variant: STRING, OBJECT<...>, ARRAY<...>, BIGINT, VOID (null) ..."""
    return F.schema_of_variant(v)


def parse_whole_json(text: Column) -> Column:
    """The single JSON value that ``text`` holds, or NULL when it holds anything else or more.

    The parser stops after the first value of a text, so the text is parsed inside an
    array and inside an object: further values and stray brackets break at least one
    of the two, or show as further elements.
    """
    wrapped = _as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    named = F.try_parse_json(F.concat(F.lit('{"b":'), text, F.lit("}")))
    return F.when(named.isNotNull() & (F.size(wrapped) == 1), F.get(wrapped, F.lit(0)))


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests (redeliveries are identical rows) with the body parsed and classified.

    Adds ``_v`` (the parsed body, NULL when it is not JSON) and ``_items``
    (the body as an array of items: an object is one item, an array its
    elements; NULL otherwise).
    """
    v = parse_whole_json(F.col("body"))
    return (
        requests.dropDuplicates(["request_id"])
        .withColumn("_v", v)
        .withColumn("_items", F.when(_as_object(F.col("_v")).isNotNull(), F.array(F.col("_v")))
                    .otherwise(_as_array(F.col("_v"))))
    )


def exploded_items(parsed: DataFrame) -> DataFrame:
    """One row per item of ``parsed_requests`` output, with ``position`` and the item as a variant."""
    return parsed.select(
        "request_id", "received_at",
        F.posexplode(F.col("_items")).alias("position", "_item"),
    ).withColumn("position", F.col("position").cast("long"))


def request_items(requests: DataFrame) -> DataFrame:
    """One row per submitted item: request_id, received_at, position and the item as JSON text."""
    return exploded_items(parsed_requests(requests)).select(
        "request_id", "received_at", "position", F.to_json(F.col("_item")).alias("item"))


def validate_exploded(items: DataFrame) -> DataFrame:
    """``exploded_items`` rows checked against the ingestion schema (see ``validate_items``)."""
    obj = _as_object(F.col("_item"))
    field = {k: F.element_at(F.col("_obj"), F.lit(k)) for k in ALLOWED_KEYS}

    def string_value(k: str) -> Column:
        return F.when(_variant_kind(field[k]) == "STRING", F.try_variant_get(field[k], "$", "string"))

    ts_text = string_value("timestamp")
    meta = field["metadata"]
    meta_ok = meta.isNull() | F.is_variant_null(meta) | _as_object(meta).isNotNull()
    checked = (
        items.withColumn("_obj", obj)
        .withColumn("_event_ts", parse_zoned_timestamp(ts_text))
    )
    is_obj = F.col("_obj").isNotNull()
    codes = [
        # Sorted order of the codes, so the array needs no sort.
        ("alarm_id", is_obj & ~(F.coalesce(F.length(string_value("alarm_id")), F.lit(0)) >= 1)),
        ("alarm_type", is_obj & ~(F.coalesce(F.length(string_value("alarm_type")), F.lit(0)) >= 1)),
        ("camera_id", is_obj & ~(F.coalesce(F.length(string_value("camera_id")), F.lit(0)) >= 1)),
        ("metadata", is_obj & ~meta_ok),
        ("not_object", ~is_obj),
        ("timestamp", is_obj & F.col("_event_ts").isNull()),
        ("unknown_key", is_obj & (F.size(F.array_except(
            F.map_keys(F.col("_obj")), F.array(*[F.lit(k) for k in ALLOWED_KEYS]))) > 0)),
    ]
    errors = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]), lambda x: x.isNotNull())
    valid = F.size(F.col("errors")) == 0
    meta_text = F.when(meta.isNotNull() & ~F.is_variant_null(meta), F.to_json(meta))
    return (
        checked.withColumn("errors", errors)
        .withColumn("is_valid", valid)
        .select(
            "request_id", "received_at", "position", "is_valid", "errors",
            *[F.when(valid, string_value(k)).alias(k) for k in ("alarm_id", "camera_id")],
            F.when(valid, F.col("_event_ts")).alias("event_ts"),
            F.when(valid, string_value("alarm_type")).alias("alarm_type"),
            F.when(valid, meta_text).alias("metadata"),
        )
    )


def validate_items(requests: DataFrame) -> DataFrame:
    """Every submitted item with ``is_valid``, its sorted error codes and, when valid, typed fields."""
    return validate_exploded(exploded_items(parsed_requests(requests)))


def admit_requests(requests: DataFrame, validated: DataFrame | None = None,
                   parsed: DataFrame | None = None) -> DataFrame:
    """One row per distinct request: status, item_count, ingested_count, reasons, received_at.

    A request is ``accepted`` only if every item is valid; ``empty`` for an
    empty array; ``invalid`` (reason ``malformed``) when the body is not a JSON
    object or array, else with its items' error codes. ``validated`` and
    ``parsed`` may be passed when already computed for the same requests.
    """
    if parsed is None:
        parsed = parsed_requests(requests)
    if validated is None:
        validated = validate_exploded(exploded_items(parsed))
    per_request = validated.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("errors")))).alias("_codes"),
    )
    n_items = F.size(F.col("_items"))
    status = (
        F.when(F.col("_items").isNull(), F.lit(STATUS_INVALID))
        .when(n_items == 0, F.lit(STATUS_EMPTY))
        .when(F.size(F.col("_codes")) > 0, F.lit(STATUS_INVALID))
        .otherwise(F.lit(STATUS_ACCEPTED))
    )
    reasons = (
        F.when(F.col("_items").isNull(), F.array(F.lit("malformed")))
        .when(n_items == 0, F.array(F.lit("empty")))
        .otherwise(F.coalesce(F.col("_codes"), F.array().cast("array<string>")))
    )
    return (
        parsed.select("request_id", "received_at", "_items")
        .join(per_request, "request_id", "left")
        .withColumn("status", status)
        .select(
            "request_id", "received_at", "status",
            F.when(F.col("_items").isNotNull(), n_items.cast("long")).alias("item_count"),
            F.when(F.col("status") == STATUS_ACCEPTED, n_items.cast("long")).alias("ingested_count"),
            reasons.alias("reasons"),
        )
    )


def accepted_items(validated: DataFrame, admitted: DataFrame) -> DataFrame:
    """Items of accepted requests only (one invalid item rejects its whole request)."""
    ok = admitted.where(F.col("status") == STATUS_ACCEPTED).select("request_id")
    return validated.join(ok, "request_id", "left_semi")


def latest_arrivals(items: DataFrame) -> DataFrame:
    """Per alarm_id, the valid item that arrived last in (request_id, position) order."""
    fields = ["camera_id", "event_ts", "alarm_type", "metadata"]
    arrival = F.struct("request_id", "position")
    return (
        items.where(F.col("is_valid"))
        .groupBy("alarm_id")
        .agg(F.max_by(F.struct(*fields), arrival).alias("_last"))
        .select("alarm_id", *[F.col(f"_last.{f}").alias(f) for f in fields])
    )


def stamped(incoming: DataFrame, batch_time=None) -> DataFrame:
    """Incoming alarms as store rows, ingested at ``batch_time`` (the current time by default)."""
    stamp = F.current_timestamp() if batch_time is None else F.lit(batch_time).cast("timestamp")
    return incoming.select("alarm_id", "camera_id", "event_ts", "alarm_type", "metadata", stamp.alias("ingested_at"))


def upsert_alarms(current: DataFrame, incoming: DataFrame, batch_time=None) -> DataFrame:
    """Insert or replace by alarm_id: each incoming alarm replaces the stored row entirely.

    ``incoming`` has one row per alarm_id (see ``latest_arrivals``); replaced
    and inserted rows get ``ingested_at`` = ``batch_time`` (the current time
    by default). Untouched rows are unchanged.
    """
    fresh = stamped(incoming, batch_time)
    kept = current.select(*STORE_COLUMNS).join(fresh.select("alarm_id"), "alarm_id", "left_anti")
    return kept.unionByName(fresh)


def _recency_window(camera_col: str = "camera_id") -> Window:
    return Window.partitionBy(camera_col).orderBy(F.desc("event_ts"), F.desc("alarm_id"))


def check_limit(limit: int, low: int = 1, high: int = 1000) -> int:
    if not isinstance(limit, int) or not low <= limit <= high:
        raise ValueError(f"limit must be an integer from {low} to {high}")
    return limit


def recent_alarms(store: DataFrame, camera_id: str, limit: int = 20) -> DataFrame:
    """One camera's ``limit`` newest alarms (event_ts, then alarm_id, descending), oldest first.

    ``position`` 1 is the oldest row kept.
    """
    check_limit(limit)
    newest = (
        store.where(F.col("camera_id") == F.lit(camera_id))
        .select("alarm_id", "camera_id", "event_ts", "alarm_type", "metadata")
        .orderBy(F.desc("event_ts"), F.desc("alarm_id"))
        .limit(limit)
    )
    oldest_first = Window.orderBy("event_ts", "alarm_id")  # at most `limit` rows
    return newest.withColumn("position", F.row_number().over(oldest_first).cast("long")).select(
        "position", "alarm_id", "camera_id", "event_ts", "alarm_type", "metadata").orderBy("position")


def recent_alarms_from_latest(latest: DataFrame, latest_n: int, store: DataFrame, camera_id: str,
                              limit: int = 20) -> DataFrame:
    """``recent_alarms`` answered from the latest-per-camera table when ``limit <= latest_n``."""
    check_limit(limit)
    if limit > latest_n:
        return recent_alarms(store, camera_id, limit)
    kept = latest.where((F.col("camera_id") == F.lit(camera_id)) & (F.col("recency_rank") <= limit))
    oldest_first = Window.orderBy(F.desc("recency_rank"))  # at most `limit` rows
    return kept.select(
        F.row_number().over(oldest_first).cast("long").alias("position"),
        "alarm_id", "camera_id", "event_ts", "alarm_type", "metadata",
    ).orderBy("position")


def latest_per_camera(store: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest alarms of every camera with ``recency_rank`` (1 = newest).

    The rank filter lets Spark cut each camera's rows to ``n`` before the
    final sort (a window group limit), so a busy camera costs a top-n, not a
    full sort.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    return (
        store.select("alarm_id", "camera_id", "event_ts", "alarm_type", "metadata")
        .withColumn("recency_rank", F.row_number().over(_recency_window()).cast("long"))
        .where(F.col("recency_rank") <= n)
    )


def alarm_json_lines(store: DataFrame) -> DataFrame:
    """Each stored alarm as one compact JSON line in the ingestion payload shape.

    Keys are alarm_id, alarm_type, camera_id, metadata, timestamp in that
    order, and nested metadata keys are sorted (variant objects keep their
    keys sorted); metadata is null when absent.
    """
    meta = F.try_parse_json(F.col("metadata"))
    line = F.to_json(F.struct(
        F.col("alarm_id").alias("alarm_id"),
        F.col("alarm_type").alias("alarm_type"),
        F.col("camera_id").alias("camera_id"),
        meta.alias("metadata"),
        format_utc_iso("event_ts").alias("timestamp"),
    ), {"ignoreNullFields": "false"})
    return store.select("alarm_id", line.alias("line"))


def write_alarms_json(store: DataFrame, path: str) -> None:
    """Write the stored alarms as JSON-lines text files in the ingestion payload shape."""
    alarm_json_lines(store).select("line").write.mode("error").text(path)

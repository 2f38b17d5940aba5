"""Zoned ISO-8601 timestamp parsing and UTC formatting as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted form: date, 'T', HH:MM with optional :SS and a fraction of 1 to 6
# digits, then 'Z' or a numeric offset +HH:MM / -HH:MM.
ZONED_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})\z"
# Same shape without a zone: recognised only to give a clearer error reason.
NAIVE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?\z"

REASON_MISSING_ZONE = "missing_zone"
REASON_MALFORMED = "malformed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_zoned_timestamp(text: Column | str) -> Column:
    """UTC instant of a zoned ISO-8601 text, or NULL when the text is not in that form.

    One pattern test guards Spark's cast, which on its own would also take
    naive times and bare dates. When the pattern holds, character 17 is ':'
    exactly when seconds are present; otherwise ``:00`` is inserted there,
    as the cast needs seconds. Out-of-range fields (month 13, hour 24) come
    out NULL through ``try_cast``.
    """
    t = _col(text)
    filled = F.when(F.substring(t, 17, 1) == ":", t).otherwise(
        F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 7)))
    return F.when(t.rlike(ZONED_PATTERN), filled.try_cast("timestamp"))


def timestamp_error(text: Column | str, parsed: Column | str) -> Column:
    """Reason a text failed to parse (``missing_zone`` or ``malformed``), NULL when it parsed."""
    t = _col(text)
    return (
        F.when(_col(parsed).isNotNull(), F.lit(None).cast("string"))
        .when(t.rlike(NAIVE_PATTERN), F.lit(REASON_MISSING_ZONE))
        .otherwise(F.lit(REASON_MALFORMED))
    )


def format_utc_iso(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ``, with a six-digit fraction before Z when microseconds are non-zero.

    Assumes the session time zone is UTC (see ``configure_session``).
    """
    t = _col(ts)
    has_fraction = F.pmod(F.unix_micros(t), F.lit(1_000_000)) != 0
    return (
        F.when(has_fraction, F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
        .otherwise(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    )

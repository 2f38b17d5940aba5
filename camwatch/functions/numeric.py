"""Exact ratio rounding and fixed-decimal text, kept on the JVM where possible."""

from __future__ import annotations

from decimal import ROUND_FLOOR, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio_half_away(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero, as a double.

    Computed in 38-digit integers, so the rounding is exact for integer
    operands; NULL when ``den`` is 0 or NULL. ``den`` must not be negative.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    scale = F.lit(10**places).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    # Division rounds its quotient, so only a multiple of the divisor is divided.
    doubled, divisor = two * F.abs(n) * scale + d, two * d
    magnitude = ((doubled - doubled % divisor) / divisor).cast(_WIDE)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10**places)))


def micros_from_seconds(seconds: float | int) -> int:
    """Whole microseconds in a (possibly fractional) number of seconds, rounded down."""
    return int((Decimal(str(seconds)) * 1_000_000).to_integral_value(rounding=ROUND_FLOOR))


def _four_decimal_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else f"{v:.4f}")


_four_decimals_udf = None


def four_decimals(value: Column | str) -> Column:
    """Fixed four-decimal text of a double, rounding its exact binary value half to even.

    Python's float formatting is the specification here (``0.03125`` gives
    ``0.0312``), which the JVM formatters do not reproduce, so this is an
    Arrow-batched pandas UDF; NULL stays NULL. Applied only to small report
    outputs.
    """
    global _four_decimals_udf
    if _four_decimals_udf is None:
        _four_decimals_udf = pandas_udf(_four_decimal_text, "string")
    return _four_decimals_udf(_col(value))

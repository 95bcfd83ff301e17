"""Scalar column helpers: NaN handling, parsing, safe arithmetic, hashing, time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_MICROS_PER_DAY = 86_400_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NULL for NaN, so that pandas-style "missing" covers both."""
    c = col_(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def parse_decimal(c) -> Column:
    """Trimmed text to double when it is a plain decimal number, else NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def is_unparsable(c) -> Column:
    """True for non-NULL text that is not a plain decimal number."""
    c = col_(c)
    return c.isNotNull() & ~F.trim(c).rlike(PLAIN_DECIMAL)


def truncate_int(c) -> Column:
    """A double truncated toward zero as int (3.7 -> 3, -3.7 -> -3)."""
    c = col_(c)
    whole = F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
    return whole.try_cast("int")


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))


def div_or_zero(a, b) -> Column:
    """a / b, 0 when the divisor is 0 or a side is NULL."""
    return F.coalesce(safe_div(a, b), F.lit(0.0))


def clamp(c, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; NULL (and NaN) stay NULL."""
    v = nan_to_null(c)
    return F.when(v < lo, F.lit(float(lo))).when(v > hi, F.lit(float(hi))).otherwise(v)


def round_half_up(c, digits: int) -> Column:
    """floor(x * 10^k + 0.5) / 10^k: half-up on the binary value, portable across engines."""
    scale = float(10 ** digits)
    return F.floor(col_(c) * scale + 0.5) / scale


def hash_unit(seed: str, *keys) -> Column:
    """A uniform value in [0, 1) that is a pure function of the seed and the keys.

    It depends neither on partitioning nor on file order, unlike ``rand``.
    """
    h = F.xxhash64(F.lit(seed), *[col_(k) for k in keys])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / _MICROS_PER_DAY).cast("int"))


def window_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` that holds ts."""
    return F.window(col_(ts), f"{int(seconds)} seconds").start


def is_female(gender) -> Column:
    """Facet test used by the bias reports: trimmed text equals 'female', any case."""
    return F.coalesce(F.lower(F.trim(col_(gender))) == "female", F.lit(False))


def churn_class(label) -> Column:
    """Churn label trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(col_(label)))

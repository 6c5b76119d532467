"""Scalar column expressions.

All of them compile to Catalyst expressions, so they stay inside whole-stage
code generation; none needs a Python worker.  Time buckets assume the session
time zone is UTC (see ``plumewatch.session.use_utc``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MILES_TO_KM = 1.60934

# Reading score by alert status; any other text, including NULL and other case
# or padding, scores DEFAULT_STATUS_SCORE.
STATUS_SCORES = {"NORMAL": 1.0, "WARNING": 0.7, "CRITICAL": 0.3}
DEFAULT_STATUS_SCORE = 0.5


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: ColumnOrName) -> Column:
    """Start of the hour, as a timestamp."""
    return F.date_trunc("hour", _col(ts))


def day_start(ts: ColumnOrName) -> Column:
    """Start of the day, as a timestamp."""
    return F.date_trunc("day", _col(ts))


def month_start(ts: ColumnOrName) -> Column:
    """Start of the month, as a timestamp."""
    return F.date_trunc("month", _col(ts))


def month_first_day(ts: ColumnOrName) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def norm_text(c: ColumnOrName) -> Column:
    """Trimmed, upper-cased text for case- and padding-insensitive matching."""
    return F.upper(F.trim(_col(c)))


def to_fixed(x: ColumnOrName, scale: int = 6) -> Column:
    """``x`` as a whole number of 10^-scale units, rounded half up."""
    return F.floor(_col(x) * F.lit(10.0**scale) + F.lit(0.5))


def round_half_away(x: ColumnOrName, digits: int = 2) -> Column:
    """Round a double half away from zero to ``digits`` decimals."""
    c = _col(x)
    factor = F.lit(10.0**digits)
    return F.signum(c) * F.floor(F.abs(c) * factor + F.lit(0.5)) / factor


def trend_label(value: ColumnOrName, baseline: ColumnOrName, scale: int | None = 6) -> Column:
    """INCREASING above the baseline, DECREASING below it, else STABLE.

    NULL or NaN on either side is STABLE.  Values are compared at ``scale`` decimals
    so that summation noise in a mean (0.1 + 0.1 + 0.1) does not read as a
    trend; ``scale=None`` compares the doubles exactly.
    """
    v, b = (F.when(~F.isnan(c), c) for c in (_col(value), _col(baseline)))
    if scale is not None:
        v, b = to_fixed(v, scale), to_fixed(b, scale)
    return F.when(v > b, "INCREASING").when(v < b, "DECREASING").otherwise("STABLE")


def percent_change(value: ColumnOrName, baseline: ColumnOrName, precision: int = 5, digits: int = 2) -> Column:
    """100 x (value - baseline) / baseline as decimal(precision, digits).

    Rounded half away from zero; NULL when either side is NULL, the baseline
    is zero, or the rounded result does not fit the decimal type.
    """
    v, b = _col(value), _col(baseline)
    pct = round_half_away(F.try_divide(F.lit(100.0) * (v - b), b), digits)
    limit = 10.0 ** (precision - digits) - 10.0**-digits
    return (
        F.when(b.isNotNull() & (b != 0) & v.isNotNull() & (F.abs(pct) <= F.lit(limit)), pct)
        .cast(f"decimal({precision},{digits})")
    )


def score_by_status(
    status: ColumnOrName,
    scores: Mapping[str, float] = STATUS_SCORES,
    default: float = DEFAULT_STATUS_SCORE,
) -> Column:
    """Score a reading by its alert status text, matched exactly."""
    s = _col(status)
    expr = None
    for text, score in scores.items():
        expr = (F.when(s == text, F.lit(float(score))) if expr is None
                else expr.when(s == text, F.lit(float(score))))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))


def miles_to_km(miles: ColumnOrName) -> Column:
    """Distance in kilometres as a 32-bit float; NULL stays NULL."""
    return (_col(miles) * F.lit(MILES_TO_KM)).cast("float")

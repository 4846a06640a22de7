"""Time, mean and status expressions.

Means of DECIMAL(5,2) measures are computed exactly: the sum of the values in
hundredths is an exact integer, so dividing it (as a double) by 100 times the count
gives the correctly rounded mean. ``avg`` on a decimal would round at six places.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from thermofleet.schemas import RULE_TYPES

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_instant(value) -> Column:
    """A timestamp literal for a UTC instant given as text, ``datetime`` or epoch seconds.

    Naive text and datetimes are read as UTC, independent of the session zone.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, (int, float)):
        return F.timestamp_seconds(F.lit(value))
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def cents_sum(c: ColumnOrName) -> Column:
    """Exact sum of a two-decimal measure in hundredths, as BIGINT (nulls ignored)."""
    return F.sum((_col(c) * 100).cast("bigint"))


def mean_of(cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Mean from an exact hundredths sum and a count; null when the count is 0."""
    return F.when(_col(count) > 0, _col(cents).cast("double") / (_col(count) * 100))


def exact_mean(c: ColumnOrName) -> Column:
    """Exact mean of a two-decimal measure, as a double (nulls ignored)."""
    return mean_of(cents_sum(c), F.count(_col(c)))


def seconds_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when reversed)."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def local_time(ts: ColumnOrName, tz: str) -> Column:
    """The wall-clock time of a UTC instant in zone ``tz`` (for bucketing and formatting)."""
    return _col(ts) if tz in ("UTC", "Etc/UTC") else F.from_utc_timestamp(_col(ts), tz)


def local_day(ts: ColumnOrName, tz: str = "UTC") -> Column:
    """Calendar date of a UTC instant in zone ``tz``."""
    return F.to_date(local_time(ts, tz))


def liveness(last_seen: ColumnOrName, as_of, online_s: int = 600, recent_s: int = 86_400) -> Column:
    """``online`` within ``online_s`` of as_of, ``offline_recent`` within ``recent_s``, else ``offline``.

    Comparisons are strict and a null last contact is ``offline``.
    """
    ls, now = _col(last_seen), as_instant(as_of)
    return (F.when(ls > now - F.make_dt_interval(secs=F.lit(online_s)), "online")
            .when(ls > now - F.make_dt_interval(secs=F.lit(recent_s)), "offline_recent")
            .otherwise("offline"))


def sensor_error(temperature: ColumnOrName = "temperature", humidity: ColumnOrName = "humidity",
                 t_range=(-40, 80), h_range=(0, 100)) -> Column:
    """True outside the sensor's physical range (bounds valid); catches the -999 failed read."""
    t, h = _col(temperature), _col(humidity)
    return ~(t.between(*t_range) & h.between(*h_range))


def in_types(c: ColumnOrName) -> Column:
    """Whether a rule type is one of the four known types (exact text)."""
    return _col(c).isin(*RULE_TYPES)


def measure_for(alert_type: ColumnOrName, temperature: ColumnOrName = "temperature",
                humidity: ColumnOrName = "humidity") -> Column:
    """The measure a rule tests: temperature for ``temperature_*`` rules, else humidity."""
    return F.when(_col(alert_type).startswith("temperature"), _col(temperature)).otherwise(_col(humidity))


def with_date_bounds(df, lo=None, hi=None, date_column: str = "recorded_date"):
    """Add partition bounds for a time filter on a table partitioned by UTC date.

    Spark does not derive ``recorded_date`` bounds from a ``recorded_at`` range, so
    without them a date-partitioned store is listed and opened in full. ``lo`` and ``hi``
    are the (inclusive) instant bounds of the time filter; inputs without the date
    column are returned unchanged.
    """
    if date_column not in df.columns:
        return df
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(date_column) >= F.to_date(as_instant(lo)))
    if hi is not None:
        cond = cond & (F.col(date_column) <= F.to_date(as_instant(hi)))
    return df.filter(cond)

"""Small expression builders over ``pyspark.sql.functions``.

Money is exact: prices are ``Decimal`` literals, so decimal columns stay
decimal and ``round`` rounds half up (away from zero), as SQL money does.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: str | int | Decimal) -> Column:
    """An exact decimal literal (a float literal would turn decimals into doubles)."""
    return F.lit(Decimal(str(value)))


@dataclass(frozen=True)
class Tariff:
    """The flat portfolio tariff: energy price, monthly demand rate and yearly fixed fee (EUR)."""

    energy_price_per_kwh: Decimal = Decimal("0.12")
    demand_rate_per_kw: Decimal = Decimal("15.00")
    fixed_fee_per_year: Decimal = Decimal("912.50")


def round_to(col: Column, scale: int, as_type: str | None = None) -> Column:
    """Round half up to ``scale`` places, optionally casting to ``as_type``."""
    rounded = F.round(col, scale)
    return rounded.cast(as_type) if as_type else rounded


def money(col: Column) -> Column:
    """Round to cents as ``decimal(38,2)``."""
    return F.round(col, 2).cast("decimal(38,2)")


def exact_quotient(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part / whole`` of two decimals or integers, rounded half up once; NULL when either is NULL or ``whole`` is 0.

    Dividing decimals rounds the quotient before ``round`` sees it, which can
    lift a value just below a half. Here the rounding is whole-number division:
    the quotient in units of the last place is ``(2·part + whole) div (2·whole)``.
    """
    n, d = F.abs(part.cast("decimal(28,6)")), F.abs(F.nullif(whole.cast("decimal(28,6)"), F.lit(0)))
    units = F.call_function("div", n * F.lit(2 * 10**scale) + d, d * F.lit(2))
    sign = F.when((part < 0) == (whole < 0), F.lit(1)).otherwise(F.lit(-1))
    return ((units * sign).cast("decimal(20,0)") * dec(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")


def ratio_percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part / whole × 100`` rounded half up to ``scale``; NULL when ``whole`` is NULL or 0."""
    return exact_quotient(part.cast("decimal(26,6)") * F.lit(100), whole, scale)


def weekday0(ts: Column) -> Column:
    """Day of week with Monday = 0 … Sunday = 6."""
    return F.weekday(ts)


def hour_floor(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to the hour, staying without a zone.

    ``date_trunc`` yields a zoned timestamp; with the session pinned to UTC
    the cast back is exact.
    """
    return F.date_trunc("hour", ts).cast("timestamp_ntz")

"""Money arithmetic on decimals.

Sums are narrowed to decimal(18,2) before they are multiplied, so rate
multiplications keep their scale.  Half-up rounding is ``floor(x + 0.5)``,
which also matches browser rounding of negative halves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col
from .time import MICROS_PER_DAY

SUM = "decimal(18,2)"
FINE = "decimal(18,4)"


def dec(value: str | int) -> Column:
    """Exact decimal literal."""
    return F.lit(Decimal(str(value)))


def round_half_up(x: str | Column) -> Column:
    """Round to a whole unit, halves upwards."""
    return F.floor(col(x) + dec("0.5")).cast("long")


def nights(check_in: str | Column, check_out: str | Column) -> Column:
    """Ceiling of the elapsed days between two instants; 0 when either is NULL."""
    diff = F.unix_micros(col(check_out)) - F.unix_micros(col(check_in))
    return F.coalesce(F.ceil(diff / F.lit(float(MICROS_PER_DAY))).cast("long"), F.lit(0).cast("long"))


def redemption(points: str | Column, use_points: str | Column, cap: str, base: str | Column) -> Column:
    """Points discount: ``least(points / 100, cap * base)`` when points are used, else 0."""
    offered = F.coalesce(col(points), F.lit(0)).cast("decimal(20,0)") / dec(100)
    capped = F.least(offered, dec(cap) * col(base))
    return F.when(F.coalesce(col(use_points), F.lit(False)), capped).otherwise(dec(0)).cast(FINE)

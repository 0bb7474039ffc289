"""Decimal handling for money and percentages.

In-flight amounts are doubles; stored results are DECIMAL(15,2) totals and
DECIMAL(5,2) percentages. A double is first read as the decimal with 15
significant digits (the precision the result store keeps), then rounded half
away from zero. Sums are taken over those decimals so the result does not
depend on partitioning or addition order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Wide exact type for per-amount decimals and their sums.
WIDE_DECIMAL = DecimalType(38, 18)
AMOUNT_TYPE = DecimalType(15, 2)
PERCENT_TYPE = DecimalType(5, 2)
DIFFERENCE_TYPE = DecimalType(16, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Amounts are nearly always whole thousandths; those take an exact arithmetic path.
MILLI_DECIMAL = DecimalType(22, 3)
_MILLI = Decimal("0.001")
_FAST_LIMIT = 1e12


def is_whole_milli(x: Column | str) -> Column:
    """True when the double is the nearest double to a decimal with at most 3 decimals (|x| < 1e12).

    For such a value that decimal has at most 15 significant digits, so it is
    the value's 15-digit decimal, and it equals rint(x * 1000) thousandths.
    """
    c = _col(x)
    return (F.abs(c) < F.lit(_FAST_LIMIT)) & ((F.rint(c * F.lit(1000.0)) / F.lit(1000.0)) == c)


def _milli_decimal(x: Column) -> Column:
    return F.rint(x * F.lit(1000.0)).cast("long").cast(DecimalType(18, 0)) * F.lit(_MILLI)


def _formatted_decimal(x: Column) -> Column:
    return F.format_string("%.15g", x).try_cast(WIDE_DECIMAL)


def decimal15(x: Column | str) -> Column:
    """The double as its 15-significant-digit decimal; null for null, NaN and infinities."""
    c = _col(x)
    return F.when(is_whole_milli(c), _milli_decimal(c).cast(WIDE_DECIMAL)).otherwise(_formatted_decimal(c))


def _beside_half_cent(x: Column) -> Column:
    """True near half a cent, where the way to 15 digits can decide the cent; whole thousandths are exact anyway."""
    return (F.abs(F.abs(x) * 100 % 1 - 0.5) < 1e-3) & ~is_whole_milli(x)


def _nearest_decimal15(x: Column) -> Column:
    """decimal15 by the exact binary value, for |x| < 1e12.

    Formatting starts from the shortest decimal that gives the double. If
    that one lies halfway between two decimals of 15 digits, it goes up,
    though the double may lie below. What is left of it after a multiple of
    1/1024, which is exact, has enough digits to tell.
    """
    size = F.abs(x)
    shortest = size.cast(WIDE_DECIMAL)
    digits = F.regexp_replace(shortest.cast("string"), r"^0*\.?0*|\.|0+$", "")
    multiple = F.floor(size * 1024)
    rest = (size - multiple / 1024).cast(DecimalType(38, 30))
    below = rest < (shortest - (multiple.cast(DecimalType(18, 0)) * F.lit(Decimal("0.0009765625"))).cast(WIDE_DECIMAL)).cast(DecimalType(38, 30))
    up = _formatted_decimal(size)
    near = F.when((F.length(digits) == 16) & digits.endswith("5") & below, 2 * shortest - up).otherwise(up).cast(WIDE_DECIMAL)
    return F.when(x < 0, -near).otherwise(near)


def _rounded(x: Column, target: DecimalType) -> Column:
    exact = (F.abs(x) < F.lit(_FAST_LIMIT)) & _beside_half_cent(x)
    return F.when(exact, round_half_away(_nearest_decimal15(x), target)).otherwise(round_half_away(decimal15(x), target))


def round_half_away(dec: Column, target: DecimalType = AMOUNT_TYPE) -> Column:
    """Round a decimal half away from zero to the target scale; null on overflow."""
    return F.round(dec, target.scale).try_cast(target)


def to_amount(x: Column | str) -> Column:
    """A double amount as stored: DECIMAL(15,2), null beyond 13 integer digits."""
    return _rounded(_col(x), AMOUNT_TYPE)


def to_percent(x: Column | str) -> Column:
    """A double percentage as stored: DECIMAL(5,2), null at magnitude 999.995 or more."""
    return _rounded(_col(x), PERCENT_TYPE)


def exact_sum(x: Column | str, carried: Column | None = None) -> Column:
    """Aggregate: exact sum of the amounts' 15-digit decimals; null when there is no amount or the sum does not fit.

    Whole-thousandth amounts are summed as DECIMAL(22,3), which Spark adds
    on its long-backed fast path; any other finite amount is summed
    separately at 18 decimals. Null, NaN and infinite amounts add nothing.
    A finite amount of 1e20 or more leaves no sum that fits. ``carried`` is
    an earlier sum, as WIDE_DECIMAL, on rows that have no amount.
    """
    c = _col(x)
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    other = F.when(finite & ~is_whole_milli(c), _formatted_decimal(c))
    counts = finite if carried is None else finite | carried.isNotNull()
    fast = F.sum(F.when(is_whole_milli(c), _milli_decimal(c)))
    too_large = F.count_if(finite & ~is_whole_milli(c) & other.isNull()) > 0
    other = other if carried is None else F.coalesce(other, carried)
    slow = F.try_sum(other)
    zero = F.lit(0).cast(WIDE_DECIMAL)
    fast_part = F.when(fast.isNull(), zero).otherwise(fast.try_cast(WIDE_DECIMAL))
    slow_part = F.when(F.count(other) == 0, zero).otherwise(slow.try_cast(WIDE_DECIMAL))
    return F.when((F.count_if(counts) > 0) & ~too_large, F.try_add(fast_part, slow_part).try_cast(WIDE_DECIMAL))


def rounded_sum(x: Column | str) -> Column:
    """Aggregate: exact sum of 15-digit decimals rounded half away from zero to DECIMAL(15,2)."""
    return round_half_away(exact_sum(x), AMOUNT_TYPE)

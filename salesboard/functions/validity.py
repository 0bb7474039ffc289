"""Predicates shared by the jobs: which sales count and which targets are usable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column | str) -> Column:
    """True for a non-null, non-NaN, finite double."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def is_valid_sale(seller_id: Column | str = "seller_id", amount: Column | str = "sale_amount") -> Column:
    """A sale counts when it has a seller and a finite amount. Redeliveries count again."""
    return _col(seller_id).isNotNull() & is_finite(amount)


def is_usable_target(target: Column | str) -> Column:
    """A target is usable when it is non-null, not NaN and strictly positive.

    NaN compares greater than every number in Spark, so it is excluded first.
    """
    t = _col(target)
    return F.coalesce(t.isNotNull() & ~F.isnan(t) & (t > F.lit(0.0)), F.lit(False))


def performance(amount: Column | str, target: Column | str) -> Column:
    """The sale as a percentage of its target: (amount / target) * 100, else 0.0."""
    t = _col(target)
    return F.when(is_usable_target(t), (_col(amount) / t) * F.lit(100.0)).otherwise(F.lit(0.0))


def usable_target_or_zero(target: Column | str) -> Column:
    t = _col(target)
    return F.when(is_usable_target(t), t).otherwise(F.lit(0.0))

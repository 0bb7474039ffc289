"""The seller performance fold.

A seller window's performance is not a mean: starting from the first sale's
performance p1, every later sale updates acc = (acc + pk) / 2 in arrival
order (an exponential moving average with alpha one half, seeded by the first
value). Floating-point rounding makes the result depend on the exact order,
so the fold is evaluated sequentially, on the JVM, with a higher-order
function over the group's arrival-sorted values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_array(values: Column) -> Column:
    """Fold an ordered array of doubles: v1, then (acc + vk) / 2. Null for an empty array."""
    return F.aggregate(
        F.slice(values, 2, F.greatest(F.size(values), F.lit(1))),
        F.try_element_at(values, F.lit(1)),
        lambda acc, x: (acc + x) / F.lit(2.0),
    )


def ordered_values(ts: Column, seq: Column, value: Column) -> Column:
    """Aggregate: the group's values sorted by (ts, seq)."""
    items = F.sort_array(F.collect_list(F.struct(ts.alias("t"), seq.alias("s"), value.alias("v"))))
    return F.transform(items, lambda item: item.getField("v"))


def halving_fold(ts: Column, seq: Column, value: Column) -> Column:
    """Aggregate: the halving fold of `value` in (ts, seq) order."""
    return fold_array(ordered_values(ts, seq, value))


def continue_fold(seed: Column, values: Column) -> Column:
    """Continue a fold from a stored accumulator: seed, then (acc + vk) / 2 for each value.

    With a null seed this is fold_array(values).
    """
    return F.when(seed.isNull(), fold_array(values)).otherwise(
        F.aggregate(values, seed, lambda acc, x: (acc + x) / F.lit(2.0))
    )

"""Dimension changelogs: latest state, previous/next version, compaction, intervals.

City names and seller targets arrive as append-only changelogs; a row replaces
its key's value unconditionally (a null name or a non-positive target wins
too), and nothing expires. Arrival order is (arrival_ts, arrival_seq).

Previous/next-row lookups are computed per (key, time bucket) with window
functions, and stitched across buckets through a per-(key, bucket) summary
table. A hot key's versions are therefore spread over many tasks instead of
one partition holding all of them, while the summary table stays small
(one row per key and non-empty bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import DAY_SECONDS, bucket_micros

_B = "_cl_bucket"


def latest_state(
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    ts: str = "arrival_ts",
    seq: str = "arrival_seq",
    keep: Sequence[str] = ("arrival_ts",),
) -> DataFrame:
    """One row per key with the values of its last row by (ts, seq).

    A grouped max_by with partial aggregation: no key needs to fit in one task
    before the shuffle, and null values win when they are last.
    """
    carried = list(dict.fromkeys(list(value_cols) + list(keep)))
    last = F.max_by(F.struct(*[F.col(c) for c in carried]), F.struct(F.col(ts), F.col(seq)))
    return changes.groupBy(key).agg(last.alias("_last")).select(
        key, *[F.col("_last").getField(c).alias(c) for c in carried]
    )


def with_next_ts(
    changes: DataFrame,
    key: str,
    ts: str = "arrival_ts",
    seq: str = "arrival_seq",
    out: str = "next_ts",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add the ts of the key's next row in (ts, seq) order, null for its last row."""
    df = changes.withColumn(_B, bucket_micros(ts, bucket_seconds))
    in_bucket = Window.partitionBy(key, _B).orderBy(F.col(ts), F.col(seq))
    df = df.withColumn("_next_in", F.lead(F.col(ts)).over(in_bucket))
    firsts = df.groupBy(key, _B).agg(F.min(ts).alias("_first"))
    across = Window.partitionBy(key).orderBy(_B)
    firsts = firsts.select(
        F.col(key).alias("_nx_k"), F.col(_B).alias("_nx_b"), F.lead("_first").over(across).alias("_next_bucket")
    )
    joined = df.join(firsts, df[key].eqNullSafe(firsts["_nx_k"]) & (df[_B] == firsts["_nx_b"]), "left")
    return joined.withColumn(out, F.coalesce(F.col("_next_in"), F.col("_next_bucket"))).drop(
        "_next_in", "_nx_k", "_nx_b", "_next_bucket", _B
    )


def with_previous(
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    ts: str = "arrival_ts",
    seq: str = "arrival_seq",
    prefix: str = "prev_",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add prev_<col> for each value column and has_prev, from the key's previous row."""
    df = changes.withColumn(_B, bucket_micros(ts, bucket_seconds))
    in_bucket = Window.partitionBy(key, _B).orderBy(F.col(ts), F.col(seq))
    packed = F.struct(*[F.col(c) for c in value_cols])
    df = df.withColumn("_prev_in", F.lag(F.struct(packed.alias("v"))).over(in_bucket))
    lasts = df.groupBy(key, _B).agg(F.max_by(packed, F.struct(F.col(ts), F.col(seq))).alias("_last"))
    across = Window.partitionBy(key).orderBy(_B)
    lasts = lasts.select(
        F.col(key).alias("_pv_k"),
        F.col(_B).alias("_pv_b"),
        F.lag(F.struct(F.col("_last").alias("v"))).over(across).alias("_prev_bucket"),
    )
    joined = df.join(lasts, df[key].eqNullSafe(lasts["_pv_k"]) & (df[_B] == lasts["_pv_b"]), "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    joined = joined.withColumn("_prev", prev).withColumn("has_prev", F.col("_prev").isNotNull())
    for c in value_cols:
        joined = joined.withColumn(prefix + c, F.col("_prev").getField("v").getField(c))
    return joined.drop("_prev_in", "_pv_k", "_pv_b", "_prev_bucket", "_prev", _B)


def values_differ(a: Column, b: Column) -> Column:
    """Changelog comparison: null equals null, NaN equals NaN and 0.0 equals -0.0."""
    return ~F.coalesce(a.eqNullSafe(b), F.lit(False))


def compact_changelog(
    changes: DataFrame,
    key: str,
    value_col: str,
    ts: str = "arrival_ts",
    seq: str = "arrival_seq",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Drop rows that repeat the key's previous value; the as-of value of any instant is unchanged."""
    cols = changes.columns
    with_prev = with_previous(changes, key, [value_col], ts, seq, "_p_", bucket_seconds)
    keep = ~F.col("has_prev") | values_differ(F.col(value_col), F.col("_p_" + value_col))
    return with_prev.where(keep).select(*cols)


def history_intervals(
    changes: DataFrame,
    key: str,
    ts: str = "arrival_ts",
    seq: str = "arrival_seq",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Validity interval [valid_from, valid_to) per changelog row; valid_to null for the last.

    Two rows of one key at the same instant give the earlier an empty interval.
    """
    df = with_next_ts(changes, key, ts, seq, "valid_to", bucket_seconds)
    return df.withColumn("valid_from", F.col(ts))

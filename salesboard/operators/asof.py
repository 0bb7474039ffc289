"""As-of join: attach to each fact the dimension version known when it arrived.

A fact at instant t takes the version of its key with the greatest
(arrival_ts, arrival_seq) among versions with arrival_ts <= t; a tie in time
applies, and among tied versions the highest sequence wins. Later versions
never restate a fact.

Plan. Each version becomes a validity interval [its ts, the key's next ts)
(computed per key and time bucket, see changelog.with_next_ts). Then:

* closed intervals are exploded over the time buckets (a day by default)
  they overlap, and joined on (key, bucket) with a range condition;
* each key's last version is open-ended; there is exactly one per key, so
  it is joined on the key alone with `ts >= valid_from`.

Every fact matches at most one interval in each join and the closed match,
when there is one, is the applicable version. The facts are scanned once.

Both interval tables derive from the changelog. They are broadcast only when
a bounded row count proves them small (at most `broadcast_rows`); otherwise
the joins shuffle on their keys and adaptive execution splits a hot key's
partitions on the fact side. No key's history has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import DAY_SECONDS, bucket_micros
from .changelog import with_next_ts

#: Rows of both interval tables up to which they are broadcast. A stream sends them again for every micro-batch.
BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast df when a bounded count shows at most max_rows rows; else ask for a shuffle join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df.hint("shuffle_hash")


def _small_together(frames: Sequence[DataFrame], max_rows: int) -> bool:
    """One bounded count over several tables; their shared subplans are computed once."""
    ones = [f.select(F.lit(1).alias("_one")) for f in frames]
    union = ones[0]
    for other in ones[1:]:
        union = union.unionByName(other)
    return union.limit(max_rows + 1).count() <= max_rows


def version_intervals(
    versions: DataFrame,
    key: str,
    value_cols: Sequence[str],
    ts: str = "arrival_ts",
    seq: str = "arrival_seq",
    bucket_seconds: int = DAY_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """(closed, open) intervals.

    closed: _k, _b, _from, _to and values, one row per bucket a non-empty
    closed interval overlaps; open: _k, _from and values, one row per key.
    """
    size = int(bucket_seconds) * 1_000_000
    v = versions.select(
        F.col(key).alias("_k"), F.col(ts).alias("_ts"), F.col(seq).alias("_seq"), *[F.col(c) for c in value_cols]
    ).where(F.col("_k").isNotNull())
    v = with_next_ts(v, "_k", "_ts", "_seq", "_to", bucket_seconds)
    closed = v.where(F.col("_to").isNotNull() & (F.col("_to") > F.col("_ts")))
    first_b = bucket_micros("_ts", bucket_seconds)
    last_b = F.unix_micros("_to") - F.lit(1)
    last_b = last_b - F.pmod(last_b, F.lit(size))
    closed = closed.select(
        "_k",
        F.explode(F.sequence(first_b, last_b, F.lit(size))).alias("_b"),
        F.col("_ts").alias("_from"),
        "_to",
        *value_cols,
    )
    open_ = v.where(F.col("_to").isNull()).select("_k", F.col("_ts").alias("_from"), *value_cols)
    return closed, open_


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    value_cols: Sequence[str],
    fact_ts: str = "arrival_ts",
    version_ts: str = "arrival_ts",
    version_seq: str = "arrival_seq",
    matched_col: str | None = None,
    bucket_seconds: int = DAY_SECONDS,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left as-of join of facts with a versioned dimension; keeps every fact row.

    Adds value_cols (null when no version applies) and, if matched_col is
    given, a boolean telling whether a version applied. Keys compare exactly.
    """
    closed, open_ = version_intervals(versions, version_key, value_cols, version_ts, version_seq, bucket_seconds)
    closed = closed.select(
        F.col("_k").alias("_ck"), F.col("_b").alias("_cb"), F.col("_from").alias("_cf"), F.col("_to").alias("_ct"),
        F.lit(True).alias("_chit"), *[F.col(c).alias("_c_" + c) for c in value_cols],
    )
    open_ = open_.select(
        F.col("_k").alias("_ok"), F.col("_from").alias("_of"), F.lit(True).alias("_ohit"),
        *[F.col(c).alias("_o_" + c) for c in value_cols],
    )
    if _small_together([closed, open_], broadcast_rows):
        closed, open_ = F.broadcast(closed), F.broadcast(open_)
    else:
        closed, open_ = closed.hint("shuffle_hash"), open_.hint("shuffle_hash")
    facts_b = facts.withColumn("_fb", bucket_micros(fact_ts, bucket_seconds))
    on_closed = (
        (facts_b[fact_key] == closed["_ck"])
        & (facts_b["_fb"] == closed["_cb"])
        & (closed["_cf"] <= facts_b[fact_ts])
        & (facts_b[fact_ts] < closed["_ct"])
    )
    joined = facts_b.join(closed, on_closed, "left")
    on_open = (joined[fact_key] == open_["_ok"]) & (open_["_of"] <= joined[fact_ts])
    joined = joined.join(open_, on_open, "left")
    hit_closed = F.coalesce(F.col("_chit"), F.lit(False))
    out = joined
    for c in value_cols:
        out = out.withColumn(c, F.when(hit_closed, F.col("_c_" + c)).otherwise(F.col("_o_" + c)))
    if matched_col:
        out = out.withColumn(matched_col, hit_closed | F.coalesce(F.col("_ohit"), F.lit(False)))
    drop = ["_fb", "_ck", "_cb", "_cf", "_ct", "_chit", "_ok", "_of", "_ohit"]
    drop += ["_c_" + c for c in value_cols] + ["_o_" + c for c in value_cols]
    return out.drop(*drop)

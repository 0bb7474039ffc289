"""Window reductions and running totals.

Sums are exact over 15-digit decimals and use Spark's partial (map-side)
aggregation, so a hot city or seller is combined before the shuffle. The
seller fold is order dependent and not associative. The values of a short
window are collected in one pass, unless the window has more than
`MANY_SALES`; such windows, and long ones, are folded from their newest values
(`certified_folds`). `truncated_seller_folds` keeps only the newest values per
group, planned as a per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.decimals import AMOUNT_TYPE, exact_sum, round_half_away, to_percent
from ..functions.fold import continue_fold, fold_array, halving_fold, ordered_values
from ..functions.windows import window_start
from ..session import checkpoint_root

FOLD_TAIL = 128


def with_window(sales: DataFrame, seconds: int, ts: str = "arrival_ts") -> DataFrame:
    return sales.withColumn("window_start", window_start(ts, seconds))


def window_sums(
    enriched: DataFrame, key: str, seconds: int, total_col: str = "window_total", count_col: str | None = None
) -> DataFrame:
    """Per (window_start, key): exact rounded sum of sale_amount, optionally the sale count."""
    aggs = [round_half_away(exact_sum("sale_amount"), AMOUNT_TYPE).alias(total_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return with_window(enriched, seconds).groupBy("window_start", key).agg(*aggs)


CERTIFY_ABOVE_SECONDS = 3600

#: Sales of one seller in one window that a task collects at most.
MANY_SALES = 10_000


def crowded_windows(sales: DataFrame, seconds: int) -> DataFrame | None:
    """(window_start, seller_id) of the windows too large to collect; None if there are none.

    Takes the sales before they are enriched, so that only two columns are read.
    """
    counted = with_window(sales, seconds).groupBy("window_start", "seller_id").count().where(F.col("count") > MANY_SALES)
    checkpoint_root(sales.sparkSession)
    crowded = counted.select("window_start", "seller_id").checkpoint()  # one row for at least MANY_SALES sales
    return None if crowded.isEmpty() else crowded


def seller_window_folds(
    enriched: DataFrame, seconds: int, with_sums: bool = True, certified: bool | None = None, crowded: DataFrame | None = None
) -> DataFrame:
    """Per (window_start, seller_id): fold of performance in arrival order, sale count and sum.

    Short windows bound a group in time, so their values are collected in one
    aggregation pass. Long windows (over an hour by default) grow with the
    data; their folds come from certified_folds, exact and bounded per task,
    and so do those of the windows in ``crowded`` (see crowded_windows).
    Counts and sums use partial aggregation either way.
    """
    if crowded is not None:
        keyed, keys = with_window(enriched, seconds), ["window_start", "seller_id"]
        few = keyed.join(crowded, keys, "left_anti").drop("window_start")
        many = keyed.join(crowded, keys, "left_semi").drop("window_start")
        return seller_window_folds(few, seconds, with_sums, certified).unionByName(seller_window_folds(many, seconds, with_sums, True))
    if certified is None:
        certified = seconds > CERTIFY_ABOVE_SECONDS
    windowed = with_window(enriched, seconds)
    aggs = [F.count(F.lit(1)).alias("n_sales")]
    if with_sums:
        aggs.append(round_half_away(exact_sum("sale_amount"), AMOUNT_TYPE).alias("window_total"))
    if not certified:
        aggs.append(halving_fold(F.col("arrival_ts"), F.col("arrival_seq"), F.col("performance")).alias("fold"))
        return windowed.groupBy("window_start", "seller_id").agg(*aggs)
    sums = windowed.groupBy("window_start", "seller_id").agg(*aggs)
    folds = certified_folds(windowed, ["window_start", "seller_id"])
    return sums.join(folds, ["window_start", "seller_id"])


def truncated_seller_folds(enriched: DataFrame, seconds: int, tail: int = FOLD_TAIL) -> DataFrame:
    """Fold over only the newest `tail` sales of each seller window; sums stay exact.

    Older values weigh at most 2**-tail, so the result is within 2**-(tail-1)
    of the value range of the full fold. The rank filter is planned as a
    group limit applied in every task before the shuffle, so a hot seller's
    window never arrives whole in one task.
    """
    windowed = with_window(enriched, seconds)
    newest = Window.partitionBy("window_start", "seller_id").orderBy(
        F.col("arrival_ts").desc(), F.col("arrival_seq").desc()
    )
    tails = (
        windowed.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= tail)
        .groupBy("window_start", "seller_id")
        .agg(halving_fold(F.col("arrival_ts"), F.col("arrival_seq"), F.col("performance")).alias("fold"))
    )
    sums = windowed.groupBy("window_start", "seller_id").agg(
        round_half_away(exact_sum("sale_amount"), AMOUNT_TYPE).alias("window_total")
    )
    return tails.join(sums, ["window_start", "seller_id"])


CERTIFY_TAILS = (2200,)


def _tail_values(windowed: DataFrame, keys: list[str], tail: int) -> DataFrame:
    newest = Window.partitionBy(*keys).orderBy(F.col("arrival_ts").desc(), F.col("arrival_seq").desc())
    return (
        windowed.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= tail)
        .groupBy(*keys)
        .agg(ordered_values(F.col("arrival_ts"), F.col("arrival_seq"), F.col("performance")).alias("_tail"))
    )


def _halve(acc, x):
    return (acc + x) / F.lit(2.0)


def certified_folds(
    windowed: DataFrame, keys: list[str], tails=CERTIFY_TAILS, seeds: DataFrame | None = None
) -> DataFrame:
    """Exact halving folds per group without collecting a large group whole.

    One fold step x -> fl(x + p) / 2 is monotone in x, and every accumulator
    lies between the smallest and largest value folded so far. Folding only
    the newest L values from the group's minimum and from its maximum
    therefore brackets the true fold; when both give the same double, that
    double is the exact fold. Groups of at most L values are folded whole.
    Groups whose bracket stays open try the next, longer tail, and only the
    groups still open after the last tail are collected whole. Tails are
    taken with a rank filter that Spark applies in every task before the
    shuffle, and min / max / count use partial aggregation.

    seeds (keys + _seed) continues a stored fold: the seed precedes the
    group's values and joins the bracket.
    """
    stats = windowed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("performance").alias("_lo"), F.max("performance").alias("_hi")
    )
    if seeds is not None:
        stats = stats.join(seeds.select(*keys, "_seed"), keys, "left").select(
            *keys,
            "_n",
            F.least("_lo", "_seed").alias("_lo"),
            F.greatest("_hi", "_seed").alias("_hi"),
            "_seed",
        )
    else:
        stats = stats.withColumn("_seed", F.lit(None).cast("double"))
    results = []
    pending = stats
    remaining = windowed
    for tail in tails:
        tails_df = _tail_values(remaining, keys, tail).join(pending, keys)
        whole = F.col("_n") <= F.lit(tail)
        from_lo = F.aggregate(F.col("_tail"), F.col("_lo"), _halve)
        from_hi = F.aggregate(F.col("_tail"), F.col("_hi"), _halve)
        fold = F.when(whole, continue_fold(F.col("_seed"), F.col("_tail"))).when(from_lo == from_hi, from_lo)
        decided = tails_df.withColumn("fold", fold)
        results.append(decided.where(F.col("fold").isNotNull()).select(*keys, "fold"))
        pending = decided.where(F.col("fold").isNull()).select(*keys, "_n", "_lo", "_hi", "_seed")
        remaining = windowed.join(pending.select(*keys), keys, "left_semi")
    rest = (
        remaining.groupBy(*keys)
        .agg(ordered_values(F.col("arrival_ts"), F.col("arrival_seq"), F.col("performance")).alias("_all"))
        .join(pending.select(*keys, "_seed"), keys)
        .select(*keys, continue_fold(F.col("_seed"), F.col("_all")).alias("fold"))
    )
    out = rest
    for part in results:
        out = part.unionByName(out)
    return out


def rollup_records(enriched: DataFrame, seconds: int) -> DataFrame:
    """The reduced record of every window group on both boards.

    A lone sale passes with its sale_id and the other board's key; two or
    more become 'AGGREGATED' / 'MULTIPLE'.
    """
    windowed = with_window(enriched, seconds)

    def board(name: str, key: str, other: str) -> DataFrame:
        n = F.count(F.lit(1))
        return windowed.groupBy("window_start", key).agg(
            n.alias("n_sales"),
            F.when(n > 1, F.lit("AGGREGATED")).otherwise(F.max("sale_id")).alias("sale_id"),
            F.when(n > 1, F.lit("MULTIPLE")).otherwise(F.max(other)).alias("other_key"),
        ).select(
            F.lit(name).alias("board"),
            "window_start",
            F.col(key).alias("group_key"),
            "n_sales",
            "sale_id",
            "other_key",
        )

    return board("city", "city_name", "seller_id").unionByName(board("seller", "seller_id", "city_name"))


def city_running_totals(city_windows: DataFrame) -> DataFrame:
    """All-time total per city name: the sum of its rounded window totals."""
    return city_windows.groupBy("city_name").agg(
        F.sum("window_total").try_cast(AMOUNT_TYPE).alias("total_amount")
    )


def latest_window_sales(windowed: DataFrame, key: str = "seller_id") -> DataFrame:
    """The sales of each key's latest window (rows with window_start).

    The latest start per key is a partial-aggregated max (one row per key);
    an equi semi-join on (key, window_start) keeps only that window's sales,
    so order-dependent work touches one window per key. The per-key table is
    derived from the whole fact table, so it is not counted up front: adaptive
    execution broadcasts it when its measured shuffle output is small.
    """
    latest = windowed.groupBy(key).agg(F.max("window_start").alias("_latest")).select(
        F.col(key).alias("_lk"), "_latest"
    )
    cond = (windowed[key] == latest["_lk"]) & (windowed["window_start"] == latest["_latest"])
    return windowed.join(latest, cond, "left_semi")


def latest_window_folds(
    enriched: DataFrame, seconds: int, seeds: DataFrame | None = None, certified: bool | None = None, crowded: DataFrame | None = None
) -> DataFrame:
    """Per seller: the start and unrounded fold of its latest window (continued from seeds if given)."""
    if certified is None:
        certified = seconds > CERTIFY_ABOVE_SECONDS
    latest = latest_window_sales(with_window(enriched, seconds))
    keys = ["seller_id", "window_start"]
    if certified:
        return certified_folds(latest, keys, seeds=seeds)
    if crowded is not None:
        many = certified_folds(latest.join(crowded, keys, "left_semi"), keys, seeds=seeds)
        latest = latest.join(crowded, keys, "left_anti")
    values = latest.groupBy(*keys).agg(
        ordered_values(F.col("arrival_ts"), F.col("arrival_seq"), F.col("performance")).alias("_values")
    )
    if seeds is None:
        folds = values.select(*keys, fold_array(F.col("_values")).alias("fold"))
    else:
        folds = values.join(seeds.select(*keys, "_seed"), keys, "left").select(
            *keys, continue_fold(F.col("_seed"), F.col("_values")).alias("fold")
        )
    return folds if crowded is None else folds.unionByName(many.select(folds.columns))


def seller_running_totals(seller_windows: DataFrame, latest_folds: DataFrame | None = None) -> DataFrame:
    """All-time total per seller and the rounded fold of its latest window.

    seller_windows holds (window_start, seller_id, window_total) and, unless
    latest_folds is given, the fold of every window.
    """
    if latest_folds is None:
        return seller_windows.groupBy("seller_id").agg(
            F.sum("window_total").try_cast(AMOUNT_TYPE).alias("total_amount"),
            F.max_by("fold", "window_start").alias("_latest_fold"),
        ).select("seller_id", "total_amount", to_percent("_latest_fold").alias("avg_performance"))
    sums = seller_windows.groupBy("seller_id").agg(F.sum("window_total").try_cast(AMOUNT_TYPE).alias("total_amount"))
    return sums.join(latest_folds.select("seller_id", "fold"), "seller_id", "left").select(
        "seller_id", "total_amount", to_percent("fold").alias("avg_performance")
    )


__all__ = [
    "with_window",
    "window_sums",
    "seller_window_folds",
    "truncated_seller_folds",
    "rollup_records",
    "city_running_totals",
    "seller_running_totals",
    "latest_window_sales",
    "latest_window_folds",
    "fold_array",
]

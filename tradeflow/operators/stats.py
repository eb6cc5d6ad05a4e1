"""Running and rolling statistics of each route's cross rate over its intervals.

Inputs have one row per target and interval. Running statistics are prefix
sums computed in chunks of window time, so no task holds a target's whole
history; rolling statistics over the last k rows and the forecast use a window
per target, whose size is the target's interval count (time span / interval),
independent of the number of trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.amounts import interval_ms


# Running statistics are accumulated per (target, chunk of window_start).
STATS_CHUNK = "1 day"


def running_moments(rates: DataFrame, value: str = "cross_rate", chunk: str | int = STATS_CHUNK,
                    earlier_only: bool = False) -> DataFrame:
    """Adds, per target in window order and including the row itself (not with ``earlier_only``): ``_n`` (count),
    ``_sum`` (sum of values) and ``_d1`` / ``_d2`` (sums of the value's difference from
    the target's first value, and of its square) plus that difference ``_dx``.

    Sums run inside chunks of ``chunk`` window time, shifted by the chunk's
    first value, and are offset by the totals of all earlier chunks of the
    target, re-based to the target's first value in the small per-chunk
    table. A target with a long history is spread over many tasks, and the
    shifts keep the variance accurate when the spread is tiny beside the level
    of the rate.
    """
    width = interval_ms(chunk)
    clustered = rates.where(F.col("target").isNotNull() & F.col("window_start").isNotNull()).withColumn(
        "_chunk", F.floor(F.unix_millis("window_start") / F.lit(width)).cast("bigint")).where(
        F.col("_chunk").isNotNull()).repartition("target", "_chunk")
    in_chunk = Window.partitionBy("target", "_chunk").orderBy("window_start")
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, -1 if earlier_only else 0)
    d = clustered.withColumn("_ck", F.first(value, ignorenulls=True).over(whole_chunk))
    dxk = F.col(value) - F.col("_ck")
    d = d.select(
        "*",
        F.count(value).over(upto).alias("_n_in"),
        F.coalesce(F.sum(value).over(upto), F.lit(0.0)).alias("_s_in"),
        F.coalesce(F.sum(dxk).over(upto), F.lit(0.0)).alias("_a_in"),
        F.coalesce(F.sum(dxk * dxk).over(upto), F.lit(0.0)).alias("_b_in"),
    )
    totals = d.groupBy("target", "_chunk").agg(
        F.count(value).alias("_n_c"), F.sum(value).alias("_s_c"), F.sum(dxk).alias("_a_c"),
        F.sum(dxk * dxk).alias("_b_c"), F.min("_ck").alias("_ck_c"),
    )
    chunks = Window.partitionBy("target").orderBy("_chunk")
    totals = totals.withColumn(
        "_c0", F.first("_ck_c", ignorenulls=True).over(
            chunks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    e = F.col("_ck_c") - F.col("_c0")
    earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "target", "_chunk", "_c0",
        F.coalesce(F.sum("_n_c").over(earlier), F.lit(0)).alias("_n_b"),
        F.coalesce(F.sum("_s_c").over(earlier), F.lit(0.0)).alias("_s_b"),
        F.coalesce(F.sum(F.col("_a_c") + F.col("_n_c") * e).over(earlier), F.lit(0.0)).alias("_d1_b"),
        F.coalesce(F.sum(F.col("_b_c") + 2 * e * F.col("_a_c") + F.col("_n_c") * e * e).over(earlier),
                   F.lit(0.0)).alias("_d2_b"),
    )
    d = d.join(totals, ["target", "_chunk"])
    ek = F.col("_ck") - F.col("_c0")
    return d.select(
        *rates.columns,
        (F.col(value) - F.col("_c0")).alias("_dx"),
        (F.col("_n_in") + F.col("_n_b")).alias("_n"),
        (F.col("_s_in") + F.col("_s_b")).alias("_sum"),
        (F.col("_a_in") + F.col("_n_in") * ek + F.col("_d1_b")).alias("_d1"),
        (F.col("_b_in") + 2 * ek * F.col("_a_in") + F.col("_n_in") * ek * ek + F.col("_d2_b")).alias("_d2"),
    )


def _sample_stddev(n, d1, d2):
    return F.when(n > 1, F.sqrt(F.greatest((d2 - d1 * d1 / n) / (n - 1), F.lit(0.0))))


def running_stats(rates: DataFrame, value: str = "cross_rate", extra: tuple[str, ...] = (),
                  chunk: str | int = STATS_CHUNK) -> DataFrame:
    """Count, sum, mean and deviations of each target's rate over its rows so far.

    Per target in window order, each row covers the rows up to and including
    itself. ``n`` counts intervals, not trades. ``last_deviation`` is
    |mean - latest| / sqrt(n - 1), the deviation of the latest value alone;
    ``stddev`` is the true sample standard deviation. Both are NULL at n = 1.
    Intervals without a row neither reset nor change the statistics.
    """
    m = running_moments(rates, value, chunk)
    n = F.col("_n")
    mean = F.col("_sum") / n
    return m.select(
        "target", "window_start", *extra, value,
        n.alias("n"),
        F.col("_sum").alias("sum"),
        mean.alias("mean"),
        F.when(n > 1, F.abs(mean - F.col(value)) / F.sqrt(n - 1)).alias("last_deviation"),
        _sample_stddev(n, F.col("_d1"), F.col("_d2")).alias("stddev"),
    )


def rolling_stddev(rates: DataFrame, k: int = 10, value: str = "cross_rate") -> DataFrame:
    """Mean and sample standard deviation of each target's rate over its last ``k`` rows."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy("target").orderBy("window_start").rowsBetween(-(k - 1), 0)
    return rates.select(
        "target", "window_start", value,
        F.count(value).over(w).cast("int").alias("rows_used"),
        F.avg(value).over(w).alias("rolling_mean"),
        F.stddev_samp(value).over(w).alias("_sd"),
    ).select(
        "target", "window_start", value, "rows_used", "rolling_mean",
        F.when(F.col("rows_used") >= 2, F.col("_sd")).alias("rolling_stddev"),
    )


def cross_rate_alerts(rates: DataFrame, k: float = 3.0, value: str = "cross_rate",
                      chunk: str | int = STATS_CHUNK) -> DataFrame:
    """Intervals where a target's rate departs from the mean of all its earlier rows
    by more than ``k`` sample standard deviations; at least two earlier rows needed.

    The row itself never enters the sums: taking a large jump out of them again would
    erase a small earlier spread.
    """
    m = running_moments(rates, value, chunk, earlier_only=True)
    n = F.col("_n")
    prior = m.select(
        "target", "window_start", value, n.alias("_prior_n"),
        F.when(n > 0, F.col("_sum") / n).alias("prior_mean"),
        _sample_stddev(n, F.col("_d1"), F.col("_d2")).alias("prior_stddev"),
    )
    flagged = prior.where(
        (F.col("_prior_n") >= 2)
        & (F.col("prior_stddev") > 0)
        & (F.abs(F.col(value) - F.col("prior_mean")) > F.lit(k) * F.col("prior_stddev"))
    )
    return flagged.select(
        "target", "window_start", value, "prior_mean", "prior_stddev",
        ((F.col(value) - F.col("prior_mean")) / F.col("prior_stddev")).alias("z"),
    )


def cross_rate_forecast(rates: DataFrame, k: int = 10, value: str = "cross_rate") -> DataFrame:
    """One-step-ahead forecast of each target's rate from its earlier intervals only.

    The model is a log-random walk with drift: the forecast for an interval is
    the previous rate times exp(mean log change over the previous ``k``
    changes). Rows whose forecast exists also carry the realised error and
    the error of the naive forecast (the previous rate), so accuracy can be
    judged against the no-change baseline on held-out later intervals.
    """
    order = Window.partitionBy("target").orderBy("window_start")
    with_prev = rates.select("target", "window_start", value, F.lag(value).over(order).alias("_prev"))
    with_change = with_prev.withColumn(
        "_log_change", F.when((F.col("_prev") > 0) & (F.col(value) > 0), F.log(F.col(value) / F.col("_prev"))))
    drift = F.avg("_log_change").over(order.rowsBetween(-k, -1))
    out = with_change.select(
        "target", "window_start", value, F.col("_prev").alias("previous_rate"),
        (F.col("_prev") * F.exp(drift)).alias("forecast"),
    )
    return out.withColumn("error", F.col(value) - F.col("forecast")).withColumn(
        "naive_error", F.col(value) - F.col("previous_rate"))

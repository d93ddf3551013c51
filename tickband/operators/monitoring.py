"""Feed monitoring: signal counts, rejects, skew, coverage and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickband.config import ALL_SIGNALS
from tickband.functions.times import issue_time, seconds_between, utc_day


def signal_counts() -> list[Column]:
    """Aggregates counting rows per signal, named in lower case."""
    return [F.count_if(F.col("signal") == s).alias(s.lower()) for s in ALL_SIGNALS]


def signal_summary(scored: DataFrame, *keys) -> DataFrame:
    """Scored ticks per key with counts for each signal, adding up to ``ticks``."""
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("ticks"), *signal_counts())


def with_total(counts: DataFrame, column: str, total_name: str) -> DataFrame:
    """Attach the grand total of ``column`` to every row.

    The total is a scalar subquery: one value, computed once and shipped to
    every task, whatever the data size.
    """
    return counts.withColumn(total_name, counts.agg(F.sum(column)).scalar())


def ticker_activity(valid: DataFrame) -> DataFrame:
    """Valid ticks per ticker, each ticker's share of all valid ticks, distinct keys."""
    counts = valid.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_distinct("key").alias("distinct_keys")
    )
    return with_total(counts, "ticks", "_all").select(
        "ticker", "ticks", (F.col("ticks") / F.col("_all")).alias("share"), "distinct_keys"
    )


def heavy_tickers(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``min_share`` of all valid ticks, with their counts.

    Counting per ticker is a partially aggregated group-by, so the counts
    are exact and a hot ticker is combined map-side before the shuffle.
    """
    counts = valid.groupBy("ticker").agg(F.count(F.lit(1)).alias("ticks"))
    return with_total(counts, "ticks", "_all").where(F.col("ticks") >= F.lit(min_share) * F.col("_all")).select(
        "ticker", "ticks"
    )


def issue_lags(valid: DataFrame) -> DataFrame:
    """Valid ticks with an issue time, and the arrival lag in seconds."""
    issued = issue_time(F.col("timeissued"))
    return valid.withColumn("issued", issued).where(F.col("issued").isNotNull()).withColumn(
        "lag_seconds", seconds_between(F.col("msg_ts"), F.col("issued"))
    )


def late_ticks(valid: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Valid ticks that arrived more than ``threshold_seconds`` after their issue time."""
    return issue_lags(valid).where(F.col("lag_seconds") > threshold_seconds).select(
        "msg_partition", "msg_offset", "ticker", "timeissued", "msg_ts", "lag_seconds"
    )


def lag_quantiles(valid: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the arrival lag (rank error at most 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = issue_lags(valid).agg(F.percentile_approx("lag_seconds", qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("lag_seconds"))).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.lag_seconds").alias("lag_seconds")
    )


def approx_tickers_per_day(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers per UTC arrival day (HyperLogLog++ sketch)."""
    return valid.groupBy(utc_day(F.col("msg_ts")).alias("day")).agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers")
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected records per UTC arrival day and reason."""
    return rejects.groupBy(utc_day(F.col("msg_ts")).alias("day"), "error").agg(F.count(F.lit(1)).alias("records"))


def signal_summary_by_day(scored: DataFrame, rejects: DataFrame) -> DataFrame:
    """Valid ticks per arrival day by signal, with the day's rejected records."""
    days = signal_summary(scored.withColumn("day", utc_day(F.col("msg_ts"))), "day")
    rej = rejects.groupBy(utc_day(F.col("msg_ts")).alias("day")).agg(F.count(F.lit(1)).alias("rejects"))
    return days.join(rej, "day", "left").fillna(0, subset=["rejects"])


def ranked(counts: DataFrame, value: str, tie: str, top: int) -> DataFrame:
    """The ``top`` rows by ``value`` descending, ties to the smaller ``tie``, with rank 1..top.

    The limit plans as a take-ordered (per-task top-k, then a merge of at
    most ``top`` rows per task), so ranking never sorts the whole input.
    """
    best = counts.orderBy(F.col(value).desc(), F.col(tie).asc()).limit(top)
    w = Window.orderBy(F.col(value).desc(), F.col(tie).asc())
    return best.withColumn("rank", F.row_number().over(w))


def ticker_coverage(valid: DataFrame, history: DataFrame, bands: DataFrame) -> DataFrame:
    """Tickers of the flow and of the history: usable band, one price, none, or idle."""
    ticks = valid.groupBy("ticker").agg(F.count(F.lit(1)).alias("ticks"))
    rows = history.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("history_rows"))
    usable = bands.select("ticker", F.col("n").alias("usable"))
    out = ticks.join(rows, "ticker", "full").join(usable, "ticker", "left").fillna(
        0, subset=["ticks", "history_rows", "usable"]
    )
    status = (
        F.when(F.col("usable") >= 2, "band")
        .when(F.col("usable") == 1, "one_price")
        .when(F.col("ticks") > 0, "no_history")
        .otherwise("idle")
    )
    return out.select("ticker", "ticks", "history_rows", "usable", status.alias("status"))

"""History bands: newest rows per ticker, statistics, bands and signals.

A ticker's band is ``mean ± z·sd`` over the usable prices among its
``lookback`` newest history rows (newest by issue-time text, then row key).
Unusable prices keep their place in the lookback but do not enter the
statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickband.config import DEFAULTS
from tickband.functions.parsing import usable_price

BAND_COLUMNS = ["n", "mean", "sd", "lower", "upper"]


def newest_first() -> list[Column]:
    """Recency order of history rows: issue time text descending, nulls last, then row key."""
    return [F.col("timeissued").desc_nulls_last(), F.col("rowkey").desc()]


def latest_n(history: DataFrame, lookback: int = DEFAULTS.lookback) -> DataFrame:
    """Each ticker's ``lookback`` newest history rows, with their rank.

    ``row_number() <= lookback`` plans as a WindowGroupLimit on both sides of
    the shuffle, so every map task cuts a ticker to ``lookback`` rows before
    anything moves: a ticker holding a third of the history costs no more
    than any other.
    """
    w = Window.partitionBy("ticker").orderBy(*newest_first())
    return (
        history.where(F.col("ticker").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= lookback)
        .select("rowkey", "ticker", "timeissued", "price", "rank")
    )


def stat_columns(p: Column, window=None) -> list[Column]:
    """n, mean and sample sd of a price column, exact when all prices are equal.

    ``mean`` is the price itself and ``sd`` is 0 when every usable price is
    equal, so a flat series gives a zero-width band with no rounding noise.
    Works as an aggregate, or over ``window`` when one is given.
    """
    def over(c: Column) -> Column:
        return c.over(window) if window is not None else c

    n, avg, sd = over(F.count(p)), over(F.avg(p)), over(F.stddev_samp(p))
    lo, hi = over(F.min(p)), over(F.max(p))
    return [
        n.alias("n"),
        F.when(lo == hi, lo).otherwise(avg).alias("mean"),
        F.when(n < 2, F.lit(None).cast("double")).when(lo == hi, F.lit(0.0)).otherwise(sd).alias("sd"),
    ]


def add_band(stats: DataFrame, z: float = DEFAULTS.z) -> DataFrame:
    """Add ``lower = mean - z·sd`` and ``upper = mean + z·sd`` (lower is not clamped)."""
    return stats.withColumns(
        {
            "lower": F.col("mean") - F.lit(z) * F.col("sd"),
            "upper": F.col("mean") + F.lit(z) * F.col("sd"),
        }
    )


def ticker_stats(history: DataFrame, lookback: int = DEFAULTS.lookback) -> DataFrame:
    """Per ticker: count, mean and sample sd of usable prices among its newest rows.

    The aggregate reuses the window's partitioning by ticker, so the
    statistics add no shuffle after ``latest_n``.
    """
    recent = latest_n(history, lookback).withColumn("p", usable_price(F.col("price")))
    return recent.groupBy("ticker").agg(*stat_columns(F.col("p")))


def confidence_bands(history: DataFrame, lookback: int = DEFAULTS.lookback, z: float = DEFAULTS.z) -> DataFrame:
    """Per ticker: n, mean, sd and the band ``[lower, upper]``."""
    return add_band(ticker_stats(history, lookback), z).select("ticker", *BAND_COLUMNS)


def bands_as_of(history: DataFrame, as_of: str, lookback: int = DEFAULTS.lookback,
                z: float = DEFAULTS.z) -> DataFrame:
    """Point-in-time bands from the history issued strictly before ``as_of`` (text order)."""
    before = history.where(F.col("timeissued").isNotNull() & (F.col("timeissued") < F.lit(as_of)))
    return confidence_bands(before, lookback, z)


def band_lookup(ticks: DataFrame, bands: DataFrame) -> DataFrame:
    """Attach each tick's current band by exact ticker equality, with no time condition.

    The band table has one row per ticker. Adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and otherwise
    runs a sort-merge join whose hot-ticker partitions it splits.
    """
    return ticks.join(bands, on="ticker", how="left")


def signal_of(price: Column, n: Column, sd: Column, lower: Column, upper: Column) -> Column:
    """The band rule, first match wins: NO_HISTORY, NO_BAND, BOTH, SELL, BUY, HOLD.

    Bounds are inclusive. A price at or above ``upper`` sells, at or below
    ``lower`` buys; with a zero-width band a price at the mean does both.
    """
    sell = price >= upper
    buy = price <= lower
    return (
        F.when(n.isNull() | (n == 0), F.lit("NO_HISTORY"))
        .when(sd.isNull(), F.lit("NO_BAND"))
        .when(sell & buy, F.lit("BOTH"))
        .when(sell, F.lit("SELL"))
        .when(buy, F.lit("BUY"))
        .otherwise(F.lit("HOLD"))
    )


def classify(scored: DataFrame, float32: bool = False) -> DataFrame:
    """Label rows that carry ``price`` and band columns with their signal.

    With ``float32`` the compared price is first narrowed to the nearest
    single-precision value; the band and the returned price stay doubles.
    """
    price = F.col("price").cast("float").cast("double") if float32 else F.col("price")
    return scored.withColumn(
        "signal", signal_of(price, F.col("n"), F.col("sd"), F.col("lower"), F.col("upper"))
    )


def flat_tickers(bands: DataFrame) -> DataFrame:
    """Tickers whose band has zero width: every one of their ticks signals."""
    return bands.where(F.col("sd") == 0).select("ticker", "n", "mean")


def last_price(history: DataFrame) -> DataFrame:
    """Each ticker's newest usable price (recency as in ``latest_n``).

    A ``max_by`` aggregate: partial aggregation keeps one row per ticker per
    task before the shuffle, so no ticker's rows gather in one task.
    """
    p = usable_price(F.col("price"))
    order = F.struct(F.col("timeissued").isNotNull(), F.col("timeissued"), F.col("rowkey"))
    best = F.max_by(F.struct("rowkey", "timeissued", p.alias("price")), order)
    return (
        history.where(F.col("ticker").isNotNull() & p.isNotNull())
        .groupBy("ticker")
        .agg(best.alias("b"))
        .select("ticker", "b.rowkey", "b.timeissued", "b.price")
    )

"""Reports over the stored price history: quality, duplicates and daily statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.functions.parsing import usable_price
from tickband.functions.times import issue_time
from tickband.operators.bands import stat_columns


def history_quality(history: DataFrame) -> DataFrame:
    """Per ticker (null tickers together): rows and missing or unusable prices and times."""
    p = usable_price(F.col("price"))
    return history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(p).alias("usable"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price").isNotNull() & p.isNull()).alias("bad_price"),
        F.count_if(F.col("timeissued").isNull()).alias("null_time"),
    )


def history_duplicates(history: DataFrame) -> DataFrame:
    """Ticks stored more than once under different row keys.

    Rows group by the three family values as text, nulls equal. Only groups
    of two or more rows are gathered and reported, with their row keys in code-point order.
    """
    family = ["ticker", "timeissued", "price"]
    repeated = history.groupBy(*family).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"r.{c}")) for c in family]
    return (
        history.alias("h").join(repeated.alias("r"), same)
        .groupBy(*[F.col(f"r.{c}").alias(c) for c in family], "copies")
        .agg(F.array_sort(F.collect_list("rowkey")).alias("rowkeys"))
    )


def history_faults(history: DataFrame) -> DataFrame:
    """Add ``reason``: why a row cannot be used (no_ticker, bad_time or bad_price), or null."""
    return history.withColumn(
        "reason",
        F.when(F.col("ticker").isNull(), "no_ticker")
        .when(issue_time(F.col("timeissued")).isNull(), "bad_time")
        .when(usable_price(F.col("price")).isNull(), "bad_price"),
    )


def clean_history(usable: DataFrame) -> DataFrame:
    """Typed prices of usable rows, once per tick: of equal texts the smallest row key stays."""
    ticks = usable.groupBy("ticker", "timeissued", "price").agg(F.min("rowkey").alias("rowkey"))
    return ticks.select("rowkey", "ticker", issue_time(F.col("timeissued")).alias("issued_ts"),
                        usable_price(F.col("price")).alias("price"))


def history_daily_stats(history: DataFrame) -> DataFrame:
    """Per ticker and issue day: rows, usable prices, mean, sd and price range."""
    p = usable_price(F.col("price"))
    return (
        history.where(F.col("ticker").isNotNull() & F.col("timeissued").isNotNull())
        .withColumn("day", F.substring("timeissued", 1, 10))
        .withColumn("p", p)
        .groupBy("ticker", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("p").alias("usable"),
            *stat_columns(F.col("p"))[1:],
            F.min("p").alias("min_price"),
            F.max("p").alias("max_price"),
        )
    )


def daily_price_summaries(history: DataFrame, size: int = 2000) -> DataFrame:
    """Per ticker and issue day the number of usable prices and a quantile sketch of them.

    ``history`` has ticker, timeissued and p (usable price or null). Sketches of several days can be merged. With ``size`` 2000
    the rank of an answer is off by 0.2 % of all prices or less, and up to about as many prices are kept exactly.
    """
    rows = history.where("ticker IS NOT NULL AND timeissued IS NOT NULL AND p IS NOT NULL")
    return rows.groupBy("ticker", F.substring("timeissued", 1, 10).alias("day")).agg(
        F.count("p").alias("n"), F.kll_sketch_agg_double("p", size).alias("sketch")
    )


def quantiles_of_days(summaries: DataFrame, first_day: str, last_day: str, quantiles=(0.05, 0.5, 0.95)) -> DataFrame:
    """Estimated price quantiles per ticker over all days from ``first_day`` to ``last_day``, from ``daily_price_summaries``."""
    merged = (
        summaries.where(F.col("day").between(first_day, last_day))
        .groupBy("ticker")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    answers = [F.struct(F.lit(float(q)).alias("q"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias("price")) for q in quantiles]
    return merged.select("ticker", "n", F.inline(F.array(*answers))).select("ticker", "q", "n", "price")

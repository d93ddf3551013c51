"""Bursts: runs of ticks of one ticker in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.operators.ordered import with_total_and_next


def bursts(ticks: DataFrame, gap_seconds: float = 10.0) -> DataFrame:
    """Longest runs of two or more ticks, each issued at most ``gap_seconds`` after the one before.

    ``ticks`` has ticker, issued_ts and price. Ticks of one moment are put together first. Then all tickers are read in one order, so a busy
    ticker's ticks are spread over many tasks: a run ends where the next moment is too far away, and the ends before a moment number its run.
    """
    order = ["ticker", "issued_ts"]
    moments = ticks.groupBy(*order).agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("low"), F.max("price").alias("high"))
    apart = F.unix_micros("next.issued_ts") - F.unix_micros("issued_ts")
    goes_on = (F.col("next.ticker") == F.col("ticker")) & (apart <= int(gap_seconds * 1_000_000))
    ends = F.when(goes_on, 0).otherwise(1)
    numbered = with_total_and_next(moments, order, ends).withColumn("ends", ends)
    return (
        numbered.groupBy("ticker", (F.col("total") - F.col("ends")).alias("run"))
        .agg(
            F.min("issued_ts").alias("start_ts"),
            F.max("issued_ts").alias("end_ts"),
            F.sum("n").alias("ticks"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .where("ticks > 1")
        .drop("run")
    )

"""Trades that follow the signals of a backtest, and price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickband.functions.times import batch_id, batch_start
from tickband.operators.monitoring import issue_lags

MINUTE_MICROS = 60_000_000


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low and close price per ticker and UTC minute of issue time.

    Late ticks count in the minute they were issued; ticks without an issue
    time are left out. All five figures combine before the shuffle.
    """
    order = F.struct("issued", "msg_ts", "msg_partition", "msg_offset")
    minute = batch_start(batch_id(F.col("issued"), MINUTE_MICROS), MINUTE_MICROS)
    return issue_lags(ticks).groupBy("ticker", minute.alias("minute")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("ticks"),
    )


def signal_trades(backtest: DataFrame) -> DataFrame:
    """Trade each ticker's history on its SELL and BUY rows; one row per trade.

    A trade opens where the signal differs from the ticker's trading row
    before, and closes where the next one opens. Rows are compared within
    (ticker, minute of issue time); only one row per minute passes what
    its neighbours need between minutes, so no task sorts a busy ticker's
    whole history. ``backtest`` is read three times: pass a stored table.
    """
    order = F.struct("timeissued", "rowkey")
    part = ["ticker", "minute"]
    # A text prefix keeps text order; rows without a time come first, as in the bands.
    rows = backtest.where(F.col("signal").isin("SELL", "BUY")).select(
        "rowkey", "ticker", "timeissued", "price", "signal",
        F.coalesce(F.substring("timeissued", 1, 16), F.lit("")).alias("minute"),
    )
    within = Window.partitionBy(*part).orderBy(F.col("timeissued").asc_nulls_first(), "rowkey")
    between = Window.partitionBy("ticker").orderBy("minute")

    last = rows.groupBy(*part).agg(F.max_by("signal", order).alias("last"))
    before = last.select(*part, F.lag("last").over(between).alias("before"))
    opened = (
        rows.join(before, part)
        .withColumn("previous", F.coalesce(F.lag("signal").over(within), "before"))
        .where(~F.col("signal").eqNullSafe(F.col("previous")))
    )
    opening = F.struct("rowkey", "timeissued", "price")
    first = opened.groupBy(*part).agg(F.min_by(opening, order).alias("first"))
    after = first.select(*part, F.lead("first").over(between).alias("after"))
    closed = opened.join(after, part).withColumn("close", F.coalesce(F.lead(opening).over(within), "after"))
    gain = F.col("close.price") - F.col("price")
    return closed.select(
        "rowkey", "ticker", F.col("signal").alias("side"), F.col("timeissued").alias("open_time"),
        F.col("price").alias("open_price"), F.col("close.rowkey").alias("close_rowkey"),
        F.col("close.timeissued").alias("close_time"), F.col("close.price").alias("close_price"),
        F.when(F.col("signal") == "BUY", gain).otherwise(F.col("price") - F.col("close.price")).alias("gain"),
    )

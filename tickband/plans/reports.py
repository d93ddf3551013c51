"""Reports over the feed, the history and the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickband.config import SIGNALS, table_path
from tickband.operators import backlog
from tickband.operators import co_moving
from tickband.operators import documents as D
from tickband.operators import history as H
from tickband.operators import levels as L
from tickband.operators.tickers import mistyped_tickers as mistyped
from tickband.operators import monitoring as M
from tickband.operators import ticks as T
from tickband.operators import trades
from tickband.plans import inputs as I
from tickband.sources.tables import document_count as count_documents
from tickband.sources.tables import document_scan as scan_documents


def history_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per ticker: stored rows and missing or unusable prices and times."""
    return H.history_quality(I.history(spark, table_dir))


def history_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ticks stored more than once under different row keys."""
    return H.history_duplicates(I.history(spark, table_dir))


def history_daily_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per ticker and issue day: rows, usable prices, mean, sd and range."""
    return H.history_daily_stats(I.history(spark, table_dir))


def document_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored documents with their declared nested schema (logged at startup)."""
    return scan_documents(spark, table_path(table_dir, "price_documents"))


def document_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """The number of stored documents."""
    return count_documents(I.documents(spark, table_dir))


def document_filter(spark: SparkSession, table_dir: str, text: str = "QZV") -> DataFrame:
    """Stored documents whose ticker contains ``text``."""
    return D.document_filter(I.documents(spark, table_dir), text)


def flat_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored documents as plain columns."""
    return D.flat_documents(I.documents(spark, table_dir))


def document_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tick keys saved more than once in the store."""
    return D.document_duplicates(I.documents(spark, table_dir))


def document_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored documents per write operation time."""
    return D.document_batches(I.documents(spark, table_dir))


def document_ticker_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per ticker: documents, keys and span of write times."""
    return D.document_ticker_summary(I.documents(spark, table_dir))


def late_ticks(spark: SparkSession, table_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Valid ticks that arrived more than a minute after their issue time."""
    return M.late_ticks(I.valid(spark, table_dir), threshold_seconds)


def minute_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-minute open, high, low and close price bars per ticker, by issue time."""
    return trades.minute_bars(T.dedup_ticks(I.parsed(spark, table_dir)))


def arrival_lag_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate quantiles of the delay between issue and arrival."""
    return M.lag_quantiles(I.valid(spark, table_dir))


def approx_distinct_tickers_per_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct tickers with valid ticks per arrival day."""
    return M.approx_tickers_per_day(I.valid(spark, table_dir))


def approx_top_tickers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Heavy-hitter tickers holding at least 1% of valid ticks, with their counts."""
    return M.heavy_tickers(I.valid(spark, table_dir), 0.01)


def ticker_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid ticks per ticker and each ticker's share of the flow."""
    return M.ticker_activity(I.valid(spark, table_dir))


def reject_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected records per arrival day and reason."""
    return M.reject_summary(T.tick_rejects(I.parsed(spark, table_dir)))


def signal_summary_by_ticker(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each ticker's valid ticks counted by signal."""
    return M.signal_summary(I.scored(spark, table_dir), "ticker")


def signal_summary_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid ticks per arrival day by signal, with the day's rejects."""
    parsed = I.parsed(spark, table_dir)
    return M.signal_summary_by_day(I.scored(spark, table_dir, keep=("msg_ts",)), T.tick_rejects(parsed)).select(
        "day", "ticks", "sell", "buy", "both", "hold", "no_band", "no_history", "rejects"
    )


def top_signalling_tickers(spark: SparkSession, table_dir: str, top: int = 20) -> DataFrame:
    """The tickers with the most SELL, BUY or BOTH ticks, ranked."""
    counts = (
        I.scored(spark, table_dir).where(F.col("signal").isin(*SIGNALS))
        .groupBy("ticker").agg(F.count(F.lit(1)).alias("signals"))
    )
    return M.ranked(counts, "signals", "ticker", top).select(F.col("rank").cast("int").alias("rank"), "ticker",
                                                              "signals")


def ticker_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tickers of the flow and of the history by band availability."""
    return M.ticker_coverage(I.valid(spark, table_dir), I.history(spark, table_dir), I.bands(spark, table_dir))


def ticker_containment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of tickers where one contains the other, with the outer ticker's ticks."""
    valid = I.valid(spark, table_dir).where(F.col("ticker") != "")
    pairs = D.containment(valid.select("ticker"))
    outer = valid.groupBy(F.col("ticker").alias("outer")).agg(F.count(F.lit(1)).alias("outer_ticks"))
    return pairs.join(outer, "outer").select("inner", "outer", "outer_ticks")


def decayed_bands(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every history row with a band in which recent earlier prices weigh more."""
    return L.decayed_bands(I.history_prices(spark, table_dir))


def band_breaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """History rows at which a ticker's price level has shifted lastingly."""
    return L.band_breaks(I.history_prices(spark, table_dir))


def mistyped_tickers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tickers of the tick flow without history that are one character away from a known ticker."""
    return mistyped(I.valid(spark, table_dir), I.history(spark, table_dir))


def co_moving_tickers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of tickers whose prices move together from day to day."""
    return co_moving.co_moving_tickers(co_moving.daily_changes(I.history_prices(spark, table_dir)))


def rate_cap_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """For several caps on records per micro-batch, how far the live job would fall behind the topic."""
    records = T.distinct_records(I.messages(spark, table_dir).select("msg_partition", "msg_offset", "msg_ts"))
    return backlog.rate_cap_sweep(T.with_batch(records))

"""Signal jobs: parsing, bands, scoring, alerts and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickband.config import DEFAULTS, SIGNALS, work_dir
from tickband.functions.parsing import usable_price
from tickband.operators import alerts as A
from tickband.operators import bands as B
from tickband.operators import monitoring as M
from tickband.operators import ticks as T
from tickband.operators import trailing as R
from tickband.plans import inputs as I
from tickband.sinks.files import write_table


def parse_ticks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each distinct record split into key, ticker, timeissued and price, with an error."""
    return T.parse_ticks(I.messages(spark, table_dir))


def tick_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records that cannot be parsed into a usable tick, with the reason.

    They are written to a new quarantine table and read back from it.
    """
    quarantine = f"{work_dir(spark)}/rejects"
    write_table(T.tick_rejects(I.parsed(spark, table_dir)), quarantine)
    return spark.read.parquet(quarantine)


def dedup_ticks(spark: SparkSession, table_dir: str) -> DataFrame:
    """One valid tick per tick key, the earliest delivered."""
    return T.dedup_ticks(I.parsed(spark, table_dir))


def redelivery_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tick keys delivered more than once."""
    return T.redelivery_report(I.parsed(spark, table_dir))


def history_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """The wide-column history as flat text columns through its catalog."""
    return I.history(spark, table_dir)


def latest_n(spark: SparkSession, table_dir: str, lookback: int = DEFAULTS.lookback) -> DataFrame:
    """Each ticker's 14 newest history rows with their rank."""
    return B.latest_n(I.history(spark, table_dir), lookback)


def ticker_filter(spark: SparkSession, table_dir: str, ticker: str = "QZV") -> DataFrame:
    """Every stored history row of one ticker, by exact, case-sensitive equality.

    The equality reaches the Parquet scan as a pushed filter on the nested
    ticker field.
    """
    return I.history(spark, table_dir).where(F.col("ticker") == F.lit(ticker))


def ticker_history(spark: SparkSession, table_dir: str, ticker: str = "QZV") -> DataFrame:
    """One ticker's newest history rows by exact ticker equality.

    The equality filter sits on the window's partition key, so Catalyst
    pushes it below the window into the Parquet scan.
    """
    return B.latest_n(I.history(spark, table_dir).where(F.col("ticker") == F.lit(ticker)))


def ticker_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per ticker: n, mean and sample sd of usable prices among its newest rows."""
    return B.ticker_stats(I.history(spark, table_dir))


def confidence_bands(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per ticker: the band mean ± 1.645 sd over its newest rows."""
    return I.bands(spark, table_dir)


def bands_as_of(spark: SparkSession, table_dir: str, as_of: str = "2026-03-16T07:00:00") -> DataFrame:
    """Every ticker's band from the history issued before ``as_of``."""
    return B.bands_as_of(I.history(spark, table_dir), as_of)


def flat_tickers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tickers whose band has zero width."""
    return B.flat_tickers(I.bands(spark, table_dir))


def last_price(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each ticker's newest usable history price."""
    return B.last_price(I.history(spark, table_dir))


def band_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid tick with its ticker's current band."""
    ticks = I.valid(spark, table_dir).select(*I.TICK_COLUMNS)
    return B.band_lookup(ticks, I.bands(spark, table_dir)).select(*I.TICK_COLUMNS, *B.BAND_COLUMNS)


def classify_signals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid tick labelled SELL, BUY, BOTH, HOLD, NO_BAND or NO_HISTORY."""
    return I.scored(spark, table_dir).select(*I.SCORED_COLUMNS)


def classify_signals_float32(spark: SparkSession, table_dir: str) -> DataFrame:
    """As ``classify_signals``, comparing the price narrowed to single precision."""
    return I.scored(spark, table_dir, float32=True).select(*I.SCORED_COLUMNS)


def high_value_ticks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The valid ticks that reach or cross their band: SELL, BUY or BOTH."""
    return classify_signals(spark, table_dir).where(F.col("signal").isin(*SIGNALS))


def alert_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """One alert text per fired band test."""
    return A.alert_messages(I.scored(spark, table_dir))


def tick_zscores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each valid tick's distance from its band centre in standard deviations."""
    return band_lookup(spark, table_dir).where(F.col("sd") > 0).select(
        "msg_partition", "msg_offset", "ticker", "price", "mean", "sd",
        ((F.col("price") - F.col("mean")) / F.col("sd")).alias("zscore"),
    )


def band_parameter_sweep(spark: SparkSession, table_dir: str, lookbacks=(7, 14, 28),
                         zs=(1.282, 1.645, 1.96, 2.576)) -> DataFrame:
    """Signal counts over all valid ticks for a grid of lookbacks and multipliers.

    One ranking pass keeps each ticker's ``max(lookbacks)`` newest rows; the
    statistics for every lookback come from conditional aggregates over that
    one result, so the history is shuffled once for the whole grid.
    """
    hist = I.history(spark, table_dir)
    deepest = B.latest_n(hist, max(lookbacks)).withColumn("p", usable_price(F.col("price")))
    per_lookback = deepest.select(
        "ticker", "p", F.explode(F.filter(F.array(*[F.lit(k) for k in lookbacks]), lambda k: F.col("rank") <= k))
        .alias("lookback")
    )
    stats = per_lookback.groupBy("ticker", "lookback").agg(*B.stat_columns(F.col("p")))
    ticks = I.valid(spark, table_dir).select("ticker", "price")
    grid = ticks.join(stats, "ticker", "left")
    # A tick with no history row has no stats row; it counts under every lookback.
    grid = grid.withColumn(
        "lookback", F.explode(F.when(F.col("lookback").isNull(), F.array(*[F.lit(k) for k in lookbacks]))
                              .otherwise(F.array("lookback")))
    ).withColumn("z", F.explode(F.array(*[F.lit(z) for z in zs])))
    banded = grid.withColumns(
        {"lower": F.col("mean") - F.col("z") * F.col("sd"), "upper": F.col("mean") + F.col("z") * F.col("sd")}
    )
    scored = B.classify(banded)
    return M.signal_summary(scored, "lookback", "z").select(
        F.col("lookback").cast("int").alias("lookback"), F.col("z").cast("double").alias("z"), "ticks",
        "sell", "buy", "both", "hold", "no_band", "no_history",
    )


def daily_bands(spark: SparkSession, table_dir: str, lookback: int = DEFAULTS.lookback,
                z: float = DEFAULTS.z) -> DataFrame:
    """Each ticker's band as it stood at the end of every issue day of its history.

    For every ticker and day (the first ten characters of the issue time)
    with stored rows, the band of its ``lookback`` newest rows issued before
    the next day, compared as text, plus how far the centre and the width
    moved since the ticker's previous such day. Probes at the next day's
    date text run through the look-ahead-free trailing operator, so a
    ticker's history is never sorted in one task; the day-over-day change
    is a window over one ticker's days, bounded by the calendar span.
    """
    hist = I.history_prices(spark, table_dir)
    days = (
        hist.where(F.col("ticker").isNotNull() & F.col("timeissued").isNotNull())
        .select("ticker", F.substring("timeissued", 1, 10).alias("day"))
        .distinct()
        .withColumn("start", F.try_to_timestamp(F.col("day"), F.lit("yyyy-MM-dd")))
        .where(F.col("start").isNotNull())
    )
    probes = days.select(
        "ticker", "day", F.date_format(F.date_add(F.to_date("start"), 1), "yyyy-MM-dd").alias("timeissued")
    )
    bands = R.asof_bands(probes, hist, lookback, z).select("ticker", "day", *B.BAND_COLUMNS)
    previous = Window.partitionBy("ticker").orderBy("day")
    width = F.col("upper") - F.col("lower")
    return bands.select(
        "ticker", "day", *B.BAND_COLUMNS,
        (F.col("mean") - F.lag("mean").over(previous)).alias("mean_change"),
        (width - F.lag(width).over(previous)).alias("width_change"),
    )

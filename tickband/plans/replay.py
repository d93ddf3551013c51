"""Replay jobs: the topic cut into 2-second arrival batches, as the live job saw it,
plus look-ahead-free and rolling backtests over the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickband.config import DEFAULTS, SIGNALS, work_dir
from tickband.functions.times import batch_start
from tickband.operators import appending as AP
from tickband.operators import bands as B
from tickband.operators import documents as D
from tickband.operators import monitoring as M
from tickband.operators import ticks as T
from tickband.operators import trades
from tickband.operators import trailing as R
from tickband.plans import inputs as I
from tickband.sinks.files import read_slices, write_batch_slices, write_table

DOC_COLUMNS = ["batch_id", "msg_partition", "msg_offset", "priceInfo", "operation"]


def operation_stamp(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every record with its replay batch, operation type and operation time."""
    return T.operation_stamp(I.parsed(spark, table_dir)).select(
        "msg_partition", "msg_offset", "batch_id", "op_type", "op_time"
    )


def stamped_valid(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid ticks with their replay batch and operation stamp."""
    return T.operation_stamp(I.valid(spark, table_dir))


def price_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid tick nested as the price document its batch would store."""
    return D.price_documents(stamped_valid(spark, table_dir))


def scored_replay(spark: SparkSession, table_dir: str, copies: bool = False) -> DataFrame:
    """Valid ticks with batch, stamp, band and signal; documents are built from it.

    The bands are written down first: their size is then known, so small ones are broadcast and the ticks stay where they are.
    With ``copies`` the copies of a record are left in.
    """
    records = T.parse_records(I.messages(spark, table_dir)) if copies else I.parsed(spark, table_dir)
    ticks = T.operation_stamp(T.valid_ticks(records)).select(*I.TICK_COLUMNS, "msg_ts", "batch_id", "op_type", "op_time")
    bands = f"{work_dir(spark)}/bands"
    write_table(I.bands(spark, table_dir), bands)
    return B.classify(B.band_lookup(ticks, spark.read.parquet(bands)))


def replay_signal_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents the job saves in exact mode: batch ticks of each signalling ticker, once each.

    Copies of a record meet where the ticks of a batch and ticker do, so they need no shuffle of their own.
    """
    saved = D.saved_ticks(scored_replay(spark, table_dir, copies=True)).dropDuplicates(["batch_id", "ticker", *T.RECORD_ID])
    return D.price_documents(saved).select(*DOC_COLUMNS)


def replay_signal_documents_literal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents saved in literal mode: per signal, every batch tick whose ticker contains it."""
    scored = scored_replay(spark, table_dir)
    return D.literal_documents(D.price_documents(scored), scored).select(
        *DOC_COLUMNS, "signal_partition", "signal_offset"
    )


def largest_batches(spark: SparkSession, table_dir: str, top: int = 20) -> DataFrame:
    """The replay batches with the most records, worst cases for the trigger."""
    counts = T.with_batch(I.parsed(spark, table_dir)).groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    return M.ranked(counts, "records", "batch_id", top).select(
        F.col("rank").cast("int").alias("rank"), "batch_id", "records"
    )


def profile_batches(parsed: DataFrame, bands: DataFrame) -> DataFrame:
    """Per replay batch of parsed records: records, valid, rejected, tickers, signals, documents.

    ``parsed`` is the parse result of distinct records with ``msg_ts``;
    ``bands`` the band table. Document counts come from per-(batch,
    ticker) tick and signal counts, so the literal fan-out is counted as a
    sum of products without producing the saved copies.
    """
    recs = T.with_batch(parsed)
    base = recs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("error").isNull()).alias("valid"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
    )
    ticks = T.valid_ticks(recs).select(*I.TICK_COLUMNS, "batch_id")
    scored = B.classify(B.band_lookup(ticks, bands))
    per_ticker = scored.groupBy("batch_id", "ticker").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(F.col("signal").isin(*SIGNALS)).alias("signals")
    )
    exact = per_ticker.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.sum("signals").alias("signals"),
        F.sum(F.when(F.col("signals") > 0, F.col("ticks")).otherwise(0)).alias("documents"),
    )
    pairs = D.containment(scored.select("ticker"), include_self=True, include_empty=True)
    sig = per_ticker.where(F.col("signals") > 0).select("batch_id", F.col("ticker").alias("inner"), "signals")
    outer = per_ticker.select("batch_id", F.col("ticker").alias("outer"), "ticks")
    literal = (
        sig.join(pairs, "inner")
        .join(outer, ["batch_id", "outer"])
        .groupBy("batch_id")
        .agg(F.sum(F.col("signals") * F.col("ticks")).alias("literal_documents"))
    )
    return (
        base.join(exact, "batch_id", "left")
        .join(literal, "batch_id", "left")
        .fillna(0, subset=["tickers", "signals", "documents", "literal_documents"])
        .select(
            "batch_id", batch_start(F.col("batch_id")).alias("batch_start"), "records", "valid", "rejected",
            F.col("tickers").cast("bigint").alias("tickers"), F.col("signals").cast("bigint").alias("signals"),
            F.col("documents").cast("bigint").alias("documents"),
            F.col("literal_documents").cast("bigint").alias("literal_documents"),
        )
    )


def batch_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per replay batch: records, valid, rejected, tickers, signals and documents saved."""
    return profile_batches(I.parsed(spark, table_dir), I.bands(spark, table_dir))


def band_asof(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid tick with the band of its ticker's history issued strictly before it."""
    ticks = T.valid_ticks(T.parse_records(I.messages(spark, table_dir))).select(*I.TICK_COLUMNS)
    bands = R.asof_bands(ticks, I.history_prices(spark, table_dir), record=T.RECORD_ID)
    return bands.select(*I.TICK_COLUMNS, *B.BAND_COLUMNS)


def asof_signals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Live ticks scored with look-ahead-free bands."""
    return B.classify(band_asof(spark, table_dir))


def lookahead_signal_diff(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ticks whose signal changes when history issued after them is left out."""
    asof = asof_signals(spark, table_dir).select(*I.TICK_COLUMNS, F.col("signal").alias("signal_asof"))
    both = B.classify(B.band_lookup(asof, I.bands(spark, table_dir))).where(F.col("signal") != F.col("signal_asof"))
    return both.select("msg_partition", "msg_offset", "ticker", "timeissued", F.col("signal").alias("signal_now"), "signal_asof")


def rolling_bands(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every usable history price with the band of the 14 rows before it."""
    return R.rolling_bands(I.history_prices(spark, table_dir))


def backtest_signals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every stored price labelled against the band of the 14 rows before it."""
    return B.classify(rolling_bands(spark, table_dir))


def backtest_summary_by_ticker(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per ticker, how often the band rule fires on its own stored history."""
    summary = M.signal_summary(backtest_signals(spark, table_dir), "ticker").withColumnRenamed("ticks", "rows")
    return summary.withColumn(
        "signal_rate", ((F.col("sell") + F.col("buy") + F.col("both")) / F.col("rows")).cast("double")
    )


def signal_trades(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every trade, with its gain, that follows the SELL and BUY signals on the stored history."""
    backtest = f"{work_dir(spark)}/backtest"
    write_table(backtest_signals(spark, table_dir).where(F.col("signal").isin("SELL", "BUY")), backtest)
    return trades.signal_trades(spark.read.parquet(backtest))


def replay_with_history_append(spark: SparkSession, table_dir: str, lookback: int = DEFAULTS.lookback,
                               z: float = DEFAULTS.z) -> DataFrame:
    """Replay where each batch's valid ticks join the history before the next batch.

    Every valid tick is scored against the band its batch sees: the stored
    history plus the ticks written by earlier batches (a later write of a
    key replaces the earlier row). See :mod:`tickband.operators.appending`.
    """
    ticks = T.with_batch(T.valid_ticks(T.parse_records(I.messages(spark, table_dir))))  # copies are left out by key
    versions = AP.history_versions(I.history_prices(spark, table_dir), ticks)
    bands = AP.replayed_bands(versions, AP.segment_starts(ticks), lookback, z)
    return B.classify(bands).select("batch_id", *I.SCORED_COLUMNS)


def incremental_latest_n(spark: SparkSession, table_dir: str, lookback: int = DEFAULTS.lookback,
                         batches_per_step: int = 43_200) -> DataFrame:
    """Compact history state, carried forward step by step through the replay.

    The state is ``latest_n`` of the stored history: ``lookback`` rows per
    ticker. Each step takes the rows written by a run of replay batches
    (``batches_per_step`` of them, a UTC day of 2-second batches by
    default; the last write of a key wins) and advances the state with
    :func:`~tickband.operators.appending.advance_latest_n`. The written rows
    are stored once, by step, so that a step reads only its own. Each step's
    state is checkpointed, so lineage stays short and a lost executor
    recomputes one step only. The final state equals ``latest_n`` of the
    history after every batch.
    """
    ticks = AP.written_ticks(T.with_batch(I.valid(spark, table_dir))).withColumn(
        "step", F.floor(F.col("batch_id") / batches_per_step)
    )
    stored = f"{work_dir(spark)}/written"
    write_batch_slices(ticks, stored, batch_col="step")
    written = read_slices(spark, stored, ticks)
    history = I.history(spark, table_dir)

    def last_written(rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct("ticker", "timeissued", "price"), F.col("batch_id")).alias("v")
        return rows.groupBy(F.col("key").alias("rowkey")).agg(row).select("rowkey", "v.*")

    state = B.latest_n(history, lookback).checkpoint()
    for step in [r["step"] for r in written.select("step").distinct().orderBy("step").collect()]:
        def history_of(tickers: DataFrame, step=step) -> DataFrame:
            current = last_written(written.where(F.col("step") <= step))
            unwritten = history.join(tickers, "ticker", "left_semi").join(current.select("rowkey"), "rowkey", "left_anti")
            return unwritten.unionByName(current.join(tickers, "ticker", "left_semi").select(*unwritten.columns))

        changes = last_written(written.where(F.col("step") == step))
        state = AP.advance_latest_n(state, changes, history_of, lookback).checkpoint()
    return state.select("rowkey", "ticker", "timeissued", "price", F.col("rank").cast("int").alias("rank"))

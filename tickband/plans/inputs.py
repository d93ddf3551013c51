"""Shared inputs of the jobs: parsed ticks, history with usable prices, scored ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickband.config import DEFAULTS, table_path
from tickband.functions.parsing import usable_price
from tickband.operators import bands as B
from tickband.operators import ticks as T
from tickband.sources.tables import document_scan, history_scan, read_tick_messages

TICK_COLUMNS = ["msg_partition", "msg_offset", "key", "ticker", "timeissued", "price"]
SCORED_COLUMNS = TICK_COLUMNS + B.BAND_COLUMNS + ["signal"]


def messages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_tick_messages(spark, table_path(table_dir, "tick_messages"))


def parsed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct tick records with the parse result (valid and rejected)."""
    return T.parsed_ticks(messages(spark, table_dir))


def valid(spark: SparkSession, table_dir: str) -> DataFrame:
    return T.valid_ticks(parsed(spark, table_dir))


def history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Price history as flat text columns."""
    return history_scan(spark, table_path(table_dir, "price_history"))


def history_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """History with ``p``, the usable price as a double or null."""
    return history(spark, table_dir).withColumn("p", usable_price(F.col("price")))


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return document_scan(spark, table_path(table_dir, "price_documents"), report=False)


def bands(spark: SparkSession, table_dir: str, lookback: int = DEFAULTS.lookback, z: float = DEFAULTS.z) -> DataFrame:
    return B.confidence_bands(history(spark, table_dir), lookback, z)


def scored(spark: SparkSession, table_dir: str, float32: bool = False, keep=()) -> DataFrame:
    """Every valid tick with its current band and signal (plus ``keep`` columns)."""
    ticks = valid(spark, table_dir).select(*TICK_COLUMNS, *keep)
    return B.classify(B.band_lookup(ticks, bands(spark, table_dir)), float32=float32)

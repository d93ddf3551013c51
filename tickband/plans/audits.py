"""Audits of the live job and its stores against the landed topic, the history and the job's logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickband.config import table_path
from tickband.operators import delivery, offsets
from tickband.operators import ticks as T
from tickband.plans import inputs as I
from tickband.plans.signals import high_value_ticks


def _log(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def trigger_lag_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per live micro-batch, the time from its newest record's arrival to its processing."""
    records = T.distinct_records(I.messages(spark, table_dir).select("msg_partition", "msg_offset", "msg_ts"))
    return delivery.trigger_lag(records, _log(spark, table_dir, "batch_offsets"))


def signal_delivery_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every tick that signals, whether the live job read it and stored its documents."""
    return delivery.delivery_audit(high_value_ticks(spark, table_dir), _log(spark, table_dir, "batch_offsets"),
                                   _log(spark, table_dir, "sink_writes"))


def store_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every stored document against the history row it came from."""
    return delivery.reconcile(I.documents(spark, table_dir), I.history_prices(spark, table_dir))


def offset_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Offset ranges of the topic that the live job skipped or read more than once."""
    return offsets.offset_gaps(_log(spark, table_dir, "batch_offsets"))

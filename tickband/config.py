"""Default parameters of the signal job and helpers for session settings."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

log = logging.getLogger("tickband")


@dataclass(frozen=True)
class Defaults:
    """Parameters of the signal rule and of the streaming job."""

    lookback: int = 14  # history rows per band, newest first
    z: float = 1.645  # band half-width in sample standard deviations
    currency: str = "GBP"  # currency stamped on every price document
    op_type: int = 1  # operation type stamped on every price document
    trigger_seconds: int = 2  # micro-batch interval of the live job
    topic: str = "md"  # tick topic
    run_limit_minutes: int = 240  # the live job stops after this long


DEFAULTS = Defaults()

# Replays cut the topic into trigger-sized batches by arrival time.
BATCH_MICROS = DEFAULTS.trigger_seconds * 1_000_000

SIGNALS = ("SELL", "BUY", "BOTH")
ALL_SIGNALS = ("SELL", "BUY", "BOTH", "HOLD", "NO_BAND", "NO_HISTORY")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It comes from the session's ``spark.checkpoint.dir`` (or a checkpoint
    folder already set on the context), which a cluster points at shared
    storage. Only a session on one machine may leave it unset: it gets a scratch
    folder, and a warning. On a cluster that is an error, as executors could
    not see such a folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="tickband-")
        log.warning("spark.checkpoint.dir is unset; using local scratch folder %s", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tickband-{uuid.uuid4().hex}"


def table_path(table_dir: str, name: str) -> str:
    """Path of one named Parquet table inside a table folder."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"

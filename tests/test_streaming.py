"""The live signal job on Structured Streaming: results, restarts, retries and fresh history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from tickband.sources.tables import TICK_MESSAGE_SCHEMA

RECORD = ["msg_partition", "msg_offset"]
HISTORY_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("PRICE_INFO", T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("timeissued", T.StringType()),
        T.StructField("price", T.StringType()),
    ])),
])


def _ticks(spark, rows):
    # Made up for the test: (offset, seconds after the start, message).
    start = dt.datetime(2026, 3, 16, 7, 0, 0)
    data = [(0, off, start + dt.timedelta(seconds=s), "md", None, msg) for off, s, msg in rows]
    return spark.createDataFrame(data, TICK_MESSAGE_SCHEMA)


def _history(spark, rows):
    # Made up for the test: (rowkey, ticker, timeissued, price text).
    return spark.createDataFrame([(k, (t, ts, p)) for k, t, ts, p in rows], HISTORY_SCHEMA)


@pytest.fixture()
def live(spark, tmp_path):
    root = str(tmp_path)
    paths = {n: os.path.join(root, n) for n in ("topic", "history", "out", "checkpoint")}
    os.makedirs(paths["topic"])
    _history(spark, [
        ("h1", "VOD", "2026-03-16T06:00:01", "100"),
        ("h2", "VOD", "2026-03-16T06:00:02", "102"),
        ("h3", "VOD", "2026-03-16T06:00:03", "104"),
    ]).write.parquet(paths["history"])
    return paths


def test_an_unreadable_slice_is_an_error(spark, tmp_path):
    from tickband.sinks.files import read_slices

    like = spark.createDataFrame([], "a int, batch_id long")
    assert read_slices(spark, str(tmp_path / "none"), like).count() == 0
    os.makedirs(tmp_path / "bad" / "batch_id=1")
    (tmp_path / "bad" / "batch_id=1" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        read_slices(spark, str(tmp_path / "bad"), like).count()

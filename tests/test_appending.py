"""The growing-history replay on hand-built tables with key rewrites, and its segment-tree helpers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from tests.compare import assert_frames_match, oracle
from tickband.operators.bands import classify
from tickband.plans import replay as R
from tickband.sources.tables import DOCUMENT_SCHEMA, TICK_MESSAGE_SCHEMA

HISTORY_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("PRICE_INFO", T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("timeissued", T.StringType()),
        T.StructField("price", T.StringType()),
    ])),
])

START = dt.datetime(2026, 3, 16, 7, 0, 0)


def _history_rows():
    # Made up for the test: AAA holds 16 stored rows, so a rewrite of its
    # newest row must bring its 15th row back into the band.
    rows = [(f"h{i:02d}", ("AAA", f"2026-03-16T06:00:{i:02d}", str(100 + i))) for i in range(1, 16)]
    rows += [
        ("k1", ("AAA", "2026-03-16T06:59:00", "130")),
        ("h20", ("BBB", "2026-03-16T05:00:00", "50")),
        ("h21", ("BBB", "2026-03-16T05:00:01", "n/a")),
        ("h22", ("CCC", None, "7")),
        ("h23", (None, "2026-03-16T05:00:00", "1")),
    ]
    return rows


def _tick_rows():
    # Made up for the test: (batch, offset, message); batch b arrives at START + 2b seconds.
    ticks = [
        (0, 1, "t1,AAA,2026-03-16T07:00:00,120"),
        (0, 2, "k1,BBB,2026-03-16T06:59:00,55"),  # rewrites a stored AAA row under BBB
        (1, 3, "t2,AAA,2026-03-16T07:00:02,121"),
        (1, 4, "t3,AAA,2026-03-16T07:00:03,90"),
        (1, 5, "t3,AAA,2026-03-16T07:00:03,95"),  # same batch: the greater offset wins
        (2, 6, "t1,AAA,2026-03-16T05:00:00,999"),  # redelivery with an older time and another price
        (3, 7, "x1,AAA,2026-03-16T07:00:06,100.5"),
        (3, 8, "x2,BBB,2026-03-16T07:00:07, 56 "),
        (3, 9, "x3,NEWT,2026-03-16T07:00:08,5"),
        (4, 10, "x4,NEWT,2026-03-16T07:00:09,6"),
        (4, 11, "bad,AAA,2026-03-16T07:00:10,abc"),
        (5, 13, "x5,NEWT,2026-03-16T07:00:11,7"),
        (6, 14, "x6,CCC,2026-03-16T07:00:12,7"),
        (7, 15, "k1,AAA,2026-03-16T07:00:13,140"),  # the key moves back to AAA, now the newest row
        (8, 16, "t9,AAA,2026-03-16T07:00:14,141"),
    ]
    out = []
    for batch, offset, value in ticks:
        ts = START + dt.timedelta(seconds=2 * batch, milliseconds=100 * (offset % 10))
        out.append((0, offset, ts, "md", None, value))
    out.append(out[9])  # a verbatim copy of one record
    return out


@pytest.fixture(scope="module")
def rewrites(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("rewrites"))
    spark.createDataFrame(_history_rows(), HISTORY_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "price_history.parquet"))
    spark.createDataFrame(_tick_rows(), TICK_MESSAGE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "tick_messages.parquet"))
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(os.path.join(folder, "price_documents.parquet"))
    return folder


@pytest.mark.parametrize("step", [1, 3, 43_200])
def test_incremental_latest_n_rewrites(spark, rewrites, step):
    got = R.incremental_latest_n(spark, rewrites, batches_per_step=step)
    assert_frames_match(got, oracle("incremental_latest_n", rewrites), key=["rowkey"])

"""Replay and backtest jobs against brute-force reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_frames_match, oracle
from tickband.plans import replay as R

FOLDERS = ["sf001", "odd"]
RECORD = ["msg_partition", "msg_offset"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_band_asof(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_frames_match(R.band_asof(spark, d), oracle("band_asof", d), key=RECORD)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rolling_bands(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_frames_match(R.rolling_bands(spark, d), oracle("rolling_bands", d), key=["rowkey"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_signal_documents(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_frames_match(R.replay_signal_documents(spark, d), oracle("replay_signal_documents", d), key=RECORD)


def test_asof_small_buckets_match_hourly(spark, sf001):
    """The bucket width is a performance knob only: day, hour and minute buckets agree."""
    from tickband.operators.trailing import asof_bands
    from tickband.plans import inputs as I

    ticks = I.valid(spark, sf001).select(*I.TICK_COLUMNS)
    hist = I.history_prices(spark, sf001)
    base = asof_bands(ticks, hist, prefix_chars=13).toPandas()
    for chars in (10, 16, 4):
        other = asof_bands(ticks, hist, prefix_chars=chars)
        assert_frames_match(other, base, key=RECORD, columns=RECORD + ["n", "mean", "sd", "lower", "upper"])
    # Widths chosen per ticker: a tiny row target sends busy tickers to minute and second buckets.
    for rows in (3, 200):
        other = asof_bands(ticks, hist, bucket_rows=rows)
        assert_frames_match(other, base, key=RECORD, columns=RECORD + ["n", "mean", "sd", "lower", "upper"])


def test_rolling_bucket_widths_agree(spark, sf001):
    from tickband.operators.trailing import rolling_bands
    from tickband.plans import inputs as I

    hist = I.history_prices(spark, sf001)
    base = rolling_bands(hist, prefix_chars=13).toPandas()
    for rows in (2, 50):
        assert_frames_match(rolling_bands(hist, bucket_rows=rows), base, key=["rowkey"])


def test_bands_do_not_depend_on_how_many_rows_come_at_a_time(spark, odd):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        asof, rolling = R.band_asof(spark, odd).toPandas(), R.rolling_bands(spark, odd).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_frames_match(asof, oracle("band_asof", odd), key=RECORD)
    assert_frames_match(rolling, oracle("rolling_bands", odd), key=["rowkey"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_latest_n(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_frames_match(R.incremental_latest_n(spark, d), oracle("incremental_latest_n", d), key=["rowkey"])

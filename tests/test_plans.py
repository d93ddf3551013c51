"""Physical plans of the batch jobs: top-k before the shuffle, pruned scans, no Python and no pair joins."""

from __future__ import annotations

import pytest

from tickband.operators.ticks import parse_records, valid_ticks
from tickband.plans import audits, inputs, replay, reports, signals

JOBS = {
    **{n: getattr(signals, n) for n in (
        "parse_ticks", "tick_rejects", "dedup_ticks", "redelivery_report", "history_scan", "ticker_filter",
        "latest_n", "ticker_history", "ticker_stats", "confidence_bands", "bands_as_of", "daily_bands",
        "flat_tickers", "last_price", "band_lookup", "classify_signals", "classify_signals_float32",
        "high_value_ticks", "alert_messages", "tick_zscores", "band_parameter_sweep")},
    **{n: getattr(replay, n) for n in (
        "operation_stamp", "price_documents", "replay_signal_documents", "replay_signal_documents_literal",
        "largest_batches", "batch_profile", "band_asof", "asof_signals", "lookahead_signal_diff", "rolling_bands",
        "backtest_signals", "backtest_summary_by_ticker", "signal_trades", "replay_with_history_append")},
    **{n: getattr(reports, n) for n in (
        "history_quality", "history_duplicates", "history_daily_stats", "document_count", "document_filter",
        "flat_documents", "document_duplicates", "document_batches", "document_ticker_summary", "late_ticks",
        "arrival_lag_quantiles", "approx_distinct_tickers_per_day", "approx_top_tickers", "ticker_activity",
        "reject_summary", "signal_summary_by_ticker", "signal_summary_by_day", "top_signalling_tickers",
        "ticker_coverage", "ticker_containment", "minute_bars")},
    **{n: getattr(audits, n) for n in ("trigger_lag_report", "signal_delivery_audit", "store_reconciliation")},
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_pair_joins(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan], name


@pytest.mark.parametrize("name", ["latest_n", "confidence_bands", "high_value_ticks", "band_parameter_sweep"])
def test_newest_rows_are_cut_on_both_sides_of_the_shuffle(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(signals.high_value_ticks(spark, sf001))
    ticks_scan = [line for line in plan.splitlines() if "FileScan" in line and "tick_messages" in line]
    assert ticks_scan and all("msg_key" not in line and "topic" not in line for line in ticks_scan)
    filtered = _plan(signals.ticker_filter(spark, sf001))
    assert "EqualTo(PRICE_INFO.ticker,QZV)" in filtered


def test_replayed_documents_read_the_topic_once(spark, sf001):
    plan = _plan(replay.replay_signal_documents(spark, sf001))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "tick_messages" in line]) == 1


def test_messages_are_split_once(spark, sf001):
    valid = valid_ticks(parse_records(inputs.messages(spark, sf001)))
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_replayed_ticks_are_shuffled_once(spark, sf001):
    """By batch and ticker: neither copies of a record nor the lookup of bands need a shuffle of their own."""
    assert _plan(replay.replay_signal_documents(spark, sf001)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["band_asof", "asof_signals", "lookahead_signal_diff"])
def test_as_of_bands_need_no_shuffle_by_record(spark, sf001, name):
    assert "hashpartitioning(msg_partition" not in _plan(JOBS[name](spark, sf001))


@pytest.mark.parametrize("name", ["asof_signals", "lookahead_signal_diff", "rolling_bands", "daily_bands"])
def test_trailing_bands_are_built_in_one_pass(spark, sf001, name):
    """No window frame of so many rows back, which would sort and hold all ticks a second time."""
    assert "RangeFrame, -" not in _plan(JOBS[name](spark, sf001))

"""Bursts of ticks, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from tickband.operators import ordered
from tickband.operators.bursts import bursts


def test_bursts_put_the_ticks_in_order_once(spark, monkeypatch):
    calls, in_blocks = [], ordered.in_blocks
    monkeypatch.setattr(ordered, "in_blocks", lambda rows, *order: calls.append(order) or in_blocks(rows, *order))
    start = datetime(2026, 3, 1, 12)
    seconds = {"A": [0, 5, 15, 26, 40, 40], "B": [41, 90], "C": [91, 95]}
    rows = [(name, start + timedelta(seconds=at), float(at)) for name, times in seconds.items() for at in times]
    ticks = spark.createDataFrame(rows, "ticker string, issued_ts timestamp, price double").repartition(5)
    found = {(r["ticker"], r["ticks"], r["low"], r["high"]) for r in bursts(ticks).collect()}
    assert found == {("A", 3, 0.0, 15.0), ("A", 2, 40.0, 40.0), ("C", 2, 91.0, 95.0)}
    assert len(calls) == 1

"""Backlogs, tickers that move together and recovered documents, against plain loops and repeated runs."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pytest

from tickband.operators import backlog, co_moving


def read_in_turn(arrivals: list[int], cap: int) -> tuple[int, int, int]:
    """Greatest backlog, late intervals and longest wait, one interval after the other."""
    line, most, late, longest, now = deque(), 0, 0, 0, 0
    while now < len(arrivals) or line:
        line.extend([now] * (arrivals[now] if now < len(arrivals) else 0))
        for _ in range(min(cap, len(line))):
            longest = max(longest, now - line.popleft())
        most, late = max(most, len(line)), late + (now < len(arrivals) and len(line) > 0)
        now += 1
    return most, late, 2 * longest


@pytest.mark.parametrize("seed", range(3))
def test_rate_caps_match_a_queue(spark, seed):
    pick = random.Random(seed)
    arrivals = [pick.choice([0, 0, 0, 1, 2, 9 * (i % 50 < 5)]) for i in range(400)] + [30 * seed, 1]
    arrivals[0] = 1
    rows = spark.createDataFrame([(1000 + i,) for i, n in enumerate(arrivals) for _ in range(n)], "batch_id long")
    found = backlog.rate_cap_sweep(rows).collect()
    assert sorted(r.percent for r in found) == [100, 125, 150, 200, 300, 500]
    for r in found:
        assert r.cap == -(-r.percent * sum(arrivals) // (100 * len(arrivals)))
        assert (r.max_backlog, r.late_intervals, r.max_delay_seconds) == read_in_turn(arrivals, r.cap)


def test_no_records_have_no_rate_caps(spark):
    assert backlog.rate_cap_sweep(spark.createDataFrame([], "batch_id long")).count() == 0


def moving(spark):
    """Changes made up for the test: one large group that moves together, pairs, a constant ticker and one with few days."""
    pick, rows = np.random.default_rng(4), []
    common = pick.standard_normal((100, 40))
    for i in range(300):
        own = common[0 if i < 100 else i // 3] * 10.0 ** (i % 5) + pick.standard_normal(40) * 10.0 ** (i % 5) * pick.choice([0.3, 0.6])
        rows += [(f"T{i:03}", f"2026-02-{d:02}", float(v)) for d, v in enumerate(own) if pick.random() < 0.9]
    rows += [("FLAT", f"2026-02-{d:02}", 0.1) for d in range(40)] + [("FEW", f"2026-02-{d:02}", float(d)) for d in range(13)]
    return rows, spark.createDataFrame(rows, "ticker string, day string, change double")


def test_tickers_that_move_together_are_found(spark):
    rows, changes = moving(spark)
    series = {}
    for ticker, day, change in rows:
        series.setdefault(ticker, {})[day] = change
    names, expected = sorted(series), {}
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            days = sorted(series[a].keys() & series[b].keys())
            if len(days) >= 14 and "FLAT" not in (a, b):
                r = np.corrcoef([series[a][d] for d in days], [series[b][d] for d in days])[0, 1]
                if r >= 0.7:
                    expected[a, b] = len(days), r
    assert len(expected) > 4000
    for bucket, least_share in ((2000, 1.0), (20, 0.95)):  # all together, then in several tables with a split bucket
        found = {(r.ticker_a, r.ticker_b): (r.days, r.correlation) for r in co_moving.co_moving_tickers(changes, bucket=bucket).collect()}
        assert found.keys() <= expected.keys() and len(found) >= least_share * len(expected)
        assert all(f[0] == expected[k][0] and f[1] == pytest.approx(expected[k][1], abs=1e-9) for k, f in found.items())


def test_no_tickers_move_together_in_an_empty_table(spark):
    assert co_moving.co_moving_tickers(spark.createDataFrame([], "ticker string, day string, change double")).count() == 0

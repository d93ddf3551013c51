"""Sketch-based reports against exact brute-force answers, within their stated error."""

from __future__ import annotations

import bisect

import pytest

from tests.conftest import duck
from tickband.plans import reference_sql as Q
from tickband.plans import reports

FOLDERS = ["sf001", "sf01", "odd"]


def _valid(folder: str):
    """Exact facts about the valid ticks: sorted lags, distinct tickers per day, ticks per ticker."""
    con = duck(folder)
    sql = Q.LATE_TICKS.replace("WHERE lag_seconds > 60", "")
    lags = [r[0] for r in con.execute(f"SELECT lag_seconds FROM ({sql}) ORDER BY 1").fetchall()]
    days = dict(con.execute(Q.WITH_TICKS + "SELECT day, count(DISTINCT ticker) FROM ticks GROUP BY day").fetchall())
    counts = dict(con.execute(Q.WITH_TICKS + "SELECT ticker, count(*) FROM ticks GROUP BY ticker").fetchall())
    return lags, days, counts


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimates_within_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    lags, days, counts = _valid(d)

    est_days = {r["day"]: r["tickers"] for r in reports.approx_distinct_tickers_per_day(spark, d).collect()}
    assert set(est_days) == set(days)
    for day, exact in days.items():
        assert abs(est_days[day] - exact) <= 0.05 * exact

    n = sum(counts.values())
    top = {r["ticker"]: r["ticks"] for r in reports.approx_top_tickers(spark, d).collect()}
    for ticker, f in counts.items():
        if f >= 0.01 * n:
            assert ticker in top
    for ticker, ticks in top.items():
        assert counts[ticker] >= 0.005 * n
        assert abs(ticks - counts[ticker]) <= 0.005 * n

    m = len(lags)
    for row in reports.arrival_lag_quantiles(spark, d).collect():
        lo = bisect.bisect_left(lags, row["lag_seconds"])
        hi = bisect.bisect_right(lags, row["lag_seconds"])
        target = row["q"] * m
        assert lo < hi, "the estimate is one of the lags"
        assert lo - 0.001 * m <= target <= hi + 0.001 * m

"""One hand-built micro-batch through every scoring, alert and save mode, with exact expectations."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from tickband.plans import replay, signals
from tickband.sources.tables import DOCUMENT_SCHEMA, TICK_MESSAGE_SCHEMA

HISTORY_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("PRICE_INFO", T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("timeissued", T.StringType()),
        T.StructField("price", T.StringType()),
    ])),
])

# Made up for the test: stored prices per ticker, oldest first.
HISTORY = {
    "VOD": ["9999"] + [str(p) for p in range(101, 115)],  # the 15th-newest row falls out of the band
    "VODL": ["10", "20", "bad", "30"],
    "FLAT": ["100.5", "100.5"],
    "F32": ["100.1", "100.1"],
    "ONE": ["50"],
}

# Made up for the test: one micro-batch of messages.
MESSAGES = [
    "k1,VOD,2024-02-01T09:00:01,120",
    "k2,VOD,2024-02-01T09:00:02,95",
    "k3,VOD,2024-02-01T09:00:03,107",
    "k4,VODL,2024-02-01T09:00:04,20",
    "k5,FLAT,2024-02-01T09:00:05,100.5",
    "k6,F32,2024-02-01T09:00:06,100.1",
    "k7,ONE,2024-02-01T09:00:07,500",
    "k8,NEW,2024-02-01T09:00:08,10",
    "k9,VODL,2024-02-01T09:00:09,21,extra",
    "k10,VOD,2024-02-01T09:00:10",
    "k11,VOD,2024-02-01T09:00:11,abc",
    "k12,VOD,2024-02-01T09:00:12,NaN",
]


@pytest.fixture(scope="module")
def batch(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = []
    for ticker, prices in HISTORY.items():
        for i, price in enumerate(prices):
            rows.append((f"{ticker}-{i:02d}", (ticker, f"2024-01-31T10:00:{i:02d}", price)))
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(os.path.join(folder, "price_history.parquet"))
    arrival = dt.datetime(2024, 2, 1, 9, 0, 20)
    ticks = [(0, i, arrival, "md", None, m) for i, m in enumerate(MESSAGES)]
    spark.createDataFrame(ticks, TICK_MESSAGE_SCHEMA).write.parquet(os.path.join(folder, "tick_messages.parquet"))
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(os.path.join(folder, "price_documents.parquet"))
    return folder


def _keys(df, column="key"):
    return sorted(r[0] for r in df.select(column).collect())


def test_signals(spark, batch):
    got = {r["key"]: r["signal"] for r in signals.classify_signals(spark, batch).collect()}
    assert got == {"k1": "SELL", "k2": "BUY", "k3": "HOLD", "k4": "HOLD", "k5": "BOTH", "k6": "BOTH",
                   "k7": "NO_BAND", "k8": "NO_HISTORY", "k9": "HOLD"}
    narrowed = {r["key"]: r["signal"] for r in signals.classify_signals_float32(spark, batch).collect()}
    assert narrowed["k6"] == "BUY" and narrowed["k5"] == "BOTH"
    assert _keys(signals.high_value_ticks(spark, batch)) == ["k1", "k2", "k5", "k6"]


def test_bands(spark, batch):
    bands = {r["ticker"]: r for r in signals.confidence_bands(spark, batch).collect()}
    assert bands["VOD"]["n"] == 14 and bands["VOD"]["mean"] == pytest.approx(107.5)
    assert bands["VOD"]["lower"] == pytest.approx(100.618471, abs=1e-6)
    assert bands["VODL"]["n"] == 3 and bands["VODL"]["sd"] == pytest.approx(10.0)
    assert bands["FLAT"]["sd"] == 0.0 and bands["FLAT"]["lower"] == bands["FLAT"]["upper"] == 100.5
    assert bands["ONE"]["n"] == 1 and bands["ONE"]["sd"] is None and bands["ONE"]["upper"] is None


def test_rejects(spark, batch):
    got = {r["msg_value"].split(",")[0]: r["error"] for r in signals.tick_rejects(spark, batch).collect()}
    assert got == {"k10": "too_few_fields", "k11": "bad_price", "k12": "bad_price"}


def test_alerts(spark, batch):
    alerts = signals.alert_messages(spark, batch).collect()
    assert len(alerts) == 6
    text = {(r["key"], r["side"]): r["message"] for r in alerts}
    assert text[("k1", "SELL")] == "*** price for ticker VOD is £120.00 >= £114.38 SELL ***"
    assert text[("k2", "BUY")] == "*** price for ticker VOD is £95.00 <= £100.62 BUY ***"
    assert {("k5", "SELL"), ("k5", "BUY"), ("k6", "SELL"), ("k6", "BUY")} <= set(text)


def test_documents_in_both_save_modes(spark, batch):
    exact = replay.replay_signal_documents(spark, batch)
    assert sorted(r["priceInfo"]["key"] for r in exact.collect()) == ["k1", "k2", "k3", "k5", "k6"]
    literal = [r["priceInfo"]["key"] for r in replay.replay_signal_documents_literal(spark, batch).collect()]
    assert len(literal) == 12
    assert sorted(set(literal)) == ["k1", "k2", "k3", "k4", "k5", "k6", "k9"]
    assert all(literal.count(k) == 2 for k in ("k1", "k2", "k3", "k4", "k9"))
    docs = exact.select("operation.op_time", "priceInfo.currency").distinct().collect()
    assert len(docs) == 1 and docs[0]["currency"] == "GBP"


def test_containment_pairs(spark):
    from tickband.operators.documents import containment

    # Made up for the test: tickers as received, including a long junk one and repeated letters.
    names = ["QZV", "QZVX", "ABCDE", "ABCDE.L", "AA", "AAA", "A", "QZV ", "x" * 3000, "xx", ""]
    tickers = spark.createDataFrame([(t,) for t in names] + [(None,)], "ticker string")
    expected = {(a, b) for a in names for b in names if a and a != b and a in b}
    got = {(r["inner"], r["outer"]) for r in containment(tickers).collect()}
    assert got == expected
    with_self = {(r["inner"], r["outer"]) for r in containment(tickers, include_self=True).collect()}
    assert with_self == expected | {(t, t) for t in names if t}
    with_empty = {(r["inner"], r["outer"]) for r in containment(tickers, include_empty=True).collect()}
    assert with_empty == expected | {("", t) for t in names if t}

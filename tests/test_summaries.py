"""Quantiles from stored summaries, mistyped tickers and document versions against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random
from itertools import product

from tickband.operators import documents, history, tickers
from tickband.sources.tables import DOCUMENT_SCHEMA, OPERATION_STRUCT, PRICE_STRUCT


def test_quantiles_of_any_range_of_days(spark):
    pick = random.Random(5)
    rows = [("HOT", f"2026-02-{1 + i % 20:02}T07", pick.choice([pick.gauss(100, 9), 100.0])) for i in range(40_000)]
    rows += [(f"T{i % 50}", f"2026-02-{1 + i % 9:02}", float(i)) for i in range(400)]
    rows += [("NONE", "2026-02-05", None), (None, "2026-02-05", 1.0), ("LATE", None, 1.0)]
    summaries = history.daily_price_summaries(spark.createDataFrame(rows, "ticker string, timeissued string, p double").repartition(6))
    assert summaries.where("ticker = 'HOT'").count() == 20
    for first, last in (("2026-02-01", "2026-02-28"), ("2026-02-04", "2026-02-05"), ("2026-03-01", "2026-03-02")):
        found, own = history.quantiles_of_days(summaries, first, last).collect(), {}
        for ticker, time, price in rows:
            if ticker and time and price is not None and first <= time[:10] <= last:
                own.setdefault(ticker, []).append(price)
        assert {(r.ticker, r.q) for r in found} == set(product(own, (0.05, 0.5, 0.95)))
        for r in found:
            prices = sorted(own[r.ticker])
            ranks = [i for i, p in enumerate(prices, 1) if p == r.price]
            assert r.n == len(prices) and ranks
            assert min(abs(rank - r.q * r.n) for rank in (ranks[0], ranks[-1], min(max(r.q * r.n, ranks[0]), ranks[-1]))) <= max(1, 0.01 * r.n)


def one_change(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_mistyped_tickers(spark):
    pick = random.Random(6)
    names = ["", "Q", "QZV", "QZV ", "qzv", "QVZ", "ÄB", "AB", "𝒳Y", "Y"] + ["".join(pick.choice("AB") for _ in range(pick.randrange(6))) for _ in range(60)]
    known, flow = names[::2] + [None], names[1::2] + names[:3] + [None]
    frame = lambda values: spark.createDataFrame([(v, 1) for v in values], "ticker string, place int")
    expected = {
        (a, b, flow.count(a), known.count(b)) for a, b in product(flow, known) if a is not None and b is not None and a not in known and one_change(a, b)
    }
    found = tickers.mistyped_tickers(frame(flow), frame(known)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_document_versions(spark):
    info = lambda key, price: None if key == "-" else (key, "T", "x", price, "GBP")
    stored = [(f"id{i}", info(k, float(i)), None if t == "-" else (1, t)) for i, (k, t) in enumerate(
        [("a", "100"), ("a", "100"), ("a", "-"), ("a", "300"), ("b", "soon"), ("b", None), (None, "5"), ("c", "9"), ("a", "0300")])]
    replayed = [(0, 5, info("a", 50.0), (1, "200")), (1, 5, info("a", 51.0), (1, "200")), (0, 1, info("c", 52.0), (1, "9"))]
    schema = f"msg_partition int, msg_offset long, priceInfo {PRICE_STRUCT.simpleString()}, operation {OPERATION_STRUCT.simpleString()}"
    versions = documents.document_versions(spark.createDataFrame(stored, DOCUMENT_SCHEMA), spark.createDataFrame(replayed, schema))
    found = {(r.key, r.valid_from): (r.valid_to, r.priceInfo.price) for r in versions.collect()}
    assert found == {
        ("a", None): (100, 2.0), ("a", 100): (200, 1.0), ("a", 200): (300, 51.0), ("a", 300): (None, 8.0),
        ("b", None): (None, 5.0), ("c", 9): (None, 52.0),
    }
    for time, prices in ((0, {"a": 2.0, "b": 5.0}), (250, {"a": 51.0, "b": 5.0, "c": 52.0})):
        assert {r.key: r.priceInfo.price for r in documents.documents_at(versions, time).collect()} == prices

"""Tickers whose prices move together from day to day, found by random projection."""

from __future__ import annotations

import math
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickband.operators.ordered import saved

BUCKET_SERIES = 2_000  # series that meet in one bucket, about; larger buckets are split
MISSED = 0.02  # share of pairs right at the threshold that no table may bring together
MARGIN = 0.85  # days that only one of two tickers has make them look less alike, by about this factor
BLOCK = 512  # series compared with all others of their bucket at once


def daily_changes(history: DataFrame) -> DataFrame:
    """Each ticker's changes of its last usable price from one day with a price to the next.

    ``history`` has ``rowkey, ticker, timeissued`` and ``p``, the usable price or null. Returns ``ticker, day, change``.
    """
    priced = history.where("ticker IS NOT NULL AND timeissued IS NOT NULL AND p IS NOT NULL")
    closes = priced.groupBy("ticker", F.substring("timeissued", 1, 10).alias("day")).agg(
        F.max_by("p", F.struct("timeissued", "rowkey")).alias("close")
    )
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("day"))
    return closes.select("ticker", "day", (F.col("close") - before).alias("change")).where("change IS NOT NULL")


def table_plan(series: int, least: float, bucket: int) -> tuple[int, int]:
    """Bits per table, so that buckets stay small, and the tables needed to miss few pairs."""
    bits = max(0, math.ceil(math.log2(max(1, series) / bucket)))
    together = (1 - math.acos(least * MARGIN) / math.pi) ** bits
    return bits, 1 if bits == 0 else math.ceil(math.log(MISSED) / math.log(1 - together))


@lru_cache(maxsize=10_000)
def _directions(day: str, size: int) -> np.ndarray:
    """A day's part in each of the random projections."""
    return np.random.default_rng(crc32(day.encode())).standard_normal(size)


def correlated(names: np.ndarray, days: list, changes: list, own: np.ndarray, least: float, least_days: int) -> pd.DataFrame:
    """Pairs of series whose correlation over their common days reaches ``least``.

    With two parts in ``own``, only series of different parts are compared.
    """
    _, at = np.unique(np.concatenate(days), return_inverse=True)
    series = np.repeat(np.arange(len(names)), [len(d) for d in days])
    x = np.zeros((len(names), at.max() + 1))
    has = np.zeros_like(x)
    x[series, at], has[series, at] = np.concatenate(changes), 1.0
    x /= np.maximum(np.abs(x).max(1, keepdims=True), np.finfo(float).tiny)
    squares, split, found = x * x, own.min() != own.max(), []
    for a in range(0, len(names), BLOCK):
        part = slice(a, a + BLOCK)
        n, sa, sb = has[part] @ has[a:].T, x[part] @ has[a:].T, has[part] @ x[a:].T
        spread = np.maximum(n * (squares[part] @ has[a:].T) - sa**2, 0) * np.maximum(n * (has[part] @ squares[a:].T) - sb**2, 0)
        i, j = np.nonzero((n >= least_days) & (n * (x[part] @ x[a:].T) - sa * sb >= (least - 1e-3) * np.sqrt(spread) - 1e-9))
        i, j = i[i < j] + a, j[i < j] + a
        if split:
            i, j = i[own[i] != own[j]], j[own[i] != own[j]]
        step = max(1, 4_000_000 // x.shape[1])
        for k in range(0, len(i), step):  # the exact values, from the differences to the means
            p, q = i[k : k + step], j[k : k + step]
            common = has[p] * has[q]
            n = common.sum(1)
            u, v = (_centred(x[r], common, n) for r in (p, q))
            norm = np.sqrt((u * u).sum(1) * (v * v).sum(1))
            value = np.divide((u * v).sum(1), norm, out=np.zeros_like(norm), where=norm > 0)
            good = value >= least
            found.append((p[good], q[good], n[good], np.minimum(value[good], 1.0)))
    a, b, n, value = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, dtype=int),) * 4
    turned = names[a] > names[b]
    a, b = np.where(turned, b, a), np.where(turned, a, b)
    return pd.DataFrame({"ticker_a": names[a], "ticker_b": names[b], "days": n.astype(np.int64), "correlation": value.astype(float)})


def _centred(x: np.ndarray, common: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Differences to the mean over the common days; all zero if the values there are equal but for rounding."""
    high, low = np.where(common > 0, x, -np.inf).max(1), np.where(common > 0, x, np.inf).min(1)
    varies = high - low > 1e-9 * np.maximum(np.abs(high), np.abs(low))
    return (x - ((x * common).sum(1) / n)[:, None]) * common * varies[:, None]


def co_moving_tickers(changes: DataFrame, least: float = 0.7, least_days: int = 14, bucket: int = BUCKET_SERIES) -> DataFrame:
    """Pairs of tickers whose daily changes correlate by ``least`` or more over ``least_days`` common days or more.

    ``changes`` has ``ticker, day, change``, one row for each ticker and day. Returns ``ticker_a, ticker_b, days, correlation``,
    the exact value over all common days. A ticker without variation on them correlates with nothing.

    Tickers meet if random projections of their changes have the same signs in one of several tables, whose number follows from
    ``least``. Up to ``bucket`` tickers all meet, so that no pair is missed; among more, few are. A bucket in which very many meet
    is split, and each two of its parts are compared in a task of their own. A ticker's series is as long as the calendar.
    """
    series = saved(
        changes.groupBy("ticker").agg(F.collect_list("day").alias("days"), F.collect_list("change").alias("changes"))
        .where((F.size("days") >= least_days) & (F.array_min("changes") < F.array_max("changes")))
    )
    bits, tables = table_plan(series.count(), least, bucket)

    def hashed(batches):
        for b in batches:
            codes = []
            for days, values in zip(b["days"], b["changes"]):
                values = np.asarray(values) - np.mean(values)
                sides = values @ np.stack([_directions(day, bits * tables) for day in days]) > 0
                codes.append((sides.reshape(tables, bits) @ (1 << np.arange(bits))).astype(np.int64).tolist())
            yield b.assign(codes=codes)

    kind = "ticker string, days array<string>, changes array<double>"
    coded = series.mapInPandas(hashed, f"{kind}, codes array<long>").select("ticker", "days", "changes", F.posexplode("codes").alias("nth", "code"))
    parts = coded.groupBy("nth", "code").agg(F.ceil(F.count(F.lit(1)) / bucket).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("ticker"), F.col("parts")).cast("int")
    dealt = coded.join(parts, ["nth", "code"]).withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return correlated(group["ticker"].to_numpy(), group["days"].tolist(), group["changes"].tolist(), group["own"].to_numpy(), least, least_days)

    found = dealt.groupBy("nth", "code", "low", "high").applyInPandas(compare, "ticker_a string, ticker_b string, days long, correlation double")
    return found.dropDuplicates(["ticker_a", "ticker_b"])

"""Ticker names that differ by one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _marks(name: Column, known: bool) -> Column:
    """Texts that two names share if and only if they are one change apart, each with the kind of change.

    Names that differ in one place are equal without it. If one name has a character more, it is the other one when that is taken out.
    """
    cut = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))
    places = F.when(F.char_length(name) > 0, F.sequence(F.lit(1), F.char_length(name))).otherwise(F.array().cast("array<int>"))
    mark = lambda place, text: F.struct(place.cast("int").alias("place"), text.alias("text"))
    shorter, itself = F.lit(-1), F.lit(-2)
    if known:
        shorter, itself = itself, shorter
    replaced = F.transform(places, lambda i: mark(i, cut(i)))
    return F.array_distinct(F.concat(replaced, F.transform(places, lambda i: mark(shorter, cut(i))), F.array(mark(itself, name))))


def mistyped_tickers(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Tickers of the tick flow without history, each with the known tickers that are one character away.

    ``ticks`` are valid ticks, ``history`` history rows; both have ``ticker``. One character (code point) may be inserted, deleted or
    replaced. Each name is looked up by what is left when a character is taken out, so names are never compared all with all.
    """
    known = history.where("ticker IS NOT NULL").groupBy("ticker").agg(F.count(F.lit(1)).alias("history_rows"))
    unknown = ticks.where("ticker IS NOT NULL").groupBy("ticker").agg(F.count(F.lit(1)).alias("ticks")).join(known, "ticker", "left_anti")
    left = unknown.select("ticker", "ticks", F.inline(_marks(F.col("ticker"), known=False)))
    right = known.select(F.col("ticker").alias("known_ticker"), "history_rows", F.inline(_marks(F.col("ticker"), known=True)))
    return left.join(right, ["place", "text"]).select("ticker", "known_ticker", "ticks", "history_rows").distinct()

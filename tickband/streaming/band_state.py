"""Bands that follow the market: every micro-batch moves those that the next one is scored against."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickband.config import DEFAULTS
from tickband.functions.parsing import usable_price
from tickband.operators import bands as B
from tickband.operators import ticks as T
from tickband.sinks.files import write_batch_slices

STATE = ["ticker", "rowkey", "timeissued", "p"]
STATS = ["n", "mean", "sd"]
FOLDED = pa.schema([
    ("ticker", pa.string()), ("batch_id", pa.int64()), ("n", pa.int64()), ("mean", pa.float64()), ("sd", pa.float64()),
    ("rowkey", pa.string()), ("timeissued", pa.string()), ("p", pa.float64()),
])
FOLDED_KIND = "ticker string, batch_id long, n long, mean double, sd double, rowkey string, timeissued string, p double"


def _stats(prices: list[float]) -> tuple[int, float | None, float | None]:
    """n, mean and sample sd as in :func:`~tickband.operators.bands.stat_columns`."""
    n = len(prices)
    if not n:
        return 0, None, None
    if min(prices) == max(prices):
        return n, prices[0], 0.0 if n > 1 else None
    mean = sum(prices) / n
    return n, mean, math.sqrt(sum((p - mean) ** 2 for p in prices) / (n - 1))


def _fold(lookback: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The statistics that each ticker's micro-batches see, and the rows that it carries in the end (no ``batch_id``)."""
    ticker, number, state, new = None, None, {}, {}
    out: list[tuple] = []

    def step() -> None:
        nonlocal state, new
        if number is not None:
            # Without any row the ticker has no history.
            stats = _stats([p for _, _, p in state.values() if p is not None]) if state else (None, None, None)
            out.append((ticker, number, *stats, None, None, None))
        state |= new
        state = {k: r for k, r in state.items() if r is not None}
        if len(state) > lookback:
            state = dict(sorted(state.items(), key=lambda r: (r[1][0], r[1][1], r[0]))[-lookback:])
        new = {}

    def end() -> None:
        step()
        out.extend((ticker, None, None, None, None, k, time if known else None, p) for k, (known, time, p) in state.items())

    def columns() -> pa.RecordBatch:
        values = zip(*out) if out else [[]] * len(FOLDED)
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, FOLDED)], schema=FOLDED)

    for b in batches:
        names = ("ticker", "batch_id", "rowkey", "timeissued", "p", "newest")
        for t, n, key, time, p, newest in zip(*(b.column(name).to_pylist() for name in names)):
            if t != ticker:
                if ticker is not None:
                    end()
                ticker, number, state, new = t, n, {}, {}
            elif n != number:
                step()
                number = n
            new[key] = (time is not None, time or "", p) if newest else None
        yield columns()
        out.clear()
    if ticker is not None:
        end()
        yield columns()


class BandState:
    """Scores runs of numbered micro-batches and carries each ticker's newest rows from one micro-batch to the next.

    ``history`` gives the rows to begin with. The rows carried out of a run are written to one of two folders in turn, so a
    run that is repeated after a failure finds those that it began with. Scored ticks are written as slices under
    ``{root}/scored``, one for each run.

    Of a micro-batch only its ``lookback`` newest rows per ticker can be carried on. Tickers are therefore gone through side by
    side with a bounded number of rows for each micro-batch, however busy they are.
    """

    def __init__(self, history: DataFrame, root: str, lookback: int = DEFAULTS.lookback, z: float = DEFAULTS.z):
        self.history, self.root, self.lookback, self.z = history, root.rstrip("/"), lookback, z

    def process(self, records: DataFrame, first: int, last: int) -> None:
        """Score the micro-batches ``first`` to ``last``, an odd number of them; ``batch_id`` tells those of the records."""
        spark = records.sparkSession
        if first:
            carried = spark.read.parquet(f"{self.root}/carried-{(first - 1) % 2}")
        else:
            carried = B.latest_n(self.history, self.lookback).withColumn("p", usable_price(F.col("price"))).select(*STATE)
        ticks = T.valid_ticks(T.parse_records(records))
        folded = f"{self.root}/folded"
        ranked = self._ranked(ticks).persist()  # read twice
        try:
            moves = self._moves(carried, ranked)
            moves.mapInArrow(partial(_fold, self.lookback), FOLDED_KIND).write.mode("overwrite").parquet(folded)
        finally:
            ranked.unpersist()
        found = spark.read.schema(FOLDED_KIND).parquet(folded)

        bands = B.add_band(found.where("batch_id IS NOT NULL AND n IS NOT NULL").select("ticker", "batch_id", *STATS), self.z)
        scored = B.classify(ticks.join(bands, ["ticker", "batch_id"], "left"))
        columns = ["batch_id", "msg_partition", "msg_offset", "key", "ticker", "timeissued", "price", *B.BAND_COLUMNS, "signal"]
        write_batch_slices(scored.select(*columns), f"{self.root}/scored", batch_col="run", batch_id=first)
        found.where("batch_id IS NULL").select(*STATE).write.mode("overwrite").parquet(f"{self.root}/carried-{last % 2}")

    def _ranked(self, ticks: DataFrame) -> DataFrame:
        """The row that each key leaves in a micro-batch, the last one in the topic, and whether it is among its ticker's ``newest`` there."""
        row = F.max_by(F.struct("timeissued", "price"), F.struct("msg_offset", "msg_partition")).alias("row")
        rows = ticks.repartition("ticker", "batch_id").groupBy("ticker", "batch_id", F.col("key").alias("rowkey")).agg(row)
        rows = rows.select("ticker", "batch_id", "rowkey", "row.timeissued", F.col("row.price").alias("p"))
        order = Window.partitionBy("ticker", "batch_id").orderBy(*B.newest_first())
        return rows.withColumn("newest", F.row_number().over(order) <= self.lookback)

    def _moves(self, carried: DataFrame, ranked: DataFrame) -> DataFrame:
        """What moves the bands, by ticker and micro-batch: the carried rows (no ``batch_id``) and each micro-batch's newest rows.

        A row replaces a carried one of its key. Where it is not among the newest itself, it still takes the carried row away.
        """
        begun = carried.select("ticker", F.lit(None).cast("long").alias("batch_id"), "rowkey", "timeissued", "p", F.lit(True).alias("newest"))
        newest = begun.unionByName(ranked.where("newest"))
        older = ranked.where("NOT newest").join(newest.select("ticker", "rowkey"), ["ticker", "rowkey"], "left_semi")
        # Dealt by a hash of the ticker: a repartition by the ticker itself is left out as done, though the united parts are dealt differently.
        dealt = newest.unionByName(older).repartition(F.xxhash64("ticker"))
        return dealt.sortWithinPartitions("ticker", F.col("batch_id").asc_nulls_first())

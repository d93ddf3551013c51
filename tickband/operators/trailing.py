"""Trailing bands: each probe gets the band of the history rows just before it.

Two jobs use this. An as-of lookup gives every tick the band of the
``lookback`` newest history rows issued strictly before it (no look-ahead
in replays). A rolling backtest gives every history row the band of the
``lookback`` rows that precede it.

A window partitioned by ticker alone would sort a hot ticker's whole
history in one task. Instead rows are partitioned by ``(ticker, bucket)``,
where the bucket is a prefix of the issue-time text. Its width is chosen
from the data: an hour, or a minute or a second when some ticker's busiest
hour holds more than ``bucket_rows`` rows, so no bucket grows with the data
rate of a hot ticker beyond what one task handles.
A text prefix preserves text order, so all rows of an earlier bucket come
before all rows of a later one. Each bucket partition receives a *carry*:
the ``lookback`` newest history rows of all earlier buckets, found from the
per-bucket top rows of at most ``lookback`` earlier non-empty buckets. The
work per task is then bounded by one ticker-bucket plus ``lookback`` rows.

Each ticker-bucket is then gone through once in order of issue time, and every
probe gets the statistics of the ``lookback`` history rows before it. A probe
comes before the history rows of its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickband.config import DEFAULTS
from tickband.operators.bands import BAND_COLUMNS, add_band
from tickband.operators.sweeps import stats_of_rows_before

# Issue-time prefixes that cut buckets: 'YYYY-MM-DD', 'YYYY-MM-DDTHH', then minute, then second.
DAY_PREFIX = 10
HOUR_PREFIX = 13
MINUTE_PREFIX = 16
SECOND_PREFIX = 19
BUCKET_ROWS = 200_000  # target rows per (ticker, bucket) when widths are chosen per ticker


def _bucketed(hist: DataFrame, probes: DataFrame | None, prefix_chars: int | None,
              bucket_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Add ``bucket`` to history and probe rows.

    A fixed ``prefix_chars`` cuts every row alike. Otherwise the width is
    the widest of day, hour, minute and second that keeps the busiest
    ``(ticker, bucket)`` within ``bucket_rows``, judged from the busiest
    ``(ticker, hour)`` (for minutes and seconds, assuming an hour's rows
    spread at least as evenly over them). The width is a scalar subquery
    over partially aggregated counts: no join, one value for every task.
    """
    if prefix_chars is not None:
        cut = F.substring(F.col("timeissued"), 1, prefix_chars)
    else:
        hour = F.substring(F.col("timeissued"), 1, HOUR_PREFIX).alias("hour")
        hours = hist.select("ticker", hour)
        if probes is not None:
            hours = hours.unionByName(probes.select("ticker", hour))
        # A day holds 24 hours, so a busiest hour of at most 1/24 of the
        # target keeps every (ticker, day) within it.
        peak = F.coalesce(hours.groupBy("ticker", "hour").count().agg(F.max("count")).scalar(), F.lit(0))
        chars = (
            F.when(peak * 24 <= bucket_rows, DAY_PREFIX)
            .when(peak <= bucket_rows, HOUR_PREFIX)
            .when(peak <= bucket_rows * 60, MINUTE_PREFIX)
            .otherwise(SECOND_PREFIX)
        )
        cut = F.substr(F.col("timeissued"), F.lit(1), chars)
    return hist.withColumn("bucket", cut), None if probes is None else probes.withColumn("bucket", cut)


def _carry(hist: DataFrame, probe_buckets: DataFrame, lookback: int) -> DataFrame:
    """For each probe bucket, the ``lookback`` newest history rows of earlier buckets.

    ``hist`` has ticker, bucket, timeissued, rowkey, p. Returns ticker,
    bucket and ``carry``, an array of (timeissued, rowkey, p) structs.
    """
    newest = Window.partitionBy("ticker", "bucket").orderBy(
        F.col("timeissued").desc_nulls_last(), F.col("rowkey").desc()
    )
    row = F.struct(F.col("timeissued").isNotNull().alias("has_time"), "timeissued", "rowkey", "p")
    per_bucket = (
        hist.withColumn("r", F.row_number().over(newest))
        .where(F.col("r") <= lookback)
        .groupBy("ticker", "bucket")
        .agg(F.collect_list(row).alias("rows"))
    )
    # Filled and asked buckets are dealt by ticker once, for both windows.
    asked = probe_buckets.select("ticker", "bucket", F.lit(None).cast(per_bucket.schema["rows"].dataType).alias("rows"))
    both = per_bucket.withColumn("kind", F.lit(1)).unionByName(asked.withColumn("kind", F.lit(0))).repartition("ticker")
    # Every non-empty bucket holds at least one row, so the newest rows up to
    # and including a bucket lie within it and its lookback - 1 predecessors.
    by_bucket = Window.partitionBy("ticker", "kind").orderBy(F.col("bucket").asc_nulls_first())
    rows = F.flatten(F.collect_list("rows").over(by_bucket.rowsBetween(1 - lookback, 0)))
    upto = F.when(F.col("kind") == 1, F.slice(F.sort_array(rows, asc=False), 1, lookback))
    ordered = Window.partitionBy("ticker").orderBy(F.col("bucket").asc_nulls_first(), "kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        both.select("ticker", "bucket", "kind", upto.alias("upto"))
        .withColumn("carry", F.last("upto", ignorenulls=True).over(ordered))
        .where(F.col("kind") == 0)
        .select("ticker", "bucket", F.coalesce("carry", F.array()).alias("carry"))
    )


ORDER = ["timeissued", "kind", "rowkey"]  # nulls first


def asof_bands(ticks: DataFrame, history: DataFrame, lookback: int = DEFAULTS.lookback,
               z: float = DEFAULTS.z, prefix_chars: int | None = None,
               bucket_rows: int = BUCKET_ROWS, record: list[str] | None = None) -> DataFrame:
    """Band of each tick from its ticker's history issued strictly before it.

    ``ticks`` needs ticker and timeissued plus any columns to keep;
    ``history`` has rowkey, ticker, timeissued and p (usable price or null).
    Times compare as text. Ticks without candidates get n = 0 and nulls.
    With ``record``, columns that identify a tick, ``ticks`` may hold copies and
    one of each is returned. Copies meet where bands are built, so they need no
    shuffle of their own.
    """
    hist = (
        history.where(F.col("ticker").isNotNull() & F.col("timeissued").isNotNull())
        .select("ticker", "timeissued", "rowkey", "p")
    )
    hist, probes = _bucketed(hist, ticks, prefix_chars, bucket_rows)
    probe_buckets = probes.select("ticker", "bucket").distinct()
    carry = _carry(hist, probe_buckets, lookback).select(
        "ticker", "bucket", F.explode("carry").alias("c")
    ).select("ticker", "bucket", "c.timeissued", "c.rowkey", "c.p")
    in_bucket = hist.join(probe_buckets, ["ticker", "bucket"], "left_semi")
    hist_rows = carry.unionByName(in_bucket).select(
        "*", F.lit(1).alias("kind"), F.lit(True).alias("is_hist"), F.lit(False).alias("is_probe")
    )
    probe_rows = probes.select("*", F.lit(0).alias("kind"), F.lit(False).alias("is_hist"), F.lit(True).alias("is_probe"))
    rows = probe_rows.unionByName(hist_rows, allowMissingColumns=True)
    keep = [*(c for c in ticks.columns if c not in ("ticker", "timeissued")), "ticker", "timeissued"]
    return add_band(stats_of_rows_before(rows, ["ticker", "bucket"], ORDER, lookback, record or [], keep), z)


def rolling_bands(history: DataFrame, lookback: int = DEFAULTS.lookback, z: float = DEFAULTS.z,
                  prefix_chars: int | None = None, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Each history row with a usable price, with the band of the rows before it.

    Order per ticker: issue time text ascending with nulls first, then row
    key. The ``lookback`` preceding rows count whatever their prices; only
    usable prices enter the statistics.
    """
    hist = history.where(F.col("ticker").isNotNull()).select("ticker", "timeissued", "rowkey", "p")
    hist, _ = _bucketed(hist, None, prefix_chars, bucket_rows)
    probe_buckets = hist.where(F.col("p").isNotNull()).select("ticker", "bucket").distinct()
    carry = _carry(hist, probe_buckets, lookback).select(
        "ticker", "bucket", F.explode("carry").alias("c")
    ).select("ticker", "bucket", "c.timeissued", "c.rowkey", "c.p", F.lit(False).alias("is_probe"))
    own = hist.select("ticker", "bucket", "timeissued", "rowkey", "p", F.col("p").isNotNull().alias("is_probe"))
    rows = carry.unionByName(own).withColumns({"kind": F.lit(1), "is_hist": F.lit(True)})
    stats = stats_of_rows_before(rows, ["ticker", "bucket"], ORDER, lookback, [], ["rowkey", "ticker", "timeissued", "p"])
    return add_band(stats, z).withColumnRenamed("p", "price").select("rowkey", "ticker", "timeissued", "price", *BAND_COLUMNS)

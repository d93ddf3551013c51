"""Audits of the live job's own logs: which batch read a record, and how its writes went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.config import DEFAULTS
from tickband.functions.times import seconds_between


def batch_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Every record with each ``batch_id`` whose logged offset range holds it.

    A range ``[from_offset, until_offset)`` is filed under cells of the
    smallest power of two that is at least its length, so it touches at most
    two cells. Records look up their cell of every size that occurs (at most
    64). That makes the range condition an equi-join whose cells hold few
    ranges each, however long or short the ranges are.
    """
    ranges = (
        offsets.where(F.col("until_offset") > F.col("from_offset"))
        .select("batch_id", "msg_partition", "from_offset", "until_offset").distinct()
        .withColumn("bits", F.length(F.bin(F.col("until_offset") - F.col("from_offset") - 1)))
    )
    sizes = ranges.agg(F.collect_set("bits")).scalar()
    cells = ranges.withColumn("cell", F.explode(F.array_distinct(F.array(
        F.expr("shiftright(from_offset, bits)"), F.expr("shiftright(until_offset - 1, bits)")))))
    looked_up = records.withColumn("_sizes", sizes).withColumn("bits", F.explode("_sizes")).drop("_sizes").withColumn(
        "cell", F.expr("shiftright(msg_offset, bits)"))
    held = looked_up.join(cells, ["msg_partition", "bits", "cell"]).where(
        (F.col("msg_offset") >= F.col("from_offset")) & (F.col("msg_offset") < F.col("until_offset"))
    )
    return held.select("batch_id", *records.columns).distinct()


def trigger_lag(records: DataFrame, offsets: DataFrame,
                trigger_seconds: float = DEFAULTS.trigger_seconds) -> DataFrame:
    """Per logged batch: its records, the newest arrival among them and the lag to its processing.

    ``records`` are distinct. A batch none of whose records are at hand has 0
    records and no lag.
    """
    batches = offsets.groupBy("batch_id").agg(F.min("processed_ts").alias("processed_ts"))
    read = batch_records(records.select("msg_partition", "msg_offset", "msg_ts"), offsets).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.max("msg_ts").alias("newest_ts")
    )
    lag = seconds_between(F.col("processed_ts"), F.col("newest_ts"))
    return batches.join(read, "batch_id", "left").select(
        "batch_id", "processed_ts", F.coalesce("records", F.lit(0)).alias("records"), "newest_ts",
        lag.alias("lag_seconds"), (lag <= trigger_seconds).alias("keeps_up"),
    )


def delivery_audit(signals: DataFrame, offsets: DataFrame, writes: DataFrame) -> DataFrame:
    """Tell for every signalling tick whether the live job read it and stored its documents.

    ``missed``: no batch read it; ``unacknowledged``: no write of its batches
    was acknowledged; ``once``: one write, acknowledged; ``repeated``: more
    attempts, any of which may have been stored too.
    """
    attempts = writes.groupBy("batch_id").agg(F.count(F.lit(1)).alias("writes"), F.count("ack_ts").alias("acks"))
    record = ["msg_partition", "msg_offset"]
    delivered = (
        batch_records(signals.select(*record), offsets).join(attempts, "batch_id", "left")
        .groupBy(*record).agg(F.count(F.lit(1)).alias("batches"), F.sum("writes").alias("writes"),
                              F.sum("acks").alias("acks"))
    )
    status = (
        F.when(F.col("batches") == 0, "missed").when(F.col("acks") == 0, "unacknowledged")
        .when(F.col("writes") == 1, "once").otherwise("repeated")
    )
    return (
        signals.select(*record, "key", "ticker", "signal").join(delivered, record, "left")
        .fillna(0, subset=["batches", "writes", "acks"]).withColumn("status", status)
    )


def undelivered(documents: DataFrame, offsets: DataFrame, writes: DataFrame) -> DataFrame:
    """Documents of records that the live job never read or whose write was never acknowledged.

    ``documents`` are those of a replay, one for each record. Adds ``reason``: ``missed`` if no batch read the record,
    ``unacknowledged`` if none of its batches has an acknowledged write.
    """
    record = ["msg_partition", "msg_offset"]
    saved = writes.where("ack_ts IS NOT NULL").select("batch_id", F.lit(1).alias("saved")).distinct()
    read = batch_records(documents.select(*record), offsets).join(saved, "batch_id", "left")
    found = documents.join(read.groupBy(*record).agg(F.count("saved").alias("acks")), record, "left")
    reason = F.when(F.col("acks").isNull(), "missed").otherwise("unacknowledged")
    return found.where("acks IS NULL OR acks = 0").withColumn("reason", reason).drop("acks")


def reconcile(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Compare every stored document with the history row whose row key is its tick key.

    ``history`` has ``p``, the usable price or null. A document's null, NaN
    or infinite price counts as missing, like a source price that is not usable.
    """
    source = history.select(F.col("rowkey").alias("key"), F.struct("ticker", "timeissued", "p").alias("s"))
    info = F.col("priceInfo")
    price = F.when(F.abs(info["price"]) < float("inf"), info["price"])
    found = F.col("s").isNotNull()
    agrees = {
        "ticker_agrees": info["ticker"].eqNullSafe(F.col("s.ticker")),
        "time_agrees": info["timeissued"].eqNullSafe(F.col("s.timeissued")),
        "price_agrees": price.eqNullSafe(F.col("s.p")),
    }
    compared = documents.withColumn("key", info["key"]).join(source, "key", "left").select(
        "_id", "key", found.alias("found"), *[F.when(found, same).alias(name) for name, same in agrees.items()]
    )
    status = (
        F.when(F.col("key").isNull(), "no_key").when(~F.col("found"), "no_source")
        .when(F.col("ticker_agrees") & F.col("time_agrees") & F.col("price_agrees"), "same").otherwise("changed")
    )
    return compared.select("_id", "key", status.alias("status"), *agrees)

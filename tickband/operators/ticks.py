"""Tick records: distinct records, parsing, rejects, redelivery and stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.config import BATCH_MICROS, DEFAULTS
from tickband.functions.parsing import decimal_value, message_fields, strip_space
from tickband.functions.times import batch_id, batch_start_millis

RECORD_ID = ["msg_partition", "msg_offset"]
PARSED_COLUMNS = ["msg_partition", "msg_offset", "msg_ts", "msg_value", "key", "ticker", "timeissued", "price",
                  "price_text", "error", "topic", "msg_key"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record: verbatim copies of a (partition, offset) count once.

    Rows equal in partition and offset are copies, so any one of them may be
    kept. The shuffle is keyed by the record id, which has no hot values.
    """
    return messages.dropDuplicates(RECORD_ID)


def parse_records(messages: DataFrame) -> DataFrame:
    """Parse each delivered row into key, ticker, timeissued, price and error.

    The message is split at every comma with no quoting; fields after the
    fourth are ignored. Columns other than the topic's own are carried
    along. The price is the fourth field trimmed of surrounding white space
    and read as a finite decimal number. ``error`` is null for a valid tick,
    ``too_few_fields`` for fewer than four fields (a null value has none)
    and ``bad_price`` otherwise. ``price_text`` keeps the trimmed price
    field for writers of history rows.
    """
    # Staged projections: each intermediate is computed once and reused.
    extra = [c for c in messages.columns if c not in PARSED_COLUMNS]
    staged = messages.select(
        "msg_partition", "msg_offset", "msg_ts", "msg_value", *extra, message_fields(F.col("msg_value")).alias("_parts")
    ).withColumns(
        {"_n": F.coalesce(F.size("_parts"), F.lit(0)), "_text": strip_space(F.get(F.col("_parts"), 3))}
    ).withColumn("_number", decimal_value(F.col("_text")))
    # One row for each record. Filters on the result stay behind this step; before it they would parse the message again, several times.
    staged = staged.select("*", F.explode(F.array("_number")).alias("_value"))
    error = F.when(F.col("_n") < 4, F.lit("too_few_fields")).when(F.col("_value").isNull(), F.lit("bad_price"))
    return staged.withColumn("error", error).select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        "msg_value",
        F.get(F.col("_parts"), 0).alias("key"),
        F.get(F.col("_parts"), 1).alias("ticker"),
        F.get(F.col("_parts"), 2).alias("timeissued"),
        F.when(F.col("error").isNull(), F.col("_value")).alias("price"),
        F.when(F.col("error").isNull(), F.col("_text")).alias("price_text"),
        "error",
        *extra,
    )


def parsed_ticks(messages: DataFrame) -> DataFrame:
    """Distinct records, parsed: the input of every tick-level operator."""
    return parse_records(distinct_records(messages))


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Public form of the parser: one row per record with the parse result.

    Copies of a record parse alike, so they are removed afterwards: only the
    parsed fields are shuffled, not the messages.
    """
    return parse_records(messages).select(
        "msg_partition", "msg_offset", "msg_ts", "key", "ticker", "timeissued", "price", "error"
    ).distinct()


def valid_ticks(parsed: DataFrame) -> DataFrame:
    """Records that parse into a usable tick."""
    return parsed.where(F.col("error").isNull())


def tick_rejects(parsed: DataFrame) -> DataFrame:
    """Records that cannot be used, with the original text and the reason."""
    return parsed.where(F.col("error").isNotNull()).select(
        "msg_partition", "msg_offset", "msg_ts", "msg_value", "error"
    )


def dedup_ticks(parsed: DataFrame) -> DataFrame:
    """Keep one valid tick per tick key: the earliest delivered.

    Earliest means least ``msg_ts``, then partition, then offset. The choice
    is a ``min_by`` aggregate, so partial aggregation runs before the shuffle
    and a key delivered many times never gathers in one task.
    """
    order = F.struct("msg_ts", "msg_partition", "msg_offset")
    kept = F.min_by(F.struct("msg_partition", "msg_offset", "msg_ts", "ticker", "timeissued", "price"), order)
    return (
        valid_ticks(parsed)
        .groupBy("key")
        .agg(kept.alias("t"))
        .select("key", "t.msg_partition", "t.msg_offset", "t.msg_ts", "t.ticker", "t.timeissued", "t.price")
    )


def redelivery_report(parsed: DataFrame) -> DataFrame:
    """Tick keys delivered more than once, with how often and over what span."""
    return (
        valid_ticks(parsed)
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            F.count_distinct("msg_value").alias("distinct_values"),
        )
        .where(F.col("deliveries") >= 2)
    )


def with_batch(records: DataFrame, batch_micros: int = BATCH_MICROS) -> DataFrame:
    """Add the replay batch of each record, cut by arrival time."""
    return records.withColumn("batch_id", batch_id(F.col("msg_ts"), batch_micros))


def operation_stamp(records: DataFrame, op_type: int = DEFAULTS.op_type, op_time=None,
                    batch_micros: int = BATCH_MICROS) -> DataFrame:
    """Stamp every record of a micro-batch with one operation type and time.

    In a replay ``op_time`` is the batch start in epoch milliseconds. A live
    stream passes its own per-batch column (for instance the stream's
    ``current_timestamp()``), which Spark keeps when a batch is retried.
    """
    out = records if "batch_id" in records.columns else with_batch(records, batch_micros)
    stamp = op_time if op_time is not None else batch_start_millis(F.col("batch_id"), batch_micros).cast("string")
    return out.withColumn("op_type", F.lit(op_type).cast("int")).withColumn("op_time", stamp.cast("string"))

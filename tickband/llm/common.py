"""Helpers shared by the corpus operators: reading tables, saving state, ordering rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickband.config import ensure_checkpoint_dir, table_path


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts at a time become Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def saved(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """Rows dealt into ranges of ``order``, with the number of their range in ``_block``.

    Ranges follow each other in order and hold about equally many rows. They are saved,
    as a second evaluation could deal the rows differently.
    """
    return saved(rows.repartitionByRange(*order).withColumn("_block", F.spark_partition_id()))


def with_next(rows: DataFrame, order: list[str], ring: bool = False) -> DataFrame:
    """Each row with ``next``, the struct of ``order`` of the row that follows it.

    The last row gets null or, with ``ring``, the first row. ``order`` must be unique.
    Each range is sorted on its own; only one row per range is sorted in one task.
    """
    blocks = in_blocks(rows.select(*order), *order)
    key = F.struct(*order)
    firsts = blocks.groupBy("_block").agg(F.min(key).alias("first"))
    along = Window.orderBy("_block")
    after = F.lead("first").over(along)
    if ring:
        whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        after = F.coalesce(after, F.min("first").over(whole))
    firsts = firsts.select("_block", after.alias("after"))
    within = F.lead(key).over(Window.partitionBy("_block").orderBy(*order))
    return (
        blocks.withColumn("within", within)
        .join(firsts, "_block")
        .select(*order, F.coalesce("within", "after").alias("next"))
    )


def with_rank(rows: DataFrame, order: list[str]) -> DataFrame:
    """Each row of ``order`` with its ``rank`` from 0, counted range by range."""
    blocks = in_blocks(rows.select(*order), *order)
    before = F.sum("n").over(Window.orderBy("_block")) - F.col("n")
    offsets = blocks.groupBy("_block").agg(F.count("*").alias("n")).select("_block", before.alias("before"))
    number = F.row_number().over(Window.partitionBy("_block").orderBy(*order))
    return (
        blocks.withColumn("number", number)
        .join(offsets, "_block")
        .select(*order, (F.col("before") + F.col("number") - 1).alias("rank"))
    )


def in_groups(rows: DataFrame, keys: list[str], by: str, hot_rows: int, groups: int) -> DataFrame:
    """Deal rows into groups in which every two rows of equal ``keys`` meet exactly once.

    Adds ``share, part, own``; group by these first two and the first key. Most groups
    hold many keys. A key with over ``hot_rows`` rows is split by hashed ``by`` into parts ``own``,
    and each pair of parts has a group of its own, ``part`` being its name; there, rows
    of the same part are to be compared only in the group that pairs the part with itself.
    """
    hot = rows.groupBy(*keys).count().where(F.col("count") > hot_rows)
    parts = F.ceil(F.col("count") / hot_rows).cast("int")
    own = F.coalesce(F.pmod(F.xxhash64(by), parts).cast("int"), F.lit(0))
    names = F.when(F.col("count").isNull(), F.array(F.lit(""))).otherwise(
        F.transform(
            F.sequence(F.lit(0), parts - 1),
            lambda other: F.concat_ws("-", *keys, F.least(other, F.col("own")), F.greatest(other, F.col("own"))),
        )
    )
    share = F.when(F.col("part") == "", F.pmod(F.xxhash64(*keys), F.lit(groups))).otherwise(-1)
    dealt = rows.join(hot, keys, "left").withColumn("own", own).withColumn("part", F.explode(names))
    return dealt.withColumn("share", share).drop("count")

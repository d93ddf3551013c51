"""Idempotent writers.

Micro-batch outputs are written as one slice per batch: a dynamic partition
overwrite of ``batch_id=N`` replaces whatever an earlier attempt of the same
batch wrote, so retries never duplicate rows and a batch with no rows
writes nothing. A replay's many short batches share folders, which are replaced
in the same way. Merged tables (upserts) are written whole to a new folder,
and a folder that already exists is left untouched.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickband.config import ensure_checkpoint_dir

SPAN_BATCHES = 1800  # batches of a replay in one folder: an hour of 2-second batches


def write_batch_slices(df: DataFrame, root: str, batch_col: str = "batch_id", fmt: str = "parquet",
                       options: dict | None = None, batch_id: int | None = None) -> None:
    """Write ``df`` under ``root``, replacing exactly the batches it contains.

    With ``batch_id`` all rows belong to that batch, and its slice is replaced
    even if there are fewer rows than before, or none. Rows are clustered by
    batch, and adaptive execution spreads a large batch over several tasks.
    A document-store format (``mongodb``) is written as an append with
    majority acknowledgement; its rows then need deterministic ``_id`` values
    so that the store's replace-on-id makes a retried batch harmless.
    """
    if fmt == "mongodb":
        opts = {"writeConcern.w": "majority", "operationType": "replace", "idFieldList": "_id"}
        opts.update(options or {})
        df.write.format(fmt).mode("append").options(**opts).save()
        return
    if batch_id is not None:
        slice_ = df.drop(batch_col).hint("rebalance")
        slice_.write.mode("overwrite").options(**(options or {})).format(fmt).save(f"{root}/{batch_col}={batch_id}")
        return
    (
        df.hint("rebalance", batch_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**(options or {}))
        .partitionBy(batch_col)
        .format(fmt)
        .save(root)
    )


def replace_batch_slices(df: DataFrame, root: str, first: int | None = None, after: int | None = None) -> None:
    """Write ``df`` as the whole output of the batches in ``[first, after)`` (default: of all batches).

    One folder ``span=N`` holds the slices of ``SPAN_BATCHES`` batches that follow each other, so a long replay of short
    batches needs few files. A batch of the range that was written before and has no rows now loses its old ones. Where
    the range cuts a span, the slices of the span's other batches are kept.
    """
    spark = df.sparkSession
    span = F.floor(F.col("batch_id") / SPAN_BATCHES)
    rows = df.withColumn("span", span)
    stored = read_slices(spark, root, rows)
    if first is not None:
        stored = stored.where(F.col("span").between(first // SPAN_BATCHES, (after - 1) // SPAN_BATCHES))
    if not stored.isEmpty():
        if first is not None:
            ensure_checkpoint_dir(spark)
            others = stored.where((F.col("batch_id") < first) | (F.col("batch_id") >= after))
            rows = rows.unionByName(others.checkpoint())  # read before their folder is replaced
        emptied = stored.select("span").distinct().join(rows.select("span").distinct(), "span", "left_anti").collect()
    else:
        emptied = []
    write_batch_slices(rows, root, batch_col="span")
    for row in emptied:
        write_batch_slices(spark.createDataFrame([], df.schema), root, batch_col="span", batch_id=row["span"])


def read_slices(spark: SparkSession, root: str, schema_of: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Read every batch slice written under ``root`` (empty when nothing was written).

    With ``schema_of`` the columns have the written types: partition discovery
    would otherwise infer the slice column's type from folder names, and a
    folder without any slice has no schema of its own.
    """
    if schema_of is None:
        return spark.read.format(fmt).load(root)
    try:
        return spark.read.schema(schema_of.schema).format(fmt).load(root).select(*schema_of.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema_of.schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole table to a new folder; an existing folder is never replaced."""
    df.write.mode("errorifexists").format(fmt).save(path)


def claim(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Tie an output folder to the one checkpoint whose stream writes to it; refuse any other.

    Micro-batches are numbered by checkpoint, so a stream with a new one would replace the slices of the earlier run.
    """
    def stored(path: str) -> str | None:
        try:
            row = spark.read.text(path).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row[0] if row else None

    paths = f"{checkpoint.rstrip('/')}/run_id", f"{root.rstrip('/')}/run_id"
    own, owner = map(stored, paths)
    if owner and owner != own:
        raise ValueError(f"{root} holds the output of another checkpoint; choose a new folder or go on from that checkpoint")
    own_id = own or uuid.uuid4().hex
    for path, found in zip(paths, (own, owner)):  # a run that fails in between can go on
        if not found:
            spark.createDataFrame([(own_id,)], "id string").coalesce(1).write.mode("overwrite").text(path)


def document_id(partition: Column, offset: Column) -> Column:
    """A deterministic 24-hex document id for a topic record.

    Eight hex digits of partition and sixteen of offset: unique per record
    and the same on every retry, so re-saving a record replaces it.
    """
    return F.concat(F.lpad(F.hex(partition), 8, "0"), F.lpad(F.hex(offset), 16, "0"))


def ticker_bucket(ticker: Column, buckets: int) -> Column:
    """Hash bucket of a ticker, the partition column of a bucketed history."""
    return F.pmod(F.xxhash64(ticker), F.lit(buckets)).cast("int")


def write_history(history: DataFrame, path: str, buckets: int, fmt: str = "parquet") -> None:
    """Write a wide-column history (rowkey, PRICE_INFO) partitioned by ticker bucket.

    A reader that needs a few tickers then lists only their buckets'
    folders, so the live job's per-batch history read scales with the
    tickers of the batch, not with the whole history. The folder must not
    exist yet.
    """
    (
        history.withColumn("ticker_bucket", ticker_bucket(F.col("PRICE_INFO.ticker"), buckets))
        .hint("rebalance", "ticker_bucket")
        .write.mode("errorifexists")
        .partitionBy("ticker_bucket")
        .format(fmt)
        .save(path)
    )

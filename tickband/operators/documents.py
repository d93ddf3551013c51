"""Price documents: nesting, the two save modes, and document-store reports.

A price document nests a tick (key, ticker, timeissued, price, currency)
with the operation stamp of the micro-batch that saved it. When a tick
signals, the job saves documents of its micro-batch: in the default *exact*
mode every batch tick of the same ticker, once; in the *literal* mode every
batch tick whose ticker contains the signalling ticker, once per signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickband.config import DEFAULTS, SIGNALS
from tickband.operators.ordered import with_total_and_next

PRICE_INFO_FIELDS = ["key", "ticker", "timeissued", "price", "currency"]


def price_documents(stamped: DataFrame, currency: str = DEFAULTS.currency) -> DataFrame:
    """Nest every valid stamped tick as ``priceInfo`` and ``operation`` structs."""
    return stamped.select(
        "msg_partition",
        "msg_offset",
        "batch_id",
        F.struct("key", "ticker", "timeissued", "price", F.lit(currency).alias("currency")).alias("priceInfo"),
        F.struct(F.col("op_type").cast("int").alias("op_type"), F.col("op_time").cast("string").alias("op_time"))
        .alias("operation"),
    )


def signalling(scored: DataFrame) -> DataFrame:
    """Scored ticks whose signal is SELL, BUY or BOTH."""
    return scored.where(F.col("signal").isin(*SIGNALS))


def exact_documents(documents: DataFrame, scored: DataFrame) -> DataFrame:
    """Documents of every tick whose batch has a signalling tick of exactly its ticker.

    A left-semi join on ``(batch_id, ticker)``: each document appears once,
    however many ticks of its ticker signal in the batch.
    """
    keys = signalling(scored).select("batch_id", "ticker").distinct()
    docs = documents.withColumn("ticker", F.col("priceInfo.ticker"))
    return docs.join(keys, ["batch_id", "ticker"], "left_semi").drop("ticker")


def saved_ticks(scored: DataFrame) -> DataFrame:
    """Scored ticks whose documents the exact mode saves, found in one pass.

    The same ticks as in :func:`exact_documents`, without working out ``scored`` a second time. All ticks of a ticker
    and batch meet in one group, so batches have to be short, as those of a replay are.
    """
    signals = F.max(F.col("signal").isin(*SIGNALS)).over(Window.partitionBy("batch_id", "ticker"))
    return scored.withColumn("_signals", signals).where("_signals").drop("_signals")


def containment(tickers: DataFrame, include_self: bool = False, include_empty: bool = False) -> DataFrame:
    """Pairs ``(inner, outer)`` of distinct tickers where outer contains inner.

    Each ticker is cut into its substrings of the lengths that some ticker
    has (a semi-join on length picks those lengths), and the pieces are
    equi-joined with the ticker set, so the plan never forms the cross
    product of tickers and the pieces grow linearly with a ticker's length.
    With ``include_self`` each ticker is also paired with itself; with
    ``include_empty`` the empty ticker, which every ticker contains, is
    paired with all of them.
    """
    names = tickers.select(F.col("ticker").alias("outer")).where(F.col("outer").isNotNull()).distinct()
    lengths = names.select(F.length("outer").alias("m")).where(F.col("m") > 0).distinct()
    sized = names.where(F.length("outer") > 0).select(
        "outer", F.explode(F.sequence(F.lit(1), F.length("outer"))).alias("m")
    ).join(lengths, "m", "left_semi")
    pieces = sized.select(
        "outer", "m", F.explode(F.sequence(F.lit(1), F.length("outer") - F.col("m") + 1)).alias("i")
    ).select("outer", F.substr(F.col("outer"), F.col("i"), F.col("m")).alias("inner"))
    inners = names.select(F.col("outer").alias("inner"))
    pairs = pieces.join(inners, "inner", "left_semi").distinct()
    if include_empty:
        # The empty ticker is contained in every ticker, itself included; whether
        # it occurs at all is one scalar, so no join is needed.
        empty_seen = inners.where(F.col("inner") == "").agg(F.count(F.lit(1))).scalar() > 0
        pairs = pairs.unionByName(names.where(empty_seen).select(F.lit("").alias("inner"), "outer"))
    if not include_self:
        pairs = pairs.where(F.col("inner") != F.col("outer"))
    return pairs.select("inner", "outer")


def literal_documents(documents: DataFrame, scored: DataFrame) -> DataFrame:
    """Literal save mode: per signal, every batch document whose ticker contains its ticker.

    Signals are mapped to the tickers containing theirs through the
    containment pairs of the batch tickers, then equi-joined on
    ``(batch_id, ticker)`` with the documents, so only matching pairs are
    ever produced. ``signal_partition`` and ``signal_offset`` identify the
    signal behind each saved copy.
    """
    sigs = signalling(scored).select(
        "batch_id",
        F.col("ticker").alias("inner"),
        F.col("msg_partition").alias("signal_partition"),
        F.col("msg_offset").alias("signal_offset"),
    )
    pairs = containment(scored.select("ticker"), include_self=True, include_empty=True)
    targets = sigs.join(pairs, "inner").select("batch_id", F.col("outer").alias("ticker"), "signal_partition",
                                               "signal_offset")
    docs = documents.withColumn("ticker", F.col("priceInfo.ticker"))
    return docs.join(targets, ["batch_id", "ticker"]).drop("ticker")


def document_filter(documents: DataFrame, text: str) -> DataFrame:
    """Stored documents whose ticker contains ``text`` (case-sensitive)."""
    return documents.where(F.col("priceInfo.ticker").contains(text))


def flat_documents(documents: DataFrame) -> DataFrame:
    """Nested documents as plain columns for export and comparison."""
    return documents.select(
        "_id",
        *[F.col(f"priceInfo.{f}").alias(f) for f in PRICE_INFO_FIELDS],
        F.col("operation.op_type").alias("op_type"),
        F.col("operation.op_time").alias("op_time"),
    )


def document_duplicates(documents: DataFrame) -> DataFrame:
    """Tick keys held by two or more stored documents, with their distinct write times."""
    return (
        documents.where(F.col("priceInfo.key").isNotNull())
        .groupBy(F.col("priceInfo.key").alias("key"))
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("operation.op_time").alias("op_times"))
        .where(F.col("copies") >= 2)
    )


def document_batches(documents: DataFrame) -> DataFrame:
    """Stored documents per write operation time (null operation and null time together)."""
    return documents.groupBy(F.col("operation.op_time").alias("op_time")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("priceInfo.key").alias("keys"),
        F.count_distinct("priceInfo.ticker").alias("tickers"),
    )


def document_ticker_summary(documents: DataFrame) -> DataFrame:
    """Per ticker: documents, distinct keys and the span of write times in epoch ms."""
    op_ms = F.col("operation.op_time").try_cast("bigint")
    return (
        documents.where(F.col("priceInfo.ticker").isNotNull())
        .groupBy(F.col("priceInfo.ticker").alias("ticker"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("priceInfo.key").alias("keys"),
            F.min(op_ms).alias("first_op_ms"),
            F.max(op_ms).alias("last_op_ms"),
        )
    )


def document_versions(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Every version of each tick's document, with the operation times between which it was valid.

    ``stored`` is the collection and ``replayed`` the documents of a replay. Documents of one tick key and one operation time are one version;
    replayed ones come before stored ones, later records and greater ids before others. ``valid_from`` is null for a version without a readable
    time, which was valid from the beginning, and ``valid_to`` for a key's newest version.
    """
    time = F.when(F.col("operation.op_time").rlike("^[+-]?[0-9]+$"), F.col("operation.op_time").try_cast("long"))
    order = F.struct(F.col("msg_offset").isNotNull(), "msg_offset", "msg_partition", "_id")
    documents = stored.unionByName(replayed, allowMissingColumns=True).where("priceInfo.key IS NOT NULL")
    versions = documents.groupBy(F.col("priceInfo.key").alias("key"), time.alias("valid_from")).agg(
        F.max_by(F.struct("priceInfo", "operation"), order).alias("shown")
    )
    following = with_total_and_next(versions, ["key", "valid_from"])
    until = F.when(F.col("next.key") == F.col("key"), F.col("next.valid_from"))
    return following.select("key", "valid_from", until.alias("valid_to"), "shown.priceInfo", "shown.operation")


def documents_at(versions: DataFrame, time: int) -> DataFrame:
    """The collection as it stood at an operation time: at most one document for each key."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= time)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))

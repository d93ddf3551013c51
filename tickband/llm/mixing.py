"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickband.llm.common import saved, with_rank

BINS = 4096  # seeded order is searched bin by bin


def count_words(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2
) -> DataFrame:
    """Target size of each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, take the given
    weights in turn. Together they are to hold ``share`` times all there is. A source stops at
    ``max_epochs`` times its size; what it leaves goes to the others by weight, again and again
    until none is above its limit. If all are at their limit the rest is not handed out.
    """
    totals = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    totals = totals.withColumn("last", F.col("source").isNull()).withColumn("name", F.coalesce("source", F.lit("")))
    ranks = with_rank(totals, ["last", "name"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    open_ = saved(
        totals.join(ranks, ["last", "name"]).select(
            "source",
            "source_size",
            weight.alias("weight"),
            (F.col("source_size") * float(max_epochs)).alias("most"),
            F.lit(None).cast("double").alias("target"),
        )
    )
    left = (open_.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:
        free = F.col("target").isNull()
        total = open_.where(free).agg(F.sum("weight")).first()[0]
        if not total:
            return open_.select("source", "source_size", "target")
        fair = F.col("weight") * (left / total)
        full = free & (fair >= F.col("most"))
        filled = open_.where(full).agg(F.sum("most")).first()[0]
        if filled is None:
            return open_.select("source", "source_size", F.coalesce("target", fair).alias("target"))
        left = max(0.0, left - filled)
        open_ = saved(open_.withColumn("target", F.when(full, F.col("most")).otherwise(F.col("target"))))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 7,
) -> DataFrame:
    """Decide how often each document enters a mix of sources with target weights.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns ``doc_id,
    size, source_size, target, taken``: a document's words, its source's words, its source's
    target (see ``source_targets``) and the words that the mix takes from it, repeats counted.

    A source that is to be read r times gives every document floor(r) times. For the fraction,
    its documents are put into an order that depends on ``seed`` and their ids only, and are
    taken once more until the target is reached; the document at that point gives the words that
    are missing, from its start. So each source meets its target to the word, and reruns agree.
    Null and blank texts have size 0. Rows that share an id are put in order of size.
    """
    sizes = docs.select("doc_id", "source", count_words("text").alias("size"))
    place = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sizes = saved(sizes.withColumn("place", place).withColumn("bin", F.pmod("place", F.lit(BINS)).cast("int")))
    targets = saved(source_targets(sizes, weights, share, max_epochs))
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = targets.withColumn("whole", F.floor(ratio)).withColumn(
        "extra", F.round(F.col("target") - F.floor(ratio) * F.col("source_size")).cast("long")
    )
    bins = sizes.groupBy("source", "bin").agg(F.sum("size").alias("held"))
    along = Window.partitionBy("source").orderBy("bin")
    bins = bins.withColumn("before", F.sum("held").over(along) - F.col("held"))
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    bins = (
        bins.alias("s")
        .join(targets.alias("t"), same)
        .select("s.source", "bin", "held", "before", "source_size", "target", "whole", "extra")
    )
    keyed = sizes.alias("s").join(
        bins.alias("t"), same & (F.col("s.bin") == F.col("t.bin"))
    ).select("s.doc_id", "s.source", "s.size", "s.place", "s.bin", "held", "before", "source_size", "target", "whole", "extra")
    cut = (F.col("before") < F.col("extra")) & (F.col("before") + F.col("held") > F.col("extra"))
    clear = keyed.where(~cut).withColumn("more", F.when(F.col("before") < F.col("extra"), F.col("size")).otherwise(0))
    inside = Window.partitionBy("source", "bin").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    missing = F.col("extra") - F.col("before") - (F.sum("size").over(inside) - F.col("size"))
    partly = keyed.where(cut).withColumn("more", F.greatest(F.lit(0), F.least("size", missing)))
    return clear.unionByName(partly).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("whole") * F.col("size") + F.col("more")).cast("long").alias("taken"),
    )


def repeated_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, the last time perhaps cut.

    Columns stay those of ``docs``; ``text`` and, if there is one, ``n_chars`` of a cut repetition
    are those of the words taken. ``doc_id`` must be unique. Documents of no words are left out.
    """
    shares = mix(docs, **options).where("taken > 0").select("doc_id", F.struct("size", "taken").alias("_mix"))
    turns = F.explode(F.sequence(F.lit(0), F.expr("cast((_mix.taken - 1) div _mix.size AS int)")))
    rows = docs.join(shares, "doc_id").withColumn("_turn", turns)
    words = F.least("_mix.size", F.col("_mix.taken") - F.col("_turn") * F.col("_mix.size"))
    rows = rows.withColumn("_words", words.cast("int"))
    cut = F.col("_words") < F.col("_mix.size")
    start = F.expr(r"array_join(slice(regexp_extract_all(text, '[ \\t-\\r]*[^ \\t-\\r]+', 0), 1, _words), '')")
    rows = rows.withColumn("text", F.when(cut, start).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(cut, size).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)

"""Phrases whose words occur together far more often than by chance, from sorted count streams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickband.llm.common import in_blocks, saved

ENDS = r"[.,;:!?\x0A-\x0D]"  # no phrase goes beyond these
TEXT_BYTES = 4 << 20  # texts cut into windows at once, about


def _portions(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Texts in portions of limited size; a longer text is cut where a phrase ends anyway."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + TEXT_BYTES, side="right")))
        part = texts.slice(first, last - first)
        if ends[last - 1] - done > TEXT_BYTES:
            pieces = pc.split_pattern_regex(part, ENDS).flatten()
            lang = langs[first]
            size = np.cumsum(pc.binary_length(pieces).to_numpy())
            cuts = [0, *np.unique(np.searchsorted(size, np.arange(TEXT_BYTES, size[-1], TEXT_BYTES))).tolist(), len(pieces)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield pieces.slice(a, b - a), pa.array([lang.as_py()] * (b - a), pa.string())
        else:
            yield part, langs.slice(first, last - first)
        first = last


def _windows(texts: pa.Array, langs: pa.Array, longest: int) -> pa.RecordBatch:
    """How often each window occurs: language, word and up to ``longest - 1`` words after it, each closed by a space."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), ENDS)
    lang = langs.take(pc.list_parent_indices(pieces))
    words = pc.split_pattern_regex(pieces.flatten(), r"[ \t]+")
    piece = pc.list_parent_indices(words)
    flat = words.flatten()
    kept = pc.greater(pc.binary_length(flat), 0)
    flat, piece = flat.filter(kept), piece.filter(kept)
    number, n = piece.to_numpy(), len(flat)
    parts = [flat]
    for k in range(1, min(longest, n)):
        inside = np.zeros(n, bool)
        inside[: n - k] = number[k:] == number[: n - k]
        index = pa.array(np.arange(k, n + k), mask=~inside)
        parts.append(flat.take(index))
    window = pc.binary_join_element_wise(lang.take(piece), *parts, "", " ", null_handling="skip")
    found = pa.table({"window": window, "n": pa.array(np.ones(n, np.int64))}).group_by("window").aggregate([("n", "sum")])
    return pa.RecordBatch.from_arrays([found[c].combine_chunks() for c in ("window", "n_sum")], ["window", "n"])


def _starts(batches: Iterator[pa.RecordBatch], longest: int, least: int) -> Iterator[pa.RecordBatch]:
    """Counts of all that sorted windows start with, from the language alone to all words, in portions.

    Windows with the same start follow each other, so each count is the sum of a run. Runs that may go
    on beyond the batch are always returned; others only with ``least`` occurrences, but for languages.
    """
    for b in batches:
        count = b.column("n").to_numpy()
        words = pc.split_pattern(b.column("window"), " ")  # the last part is empty
        width = pc.list_value_length(words).to_numpy() - 1
        start = words.offsets.to_numpy()[:-1]
        flat = words.flatten()
        other = np.zeros(len(count), bool)
        other[:1] = True
        for k in range(longest + 1):
            word = flat.take(pa.array(start + k, mask=width <= k))
            other[1:] |= pc.not_equal(word[1:], word[:-1]).fill_null(True).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(other)
            total = np.add.reduceat(count, first)
            keep = ((total >= least) | (first == 0) | (first == first[-1]) | (k == 0)) & (width[first] > k)
            at, total = first[keep], total[keep]
            parts = [flat.take(pa.array(start[at] + j)) for j in range(k + 1)]
            yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(*parts, "", " "), pa.array(total)], ["window", "n"])


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times or more.

    ``docs`` has ``text`` and ``lang``. Returns ``lang, phrase, n``; words are closed by a space each. The empty
    phrase counts a language's words.

    Only one window per word goes through the shuffle, the word with those after it. Sorted by its
    words, the stream has the occurrences of every shorter phrase side by side as well.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for texts, langs in _portions(b.column("text"), b.column("lang")):
                yield _windows(texts, langs, longest)

    kind = "window string, n long"
    lang = F.url_encode(F.coalesce("lang", F.lit("und")))  # without spaces
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"))
    ordered = rows.mapInArrow(cut, kind).repartitionByRange("window").sortWithinPartitions("window")
    parts = ordered.mapInArrow(lambda batches: _starts((b for b in batches if b.num_rows), longest, least), kind)
    counts = parts.groupBy("window").agg(F.sum("n").alias("n"))
    first, rest = F.regexp_extract("window", "^([^ ]*) ", 1), F.regexp_replace("window", "^[^ ]* ", "")
    return counts.select(F.url_decode(first).alias("lang"), rest.alias("phrase"), "n").where(f"n >= {int(least)} or phrase = ''")


def _stream(counts: DataFrame, longest: int, side: str) -> DataFrame:
    """Counts read in the order of ``key``, where each phrase follows the shorter ones that it starts with.

    Adds ``{side}0`` to ``{side}{longest - 1}``, the counts of the first 0, 1, ... words of the key, and
    ``{side}_whole``, whether one and the same word always comes next. Ranges of the order are read side by side; what a
    range needs from others is one row each.
    """
    lengths = range(longest)
    row = F.struct("lang", "key", "words", "n")
    blocks = in_blocks(counts, "lang", "key")
    of_length = lambda k, c: F.when(F.col("words") == k, c)
    last = [F.max_by("n", of_length(k, row)).alias(f"last{k}") for k in lengths]
    edges = blocks.groupBy("_block").agg(F.min(row).alias("first"), *last)
    along = Window.orderBy("_block")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(
        "_block",
        F.lead("first").over(along).alias("following"),
        *[F.last(f"last{k}", ignorenulls=True).over(before).alias(f"last{k}") for k in lengths],
    )
    within = Window.partitionBy("_block").orderBy("lang", "key")
    seen = [F.last(of_length(k, F.col("n")), ignorenulls=True).over(within) for k in lengths]
    rows = blocks.join(edges, "_block").withColumn("next", F.coalesce(F.lead(row).over(within), "following"))
    whole = (F.col("next.words") == F.col("words") + 1) & (F.col("next.n") == F.col("n"))
    return rows.select(
        *("lang", "phrase", "words", "n"),
        *[F.coalesce(seen[k], f"last{k}").alias(f"{side}{k}") for k in lengths],
        F.coalesce(whole, F.lit(False)).alias(f"{side}_whole"),
    )


def _cut(words: int, k: int) -> Column:
    """Score and parts of a phrase of ``words`` words that is cut after the first ``k``."""
    left, right = f"l{k}", f"r{words - k}"
    wide = lambda name: f"cast({name} as decimal(16, 0))"
    score = F.expr(f"(1000BD * ({wide('n')} * {wide('l0')})) div ({wide(left)} * {wide(right)})")
    return F.when(F.col("words") == words, F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r")))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` has ``text`` and ``lang``; null counts as an empty text and as language ``und``, other columns are ignored.
    A-Z are lower-cased; phrases have 2 to ``longest`` words, stay within a sentence part and occur
    ``least`` times or more. A phrase that occurs a times among n words, cut in two parts that occur l and r times, has the
    score floor(1000 * a * n / (l * r)); its weakest cut counts, the first among equals. Phrases that
    only occur inside one longer phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``. Ties go to the greater a, then to the phrase's byte order.
    Counts may have up to 16 digits. Without texts the result is empty.

    The counts are kept twice, in the order of the phrases' first words and of their last. The first
    stream tells how often every left part occurs and whether one word always follows; the second the same of right
    parts and words before. Both are then merged phrase by phrase.
    """
    words = F.split("phrase", " ")  # the last part is empty
    counts = saved(phrase_counts(docs, longest, least).withColumn("words", F.size(words) - 1))
    backwards = F.substring(F.concat(F.array_join(F.reverse(words), " "), F.lit(" ")), 2, 1 << 30)
    left = _stream(counts.withColumn("key", F.col("phrase")), longest, "l").where("words > 1 and not l_whole")
    right = _stream(counts.withColumn("key", backwards), longest, "r").where("words > 1 and not r_whole")
    both = left.join(right.drop("words", "n").hint("merge"), ["lang", "phrase"])
    weakest = F.least(F.lit(None), *[_cut(m, k) for m in range(2, longest + 1) for k in range(1, m)])
    scored = both.select("lang", F.rtrim("phrase").alias("phrase"), F.col("n").alias("a"), F.col("l0").alias("n"), weakest.alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickband.llm.common import small

BUCKETS = 1 << 16
CHUNK = 1 << 20  # characters scored at once
FIT_TASKS = 8
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)  # odd multipliers, one per place in an n-gram
WORD = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    found = WORD.search(text or "")
    return found is not None and (found[0].isalpha() or any(map(str.isalpha, text)))


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's lower-cased 2- and 3-grams, some at a time."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    for at in range(0, len(codes), CHUNK):
        part = codes[at : at + CHUNK + 2]
        mixed = part[:-1] * FACTORS[0] + part[1:] * FACTORS[1]
        for grams in (mixed[:CHUNK], (mixed[:-1] + part[2:] * FACTORS[2])[:CHUNK]):
            yield ((grams ^ (grams >> np.uint32(15))) * FACTORS[0]) >> np.uint32(16)


@dataclass(frozen=True)
class Model:
    """``weights[b, k]`` is the log-probability of bucket b in ``languages[k]``."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return "und", 0.0
        total = np.zeros(len(self.languages))
        for buckets in ngram_buckets(text):
            total += self.weights[buckets].sum(0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(docs: DataFrame, max_docs: int = 20_000) -> Model:
    """Learn the languages of ``docs`` from ``text`` and ``lang``; rows without either are skipped.

    Copies of a text count once. Above ``max_docs`` different texts, a sample of about that many is
    used, so that what the counting tasks hold is bounded. Each language has an equal part of it, chosen
    by hashed text; what a rare language leaves of its part goes to the others.
    """
    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()
    shares, left = [], max_docs
    for k, (lang, n) in enumerate(sorted(sizes, key=lambda r: r.n)):
        taken = min(n, max(1, left // (len(sizes) - k)))
        shares.append((lang, taken / n))
        left -= taken
    if any(share < 1 for _, share in shares):
        chosen = F.broadcast(docs.sparkSession.createDataFrame(shares, "lang string, share double"))
        labelled = labelled.join(chosen, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    labelled = labelled.select("text", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for b in small(batches):
            for text, lang in zip(b.column("text").to_pylist(), b.column("lang").to_pylist()):
                own = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for buckets in ngram_buckets(text):
                    own += np.bincount(buckets, minlength=BUCKETS)
        rows = [pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["lang", "counts"])

    totals: dict[str, np.ndarray] = {}
    for row in labelled.repartition(FIT_TASKS).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts, dtype=np.int64)
    languages = sorted(totals)
    smoothed = np.array([totals[k] + 0.5 for k in languages]).reshape(len(languages), BUCKETS).T
    return Model(languages, np.log(smoothed / smoothed.sum(0, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, learn_from: Column | None = None, max_docs: int = 20_000) -> DataFrame:
    """Predict the language of every text: ``doc_id, lang_pred, score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. The model learns from the rows where
    ``learn_from`` holds (by default all) and that have a ``lang``; a prediction uses the text
    alone. ``lang_pred`` is a learned language, or ``und`` with score 0 for null texts, for texts
    without a letter, and for all if nothing could be learned. ``score`` is the posterior
    probability with equal priors. Repeated rows are predicted each; an empty table gives an
    empty table.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs if learn_from is None else docs.where(learn_from), max_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = model.value.predict
        for b in small(batches):
            found = [predict(t) for t in b.column("text").to_pylist()]
            columns = [b.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, max_docs: int = 20_000) -> DataFrame:
    """The documents in a language that ``identify`` knows; a missing ``lang`` is filled in."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, max_docs))

    @F.arrow_udf("string")
    def language(texts: pa.Array) -> pa.Array:
        return pa.array((model.value.predict(t.as_py())[0] for t in texts), pa.string())

    once = language.asNondeterministic()  # else the filter below would run it again
    found = docs.withColumn("lang", F.struct(F.col("lang"), once(F.col("text")).alias("found")))
    found = found.where("lang.found <> 'und'")
    return found.withColumn("lang", F.coalesce("lang.lang", "lang.found")).select(*docs.columns)

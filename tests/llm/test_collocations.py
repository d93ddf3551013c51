"""Phrase collocations against a plain count of all phrases, on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tickband.llm import collocations

KIND = "doc_id long, text string, lang string, n long, key string"


def expected(rows, longest: int, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total["und" if lang is None else lang] += len(words)
            for k in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        wanted = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {
            part
            for p, a in wanted.items()
            for i in range(len(p))
            for j in range(i + 1, len(p) + 1)
            if (part := p[i:j]) != p and 100 * a >= 100 * wanted.get(part, a + 1)
        }
        scored = []
        for p, a in wanted.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def texts() -> list[tuple]:
    pick = random.Random(4)
    words = ["a", "b", "the", "New", "York", "\x01", "é", "a\x01", "𝒳", "－", "of"]
    rows = []
    for i in range(300):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(pick.randrange(40)))
        rows.append((i, text + " in New York City today", pick.choice(["en", "e", "zh +%20", "", None]), i, "x"))
    return rows + [(i, t, "en", 0, None) for i, t in enumerate(["", None, " .,. ", "one"] + ["same text again and again"] * 30)]


@pytest.mark.parametrize("longest, least, top", [(5, 5, 2000), (3, 12, 7), (2, 1, 50)])
def test_collocations_match_a_plain_count(spark, longest, least, top):
    docs = spark.createDataFrame(texts(), KIND).repartition(5)
    found = collocations.collocations(docs, longest, least, top)
    assert sorted(map(tuple, found.collect())) == expected(texts(), longest, least, top)


def test_runs_that_span_batches_and_long_texts(spark, monkeypatch):
    docs = spark.createDataFrame(texts(), KIND).repartition(2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = collocations.collocations(docs, 4, 6).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == expected(texts(), 4, 6, 2000)


def test_long_texts_are_cut_between_phrases(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(collocations, "TEXT_BYTES", 50)
    rows = [t or "" for _, t, *_ in texts()]
    counts = Counter()
    for part, langs in collocations._portions(pa.array(rows), pa.array(["en"] * len(rows))):
        counts.update({r["window"]: r["n"] for r in collocations._windows(part, langs, 5).to_pylist()})
    whole = {r["window"]: r["n"] for r in collocations._windows(pa.array(rows), pa.array(["en"] * len(rows)), 5).to_pylist()}
    assert counts == whole


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], KIND)).collect() == []

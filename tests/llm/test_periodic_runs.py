"""Periodic runs against a search by definition, on short texts made up for the test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tickband.llm import periodic_runs


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Compare every word with the one a period before; keep a stretch for its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(least, 2 * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words: list, found: list) -> list:
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


@given(st.lists(st.sampled_from("abc"), max_size=60), st.sampled_from([2, 3, 5, 12]))
@settings(max_examples=1500, deadline=None)
def test_runs_of_few_words(words, least):
    found = periodic_runs.runs(words, least)
    assert found == plain_runs(words, least)
    assert periodic_runs.collapse(words, found) == plain_collapse(words, found)


@given(st.lists(st.tuples(st.lists(st.integers(0, 9), min_size=1, max_size=9), st.integers(1, 6)), max_size=8))
@settings(max_examples=500, deadline=None)
def test_runs_of_repeated_phrases(parts):
    words = [w for phrase, times in parts for w in phrase * times]
    assert periodic_runs.runs(words, 12) == plain_runs(words, 12)


def test_documents(spark):
    line = "buy now or never "
    texts = [None, "", " \n", line * 4, "x " * 11, "x\t" * 12, "start " + line * 3 + "buy now end", line * 4, "ä " * 3000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = sorted(periodic_runs.find_runs(docs).collect())
    for (_, text, _), row in zip(rows, found, strict=True):
        words = (text or "").split()
        assert [tuple(r) for r in row.runs] == plain_runs(words, 12)
        assert row.collapsed == " ".join(plain_collapse(words, row.runs))
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []

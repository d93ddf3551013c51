"""Periodic runs: stretches of a text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.llm.common import small

LEAST = 12  # words in the shortest run
RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """The smallest automaton of all suffixes: each state's suffix link and longest length, and the state of each prefix.

    States count from 1, the start; link 0 ends a chain.
    """
    link, length, step = [0, 0], [0, 0], [{}, {}]
    prefixes, last = [], 1
    for word in words:
        new = len(link)
        length.append(length[last] + 1)
        step.append({})
        link.append(1)
        at = last
        while at and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at:
            to = step[at][word]
            if length[to] != length[at] + 1:
                copy = len(link)
                length.append(length[at] + 1)
                step.append(step[to].copy())
                link.append(link[to])
                link[to] = copy
                while at and step[at].get(word) == to:
                    step[at][word] = copy
                    at = link[at]
                to = copy
            link[new] = to
        prefixes.append(new)
        last = new
    return link, length, prefixes


def repetitions(words: list) -> dict[tuple[int, int], int]:
    """Every stretch with a smallest period of half its length or less, as ``(start, period): end``, end included.

    The suffix links form a tree; the strings that end at a word are the path from its prefix to the root.
    Words are appended one by one, and each colours its path with its own number, so a colour tells where a
    string ended last. Equal colours form segments of the path. If a segment's longest string is at least as long as the distance to
    its last end, the string and its last occurrence touch or overlap, which makes a repetition. Segments are
    kept as splay trees, by depth (link-cut trees), so that all words together meet O(n log n) of them.
    """
    above, length, prefixes = suffix_automaton(words)  # parent in the splay tree or, for its root, the path above
    left, right, colour = [0] * len(above), [0] * len(above), [0] * len(above)
    found: dict[tuple[int, int], int] = {}

    def rotate(x: int, p: int, g: int) -> None:
        if left[p] == x:
            left[p] = moved = right[x]
            right[x] = p
        else:
            right[p] = moved = left[x]
            left[x] = p
        if moved:
            above[moved] = p
        above[p], above[x] = x, g
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x

    for now, at in enumerate(prefixes, 1):
        below = 0
        while at:
            # Bring the state to the root of its segment, which holds the segment's colour.
            root = at
            while (p := above[at]) and (left[p] == at or right[p] == at):
                g = above[p]
                if g and (left[g] == p or right[g] == p):
                    if (left[g] == p) == (left[p] == at):
                        rotate(p, g, above[g])
                        rotate(at, p, above[p])
                    else:
                        rotate(at, p, g)
                        rotate(at, g, above[g])
                    root = g
                else:
                    rotate(at, p, g)
                    root = p
            before = colour[root]
            if before and length[at] >= now - before:
                found[before - length[at], now - before] = now - 1
            if right[at]:  # longer strings that do not end here keep their colour
                colour[right[at]] = before
            right[at] = below
            below, at = at, above[at]
        colour[below] = now
    return found


def runs(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of ``least`` words or more, in order of start and period.

    Every word of a run lies in a sequence of ``least / 2`` words that occurs elsewhere in the text too, so the
    automaton only reads stretches of such words. They are found by hash: a false match only makes a stretch longer.
    """
    gram, n = max(1, least // 2), len(words)
    if n < max(2, least):
        return []
    marks = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    mixed = np.zeros(n - gram + 1, np.uint64)
    for k in range(gram):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + marks[k : n - gram + 1 + k]
    _, number, times = np.unique(mixed, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[number] > 1)
    if not len(repeated):
        return []
    edge = np.flatnonzero(np.diff(repeated) > gram)
    starts, ends = repeated[np.append(0, edge + 1)].tolist(), (repeated[np.append(edge, -1)] + gram).tolist()
    return [
        (first + start, end - start + 1, period)
        for first, last in zip(starts, ends)
        for (start, period), end in sorted(repetitions(words[first:last]).items())
        if end - start + 1 >= least
    ]


def collapse(words: list, found: list[tuple[int, int, int]]) -> list:
    """The words that are left when each run keeps its first period only."""
    if not found:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(change.cumsum()[:-1] == 0)]


def find_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Periodic runs of every document, and its text without their repetitions.

    ``docs`` has ``doc_id`` and ``text``. Words end at ASCII white space and count from 0. A run is a longest stretch of
    ``least`` words or more whose smallest period fits into it twice. Returns ``doc_id``, ``runs`` (``start, length,
    period``, in this order) and ``collapsed``, the words outside of runs or in a run's first period, joined by a space.
    A null text has no words. Repeated rows are reported as often as they occur; other columns are ignored.

    A document is read by one task; its repeated stretches take about a kilobyte of memory for each word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            all_runs, texts = [], []
            for text in b.column("text"):
                words = (text.as_py() or "").encode().split()
                found = runs(words, least)
                all_runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(collapse(words, found)))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            columns = [b.column("doc_id"), pa.array(all_runs, kind), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")

"""Removal of long byte strings that occur more than once, by difference-cover sampling."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = 133
# A difference cover of PERIOD: every distance modulo 133 is a difference of two of these places.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
BLOCK_BYTES = 4 << 20  # text handled in one call, about
PART_NAMES = 1_000_000  # names compared in one call, about
# Bits of a name that are not sent in each round. The first round only narrows the search.
DROPPED_BITS = {1: 24, 2: 0, 3: 0}
BASE = 0x9E3779B97F4A7C15  # odd base of the rolling hash

NAMES = "part int, block int, round int, names binary"
ANSWERS = "part int, block int, round int, repeated binary"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, base, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


class _Texts:
    """Some texts end to end, with names (hashes) for their strings."""

    def __init__(self, texts: list[bytes]):
        self.size = np.array([len(t) for t in texts], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.total = len(data)
        letters = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers, self.inverse = _powers(1 << max(22, self.total.bit_length()))
        self.sums = np.zeros(self.total + 1, dtype=np.uint64)
        np.cumsum(letters[data] * self.powers[: self.total], out=self.sums[1:])

    def names(self, at: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit name of the string of ``length`` bytes at each place."""
        name = (self.sums[at + length] - self.sums[at]) * self.inverse[at]
        name = (name ^ (name >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return name ^ (name >> np.uint64(32))

    def bounds(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the text that each place belongs to."""
        text = np.searchsorted(self.first, at, side="right") - 1
        return self.first[text], self.first[text] + self.size[text]

    def sampled(self, length: int) -> np.ndarray:
        """Places of the cover, counted from each text's start, that have ``length`` bytes behind them."""
        longest = int(self.size.max(initial=0))
        cover = (np.arange(0, longest + 1, PERIOD)[:, None] + np.array(COVER)).ravel()
        counts = np.searchsorted(cover, self.size - length, side="right")
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(self.first, counts) + cover[within]

    def marked(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which places lie in one of the ranges."""
        depth = np.zeros(self.total + 1, dtype=np.int32)
        np.add.at(depth, starts, 1)
        np.add.at(depth, ends, -1)
        return np.cumsum(depth[:-1]) > 0


def _packed(names: np.ndarray) -> bytes:
    """Sorted names as differences, byte by byte: their high bytes are mostly zero and compress well."""
    return np.diff(names, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _questions(names: np.ndarray, nth: int, parts: int) -> list[tuple[int, bytes]]:
    """Part number and distinct sorted names, to be looked for in other blocks."""
    unique = np.unique(names)
    edges = _part_edges(unique, parts)
    unique >>= np.uint64(DROPPED_BITS[nth])
    return [(k, _packed(unique[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]


def _part_edges(unique: np.ndarray, parts: int) -> list[int]:
    cuts = np.array([k * (1 << 64) // parts for k in range(1, parts)], dtype=np.uint64)
    return [0, *np.searchsorted(unique, cuts).tolist(), len(unique)]


def _answered(names: np.ndarray, answers: pd.DataFrame, nth: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Which names occur again anywhere, and for which of them this place speaks for all others."""
    unique, first, index, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    edges = _part_edges(unique, parts)
    again, speaks = count > 1, count > 1
    for part, bits in answers.loc[answers["round"] == nth, ["part", "repeated"]].itertuples(index=False):
        a, b = edges[part], edges[part + 1]
        elsewhere, chosen = np.unpackbits(np.frombuffer(bits, np.uint8).reshape(2, -1), axis=1, count=b - a).astype(bool)
        again[a:b] |= elsewhere
        speaks[a:b] = np.where(elsewhere, chosen, speaks[a:b])
    speakers = np.zeros(len(names), dtype=bool)
    speakers[first[speaks]] = True
    return again[index], speakers


def _search(texts: _Texts, answers: pd.DataFrame, nth: int, span: int, parts: int):
    """Go through the rounds up to ``nth``; returns its questions or, after the third, the covered bytes."""
    short, long = span - PERIOD + 1, span + PERIOD - 1
    at = texts.sampled(short)
    names = texts.names(at, short)
    if nth == 1:
        return _questions(names, 1, parts)
    at = at[_answered(names, answers, 1, parts)[0]]
    begins, ends = texts.bounds(at)
    inner = at[at + long <= ends]
    names = texts.names(inner, long)
    if nth == 2:
        return _questions(names, 2, parts)
    again, speakers = _answered(names, answers, 2, parts)
    low, high = np.maximum(at - PERIOD + 1, begins), np.minimum(at, ends - span) + 1
    possible = texts.marked(low[low < high], high[low < high])
    certain = texts.marked(inner[again], inner[again] + PERIOD)
    spoken = texts.marked(inner[speakers], inner[speakers] + PERIOD)
    open_ = possible & ~certain
    places = np.flatnonzero(open_ | spoken)
    names = texts.names(places, span)
    if nth == 3:
        return _questions(names, 3, parts)
    again = _answered(names, answers, 3, parts)[0]
    starts = np.concatenate([np.flatnonzero(certain), places[again & open_[places]]])
    return texts.marked(starts, starts + span)


def _compared(group: pd.DataFrame) -> pd.DataFrame:
    """For each block's names, which of them other blocks sent too, and for which this block speaks.

    The lowest block speaks. Answers are worked out anew for each later round, and a shuffle may
    bring the rows in another order every time, which must not change the speaker.
    """
    group = group.sort_values("block", ignore_index=True)
    sent = [_unpacked(n) for n in group["names"]]
    names = np.concatenate(sent)
    _, first, index, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    again, chosen = count[index] > 1, np.zeros(len(names), dtype=bool)
    chosen[first] = True
    cuts = np.cumsum([len(n) for n in sent])[:-1]
    bits = [np.packbits([a, c], axis=1).tobytes() for a, c in zip(np.split(again, cuts), np.split(chosen, cuts))]
    found = [bool(a.any()) for a in np.split(again, cuts)]
    return group.assign(repeated=bits).loc[found, ["part", "block", "round", "repeated"]]


def remove_repeats(docs: DataFrame, span: int = 200) -> DataFrame:
    """Remove each byte covered by a string of ``span`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8; other columns are ignored. Returns
    ``doc_id, n_bytes, spans, kept``: the removed ranges as ``(start, end)`` and the other bytes
    put together, which may cut a character. All copies go, the first as well; they may overlap and
    may lie in one document, but none reaches across documents. Null counts as empty; texts
    shorter than ``span`` stay whole; an empty table gives an empty table.

    Only places of a difference cover are sampled: for any two places, some shift below ``PERIOD``
    brings both onto it. So two equal strings hold a pair of equal, aligned samples, as in
    difference-cover suffix sorting. Three rounds of naming follow, each only where the one before
    found repeats: short sampled strings find the candidates, long ones settle all places inside
    a repeat, and the places left at its edges are named one by one and compared with each other
    and with one copy of what is settled. Equality of ``span`` bytes is all that is needed, so
    suffixes are not sorted any further. Names are 64-bit hashes. Each block of texts sends each
    name once, so a passage in very many documents stays small.
    """
    if span < PERIOD + 31:
        raise ValueError(f"span must be at least {PERIOD + 31}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    parts = total * len(COVER) // PERIOD // PART_NAMES + 1
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def asking(nth: int):
        def ask(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            if not len(group):
                return pd.DataFrame({"part": [], "block": [], "round": [], "names": []})
            found = _search(_Texts(group["text"].tolist()), answers, nth, span, parts)
            rows = [(part, group["block"].iloc[0], nth, names) for part, names in found]
            return pd.DataFrame(rows, columns=["part", "block", "round", "names"])

        return ask

    def finish(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(group):
            return pd.DataFrame({"doc_id": [], "n_bytes": [], "spans": [], "kept": []})
        texts = _Texts(group["text"].tolist())
        gone = _search(texts, answers, 4, span, parts)
        spans, kept = [], []
        for text, first, size in zip(group["text"], texts.first, texts.size):
            own = gone[first : first + size]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
            kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if len(edges) else text)
        return pd.DataFrame({"doc_id": group["doc_id"], "n_bytes": texts.size, "spans": spans, "kept": kept})

    grouped = docs.groupBy("block")
    answers = docs.sparkSession.createDataFrame([], ANSWERS)
    for nth in (1, 2, 3):
        names = grouped.cogroup(answers.groupBy("block")).applyInPandas(asking(nth), NAMES)
        answers = answers.unionByName(names.groupBy("part").applyInPandas(_compared, ANSWERS))
    return grouped.cogroup(answers.groupBy("block")).applyInPandas(
        finish, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )

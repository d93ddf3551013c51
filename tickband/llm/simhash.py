"""SimHash near-duplicates: fingerprints compared in bit slices."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.llm.common import in_groups, saved, small
from tickband.llm.components import connected_components

BITS = 64
GROUP_ROWS = 50_000  # fingerprints compared in one call, about
HOT_ROWS = 8_192  # larger buckets are split into pairs of parts of this size


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased, words end at ASCII white space, shingles are joined by one space and
    hashed by XXH64 with seed 42. A bit is set when it is set in over half of the hashes. With
    fewer words than ``shingle`` the whole sequence is the one shingle; without any, the
    fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))
    hashes = np.array(
        [xxhash.xxh64_intdigest(line[s + 1 : e], 42) for s, e in zip(ends, ends[shingle:] or ends[-1:])],
        dtype="<u8",
    )
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long of the 64 bits) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            texts = b.column("text").cast(pa.binary()).to_pylist()
            marks = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(marks)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _add(total: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save addition of three bit slices: their sum and carry."""
    half = total ^ a
    return half ^ b, (total & a) | (half & b)


def _over(ones, twos, fours, eights, radius: int) -> np.ndarray:
    """Lanes whose counter is above ``radius`` (0 to 7)."""
    above, same = eights.copy(), ~eights
    for bit, part in ((4, fours), (2, twos), (1, ones)):
        if radius & bit:
            same &= part
        else:
            above |= same & part
            same &= ~part
    return above


def _packed(flags: np.ndarray, words: int) -> np.ndarray:
    out = np.zeros(words * 8, dtype=np.uint8)
    bits = np.packbits(flags, bitorder="little")
    out[: len(bits)] = bits
    return out.view("<u8")


def link_within_runs(marks: np.ndarray, runs: np.ndarray, radius: int) -> np.ndarray:
    """Link fingerprints of a run that differ in ``radius`` bits or fewer.

    ``marks`` are unsigned 64-bit fingerprints and ``runs`` their sorted run numbers. Returns for
    each the index of the first member of its linked group, which is itself if it has no link.

    The fingerprints are stored as 64 vertical bit planes. For each distance d between rows, the
    planes are compared with themselves shifted by d, 64 rows to a word, and the differing bits
    are counted by carry-save adders, eight planes at a time. Words whose rows are all over the
    radius, in different runs or already linked are left out from then on.
    """
    root = np.arange(len(marks))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    _, start, size = np.unique(runs, return_index=True, return_counts=True)
    length = np.repeat(size, size)
    step = 1
    while len(rows := np.flatnonzero(length > step)):
        words = len(rows) // 64 + 2
        bits = np.unpackbits(marks[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        planes = np.zeros((BITS, (words + 2 * step // 64 + 2) * 8), dtype=np.uint8)
        packed = np.packbits(bits, axis=0, bitorder="little").T
        planes[:, : packed.shape[1]] = packed
        planes = planes.view("<u8")
        run = runs[rows]
        for d in range(step, min(2 * step, int(length.max()))):
            top = root[rows]
            alive = _packed((run[:-d] == run[d:]) & (top[:-d] != top[d:]), words)
            at = np.flatnonzero(alive)
            if not len(at):
                continue
            alive, (skip, shift) = alive[at], divmod(d, 64)
            ones = twos = fours = eights = np.zeros(len(at), dtype=np.uint64)
            for p in range(0, BITS, 8):
                there = planes[p : p + 8, at + skip]
                if shift:
                    there = (there >> np.uint64(shift)) | (planes[p : p + 8, at + skip + 1] << np.uint64(64 - shift))
                x = planes[p : p + 8, at] ^ there
                halves = []
                for q in (0, 4):
                    ones, c1 = _add(ones, x[q], x[q + 1])
                    ones, c2 = _add(ones, x[q + 2], x[q + 3])
                    twos, c = _add(twos, c1, c2)
                    halves.append(c)
                fours, c = _add(fours, *halves)
                eights = eights | c
                alive = alive & ~_over(ones, twos, fours, eights, radius)
                live = alive != 0
                if not live.any():
                    at = at[:0]
                    break
                if 2 * live.sum() < len(at):
                    at, alive, ones, twos, fours, eights = (v[live] for v in (at, alive, ones, twos, fours, eights))
            if len(at):
                lane = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                word, bit = np.nonzero(lane)
                for i in at[word] * 64 + bit:
                    a, b = find(rows[i]), find(rows[i + d])
                    root[max(a, b)] = min(a, b)
                while (root[root] != root).any():
                    root = root[root]
        step *= 2
    return root


def _masks(radius: int, rows: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree under at least one of them.

    The bits are cut into ``radius + k`` slices; at least k of them are equal, so each choice of k
    slices is one mask. More slices mean more masks with smaller buckets; ``rows`` decides which
    k costs least. Any k finds the same links.
    """

    def cost(k: int) -> float:
        return math.comb(radius + k, k) * (1 + 0.005 * rows / 2 ** (BITS * k / (radius + k)))

    k = min(range(1, 5), key=cost)
    edges = [BITS * i // (radius + k) for i in range(radius + k + 1)]
    slices = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(slices, k)]


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``max_bits`` (0 to 7) or fewer.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``. Returns ``doc_id, fingerprint`` (a signed
    long) and ``component_id``, the smallest doc_id reachable over links. Null, empty and blank
    texts have fingerprint 0 and are linked like any other. Repeated rows stay repeated; other
    columns are ignored; an empty table gives an empty table.

    Equal fingerprints are merged first. The rest meet in buckets of equal bits that no linked
    pair can miss, so the result is exact. Buckets over ``HOT_ROWS`` are split into parts, and
    each pair of parts is compared in a group of its own.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    marks = saved(fingerprints(docs, shingle))
    classes = saved(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    rows = classes.count()
    masks = [F.lit(m - (1 << 64) if m >> 63 else m) for m in _masks(max_bits, rows)]
    keyed = classes.select(
        "fingerprint", "first_id", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(m) for m in masks])).alias("mask", "bucket")
    )
    dealt = in_groups(keyed, ["mask", "bucket"], "fingerprint", HOT_ROWS, max(1, rows // GROUP_ROWS))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(group["bucket"].to_numpy(), kind="stable")
        ids = group["first_id"].to_numpy()[order]
        root = link_within_runs(
            group["fingerprint"].to_numpy()[order].view(np.uint64), group["bucket"].to_numpy()[order], max_bits
        )
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    links = dealt.groupBy("mask", "share", "part").applyInPandas(link, "a long, b long")
    labels = connected_components(links).withColumnsRenamed({"node": "first_id"})
    named = classes.join(labels, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each linked group, the smallest doc_id stays.

    Rows that repeat a whole doc_id are all kept or all dropped. Columns stay as they are.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")

"""Best-fit packing of tokenized documents into sequences, by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.llm.common import small
from tickband.llm.tokens import WordTokens

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_PIECES = 20_000  # pieces packed together, at most about


@lru_cache(maxsize=1)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize documents, each closed by id 0, and cut those over ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` for each piece, the checksum being that of
    the ids as unsigned little-endian 32-bit numbers. A null or empty text is the closing id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer)
        for b in small(batches, 2_000):
            rows: list[tuple] = []
            for doc, ids in zip(b.column("doc_id").to_pylist(), tokens.encode(b.column("text"))):
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append((doc, piece, at, len(part), zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, put in the given order by the sum-of-squares rule.

    An item goes into the open bin for which the sum of the squared numbers of open bins per gap,
    over all gaps that are left, becomes smallest. That keeps bins of every gap at hand. Among
    equals the tightest gap wins. A new bin is opened only for an item that fits nowhere.
    """
    count = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, new = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    none = np.iinfo(np.int64).max
    for i, size in enumerate(lengths.tolist()):
        fitting = count[size:]
        if fitting.any():
            # A bin that goes from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1),
            # and one that is filled, by 1 - 2 * count[g].
            change = 2 * (count[: len(fitting)] - fitting + 1)
            change[0] = 1 - 2 * count[size]
            change[fitting == 0] = none
            gap = int(change.argmin()) + size
            at = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, at, new = capacity, new, new + 1
        bins[i], offsets[i] = at, capacity - gap
        if gap > size:
            open_bins[gap - size].append(at)
            count[gap - size] += 1
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack documents into as few sequences of at most ``capacity`` tokens as the rule finds.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a tokenizer file that every
    executor can open. Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``,
    the piece's place in its sequence, without gaps. Repeated rows are packed as often as they
    occur; other columns are ignored; an empty table gives an empty table.

    Pieces are dealt by hash into groups of ``GROUP_PIECES`` or fewer, and each group is packed
    on its own, longest pieces first; a group leaves few bins partly filled.
    """
    # A document is one piece and one more for every ``capacity`` tokens, which have a byte each at least.
    most = docs.agg(F.count("*") + F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / capacity).first()[0]
    groups = max(1, round(most / GROUP_PIECES))
    pieces = token_pieces(docs, tokenizer, capacity)
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = place(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["share"] * (1 << 32) + bins
        group["offset"] = offsets
        return group.drop(columns="share")

    return dealt.groupBy("share").applyInPandas(fill, PIECES + ", sequence_id long, offset long")

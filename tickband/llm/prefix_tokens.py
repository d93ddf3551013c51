"""Exact token counts of every prefix of a text, for budget and truncation questions."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickband.llm.common import small

SPACE = r"\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
SEGMENTS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CONTRACTIONS = ("'re", "'ve", "'ll")  # one piece each, but two when their last letter is missing


class PrefixTokens:
    """Token counts of all prefixes under a byte-level BPE tokenizer.

    A text is cut into segments, white space with the word after it, whose tokens do not depend
    on their neighbours. Within a segment, the encoding of a prefix is that of a shorter prefix and one
    more token: the only one that ends there and that BPE keeps apart from the token before it.
    So one pass finds the counts of all prefixes. Segments are remembered, ``remember`` at most.
    """

    def __init__(self, path: str, remember: int = 400_000):
        from ahocorasick import Automaton
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(path)
        self.model, self.split = whole.model, whole.pre_tokenizer.pre_tokenize_str
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, list[int]] = {}
        self.apart: dict[int, bool] = {}
        self.tokens = Automaton()
        self.names = {0: ""}
        for name, number in whole.get_vocab(with_added_tokens=False).items():
            self.tokens.add_word(name, (len(name), number + 1))
            self.names[number + 1] = name
        self.tokens.make_automaton()
        special = list(whole.get_added_tokens_decoder().values())
        if any(t.lstrip or t.rstrip or t.single_word or re.search(f"[{SPACE}]", t.content) for t in special):
            raise ValueError("special tokens that depend on the text around them are not supported")
        names = sorted((t.content for t in special), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names)) or "(?!)")

    def steps(self, text: str) -> bytes:
        """By how much the count changes with each further character, as signed 16-bit numbers."""
        known, out = self.known, []
        for segment in SEGMENTS.findall(text):
            found = known.get(segment)
            if found is None:
                counts = self.segment(segment)
                found = array("h", map(sub, counts, [0, *counts])).tobytes()
                remember(known, segment, found, self.remember)
            out.append(found)
        return b"".join(out)

    def segment(self, text: str) -> list[int]:
        """Counts of the prefixes of a segment, which may hold special tokens."""
        if not self.special.search(text):
            return self.plain(text)
        counts: list[int] = []
        for match in self.special.finditer(text):
            # Until its last character, the special token's text is ordinary text.
            start, base = len(counts), counts[-1] if counts else 0
            counts += [base + n for n in self.plain(text[start : match.end() - 1])]
            before = counts[match.start() - 1] if match.start() > start else base
            counts.append(before + 1)
        base = counts[-1] if counts else 0
        return counts + [base + n for n in self.plain(text[len(counts) :])]

    def plain(self, text: str) -> list[int]:
        """Counts of the prefixes of white space followed by a word, either of which may be missing."""
        counts: list[int] = []
        for shown, _ in self.split(text):
            base = counts[-1] if counts else 0
            counts += [base + n for n in self.piece(shown)] if base else self.piece(shown)
        space = len(text) - len(text.lstrip(SPACES))
        if space > 1:  # a prefix of white space alone is one piece
            own = self.piece("".join(shown for shown, _ in self.split(text[:space])))
            counts[: len(own)] = own
        if text.isascii():
            return counts
        return [counts[end - 1] for end in accumulate(len(c.encode()) for c in text)]

    def piece(self, shown: str) -> list[int]:
        """Counts of the prefixes, byte by byte, of a piece that BPE works on as a whole."""
        if (found := self.pieces.get(shown)) is not None:
            return found
        last, counts, apart = [0] + [-1] * len(shown), [0] * (len(shown) + 1), self.apart
        for at, (size, token) in self.tokens.iter(shown):  # every token that ends here, the longest first
            if last[at + 1] < 0:
                pair = last[at + 1 - size] << 32 | token
                if (follows := apart.get(pair)) is None:
                    follows = self.follows(pair)
                if follows:
                    last[at + 1] = token
                    counts[at + 1] = counts[at + 1 - size] + 1
        if shown in CONTRACTIONS:
            counts[2] = 2
        remember(self.pieces, shown, counts[1:], self.remember // 2)
        return counts[1:]

    def follows(self, pair: int) -> bool:
        """Whether BPE splits the joint text of two tokens (numbers from 1, the first may be 0) into just these two."""
        before, token = pair >> 32, pair & 0xFFFFFFFF
        parts = [t.id + 1 for t in self.model.tokenize(self.names[before] + self.names[token])]
        found = parts == ([before, token] if before else [token])
        remember(self.apart, pair, found, 2 * self.remember)
        return found


def remember(found: dict, key: str | int, value: object, most: int) -> None:
    """Keep a result, unless its text is long; a full memory starts anew."""
    if isinstance(key, int) or len(key) < 100:
        if len(found) >= most:
            found.clear()
        found[key] = value


SPACES = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c))


@lru_cache(maxsize=1)
def _tokens(path: str) -> PrefixTokens:
    return PrefixTokens(path)


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of every document's text and of all its prefixes.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a byte-level BPE tokenizer file that every
    executor can open. Returns ``doc_id, n_bytes, n_tokens`` and ``steps``, which holds for each character the change
    of the token count, two bytes each; ask it with ``tokens_of_first`` and ``longest_within``.
    No begin or end tokens are counted; special tokens' strings in a text count as those tokens. A null text is an empty
    one, with no tokens. Repeated rows are counted as often as they occur; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer)
        for b in small(batches):
            texts = b.column("text").fill_null("")
            steps = [tokens.steps(t.as_py()) for t in texts]
            totals = [int(np.frombuffer(s, "<i2").sum(dtype=np.int64)) for s in steps]
            sizes = [len(t.as_buffer()) for t in texts]
            columns = [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(steps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "steps"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, steps binary")


def longest_within(counts: DataFrame, budget: int) -> DataFrame:
    """Adds ``fitting_chars`` to ``prefix_counts``: the most characters from a text's start that make ``budget`` tokens or fewer."""

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fits = (np.flatnonzero(np.frombuffer(s, "<i2").cumsum(dtype=np.int64) <= budget) for s in b.column("steps").to_pylist())
            found = pa.array([int(f[-1]) + 1 if len(f) else 0 for f in fits], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns, found], [*b.schema.names, "fitting_chars"])

    return counts.mapInArrow(longest, StructType([*counts.schema, StructField("fitting_chars", LongType())]))


def tokens_of_first(counts: DataFrame, n_chars: int) -> DataFrame:
    """Adds ``first_tokens`` to ``prefix_counts``: the exact token count of the first ``n_chars`` characters (of all, if there are fewer)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = [int(np.frombuffer(s, "<i2")[:n_chars].sum(dtype=np.int64)) for s in b.column("steps").to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(sums, pa.int64())], [*b.schema.names, "first_tokens"])

    return counts.mapInArrow(count, StructType([*counts.schema, StructField("first_tokens", LongType())]))

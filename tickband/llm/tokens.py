"""Token ids of whole columns of texts, each distinct word being tokenized once."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PLAIN = re.compile(r"[!-~]+")  # visible ASCII
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")  # the vocabulary's own split pattern, for ASCII
# Byte-level vocabularies write each byte as a character: visible Latin-1 ones as themselves, the others from U+0100 on.
SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
HIDDEN = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(SHOWN)))}
CHUNK = 1_000_000  # words whose ids are laid out at once, about


class WordTokens:
    """Ids of a lower-casing BPE tokenizer whose tokens never span white space.

    The ids of a text are those of its words one after another, so words are remembered;
    ``remember`` bounds their number.
    """

    def __init__(self, path: str, remember: int = 250_000):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.remember = remember
        self.known: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ",." and word[-2].isalpha() and word[-2] < "\u0130":  # the sign is a token of its own
            found = self.remembered(word[:-1]) + self.remembered(word[-1])
        elif word.isalpha() and is_normalized("NFC", word) and "\u0130" not in word and "\u03a3" not in word:
            shown = word if word.isascii() else word.lower().encode().decode("latin-1").translate(HIDDEN)
            found = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        elif PLAIN.fullmatch(word):
            found = b"".join(map(self.remembered, pieces)) if len(pieces := PIECES.findall(word)) > 1 else self.ids(word)
        else:
            found = self.ids(word)
        if len(self.known) >= self.remember:
            self.known.clear()
        self.known[word] = found
        return found

    def ids(self, word: str) -> bytes:
        return array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()

    def remembered(self, word: str) -> bytes:
        return found if (found := self.known.get(word)) is not None else self.word(word)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, closed by id 0, as unsigned 32-bit numbers; null counts as empty."""
        texts = texts.fill_null("")
        marked = pc.match_substring(texts, "<|").to_pylist()  # may hold a special token, which has ids of its own
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = split.flatten().dictionary_encode()
        found = list(map(self.remembered, words.dictionary.to_pylist()))
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        start = np.cumsum(size) - size
        index = words.indices.to_numpy()
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(edges, edges[first] + CHUNK, side="right")) - 1)
            part = index[edges[first] : edges[last]]
            n = size[part]
            ends = np.concatenate([[0], np.cumsum(n)])
            laid = ids[np.repeat(start[part] - ends[:-1], n) + np.arange(ends[-1])]
            cuts = ends[edges[first : last + 1] - edges[first]]
            for k in range(first, last):
                own = laid[cuts[k - first] : cuts[k - first + 1]]
                if marked[k]:
                    own = np.array(self.whole.encode(texts[k].as_py(), add_special_tokens=False).ids, "<u4")
                yield np.append(own, np.uint32(0))
            first = last

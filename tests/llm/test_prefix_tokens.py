"""Token counts of every prefix against the tokenizer itself, on texts made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickband.llm import prefix_tokens

PARTS = [
    *("the", " of", "ing", "a", "'re", "'ll", "'v", "'s", "!", "-", "----", "====", "1", "23", "x" * 30),
    *(" ", "  ", "\n", "\n\n\n", "\t", "\r", " ", "　", "\u0085", "᠎", "​", "\x1c", "\x00"),
    *("ß", "é", "İ", "́", "中文", "한국어", "😀", "👩‍👩‍👧", "<|endoftext|>", "<|endo", "|>"),
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizers(path):
    return Tokenizer.from_file(path), prefix_tokens.PrefixTokens(path, remember=300)


def count(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


@given(text=st.one_of(st.lists(st.sampled_from(PARTS), max_size=14).map("".join), st.text(max_size=25)))
@settings(max_examples=1500, deadline=None)
def test_every_prefix(tokenizers, text):
    whole, prefixes = tokenizers
    found = np.frombuffer(prefixes.steps(text), "<i2").cumsum().tolist()
    assert found == [count(whole, text[:k]) for k in range(1, len(text) + 1)]


def test_answers_from_stored_counts(spark, path, tokenizers):
    whole, _ = tokenizers
    texts = [None, "", " ", "one", "Many words, " * 500, "x" * 4000, "<|endoftext|>" * 3, "Many words, " * 500]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, steps int").repartition(3)
    counts = prefix_tokens.prefix_counts(docs, path)
    for row in prefix_tokens.tokens_of_first(prefix_tokens.longest_within(counts, 20), 50).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), count(whole, text))
        assert row.first_tokens == count(whole, text[:50])
        assert row.fitting_chars == max(k for k in range(len(text) + 1) if k < 300 and count(whole, text[:k]) <= 20)
    assert prefix_tokens.prefix_counts(docs.limit(0), path).collect() == []

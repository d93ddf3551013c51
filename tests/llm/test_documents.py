"""Document operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from tickband.llm import components, line_chunks, mixing, order_minhash, repeats, simhash

WORDS = "ant bee cat dog elk fox gnu hen ibis jay kite lark mole newt owl pig".split()


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


def texts() -> list[str | None]:
    """Copies, near copies, shared passages, and odd texts."""
    base, shared = sentence(1, 200), sentence(2, 60)
    near = [base.replace(base.split()[k], "zebra", 1) for k in range(3, 15, 3)]
    other = [f"{sentence(10 + k, 40)}\n{shared}\nEnd of {k}\n{sentence(30 + k, 30)}" for k in range(5)]
    return [base, base, *near, *other, None, "", "  \n", "one", "One", "ä" * 300, "ä" * 300, "ab" * 400, sentence(1, 199)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i - 5, t, f"s{i % 4}" if i % 5 else None, "x") for i, t in enumerate(texts())]
    # Columns named like the operators' own.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


def labels(n: int, linked) -> list[int]:
    found = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    found[i] = found[j] = min(found[i], found[j])
    return found


def mark(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    rows = sorted(docs.select("doc_id", "text").collect())
    marks = [mark(r.text) for r in rows]
    expected = labels(len(rows), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 4)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {r.doc_id: (m, rows[k].doc_id) for r, m, k in zip(rows, marks, expected)}


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_bit_slices_find_every_link(radius):
    pick = np.random.default_rng(radius)
    centres = pick.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << pick.integers(0, 64, (5, 40 * 9), dtype=np.uint64), axis=0)
    marks = np.concatenate([centres, np.tile(centres, 9) ^ flips])
    runs = np.sort(pick.integers(0, 4, len(marks)))
    root = simhash.link_within_runs(marks, runs, radius)
    near = (np.bitwise_count(marks[:, None] ^ marks) <= radius) & (runs[:, None] == runs)
    expected = np.arange(len(marks))
    for _ in marks:
        expected = np.array([expected[row].min() for row in near])
    assert (root == expected).all()


def test_hot_buckets_give_the_same_groups(docs, monkeypatch):
    whole = sorted(simhash.near_duplicates(docs).collect())
    monkeypatch.setattr(simhash, "HOT_ROWS", 2)
    assert sorted(simhash.near_duplicates(docs).collect()) == whole


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}


@pytest.mark.parametrize("block, part", [(4 << 20, 1_000_000), (600, 100)])
def test_repeated_strings(docs, monkeypatch, block, part):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "PART_NAMES", part)
    rows = {r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}
    seen = Counter(t[k : k + 200] for t in rows.values() for k in range(len(t) - 199))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert found.keys() == rows.keys()
    for doc, text in rows.items():
        gone = {k + j for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for j in range(200)}
        assert bytes(found[doc].kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert {i for s in found[doc].spans for i in range(s.start, s.end)} == gone
        assert all(a.end < b.start for a, b in zip(found[doc].spans, found[doc].spans[1:]))


def test_line_chunks(docs, spark):
    passage = "\n".join(sentence(k, 12) for k in range(70, 82))
    rows = [(1, f"First line\n{passage}\nlast"), (2, f"Other\nstart\n{passage}\nend"), (3, "alone\nlines"), (4, None), (5, "")]
    more = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(more).collect()}
    assert [found[k].text for k in (1, 3, 4, 5)] == [rows[0][1], "alone\nlines", None, ""]
    assert found[2].removed_lines == 12 and found[2].n_chars == len(found[2].text)
    assert found[2].text == "Other\nstart\nend"
    assert line_chunks.remove_repeated_chunks(docs).count() == docs.count()


def test_short_passages_go_in_any_surroundings(spark):
    rows, expected = [], {}
    for k in range(40):
        passage = [sentence(1000 + 10 * k + j, 12) for j in range(2 + k % 4)]
        for copy in range(3):
            # "Share" and "More" are repeated too, but never beside the same line.
            before = [f"Start {k} {copy}", "Share", f"By {k} {copy}"][3 - k // 4 % 4 :]
            after = [f"End {k} {copy}", "More", f"Bye {k} {copy}"][: (k + copy) % 4]
            doc = 40 * copy + k
            rows.append((doc, "\n".join(before + passage + after)))
            expected[doc] = "\n".join(before + (passage if copy == 0 else []) + after)
    found = line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_the_speaking_copy_of_a_repeat_does_not_depend_on_the_order_of_rows():
    names = [repeats._packed(np.array(n, dtype=np.uint64)) for n in ([3, 5, 9], [5, 7], [5, 9])]
    rows = pd.DataFrame({"part": 0, "block": [0, 1, 2], "round": 2, "names": names})
    answers = [repeats._compared(rows.iloc[list(order)]).set_index("block")["repeated"].to_dict() for order in ((0, 1, 2), (2, 0, 1), (1, 2, 0))]
    assert set(answers[0]) == {0, 1, 2}
    assert answers[0] == answers[1] == answers[2]


def test_repeats_within_a_document_and_lines_repeated_alone(spark):
    texts = ["x\nx\nx\nx\nx", "a\nb\n\nc\nd\na\nb\n\nc", "b\n\n\nd\n\n\n", "c\n\nb\n\n\ne", "a\n\nb\n\nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert found == {0: "x\nx", 1: "a\nb\n\nc\nd", 2: texts[2], 3: texts[3], 4: "a\n"}


def test_short_repeats_stay_and_a_result_can_be_cleaned_again(spark):
    passage = "\n".join(sentence(k, 12) for k in range(3))
    body = lambda name: f"void {name}() {{\n  if (x) {{\n    {name}();\n  }}\n}}"
    rows = [(1, f"{body('one')}\nFirst\n{passage}"), (2, f"{body('two')}\nSecond\n{passage}\nend")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = line_chunks.remove_repeated_chunks(docs, least_words=20)
    assert {r.doc_id: r.text for r in once.collect()} == {1: rows[0][1], 2: body("two") + "\nSecond\nend"}
    again = line_chunks.remove_repeated_chunks(once, least_words=20)
    assert again.columns == once.columns and {r.doc_id: r.removed_lines for r in again.collect()} == {1: 0, 2: 0}


def test_edit_fingerprints(docs):
    rows = sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    found = {r.doc_id: r for r in order_minhash.compare_with_edits(docs).collect()}
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert found[doc].n_chars == len(text)
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[doc].fingerprint == found[doc].edited_fingerprint) >= (text == edited)
        assert 0 <= found[doc].near_edited <= 1 and (found[doc].near_next == 1) >= (text == after)
    by_text = {(text, found[doc].fingerprint) for doc, text in rows}
    assert len(by_text) == len({text for _, text in rows})


def test_fingerprints_follow_order(spark):
    a, b = sentence(5, 300), sentence(6, 300)
    rows = [(0, a), (1, a.replace("owl", "emu", 2)), (2, " ".join(reversed(a.split()))), (3, b)]
    table = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", order_minhash.signature("text").alias("s"))
    pairs = table.alias("a").join(table.withColumnRenamed("s", "t").alias("b"), on=None, how="cross").where("a.doc_id = 0")
    near = {r[0]: r[1] for r in pairs.select("b.doc_id", order_minhash.likeness("s", "t")).collect()}
    assert near[0] == 1 and near[1] > 0.7 and near[2] < 0.1 and near[3] < 0.1


def test_mix_meets_its_targets(docs):
    sizes: dict = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").encode().split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] >= 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else {s: share * weight[s] for s in free}
        left, free = left - sum(2 * sizes[s] for s in full), free - full if full else set()
    found = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(found) == docs.count() and found and all(0 <= r.taken <= 2 * r["size"] for r in found)
    for source in order:
        own = [r for r in found if r.source == source]
        assert all(r.target == pytest.approx(target[source]) for r in own)
        assert abs(sum(r.taken for r in own) - target[source]) <= 1
    assert sorted(mixing.mix(docs.repartition(7)).collect()) == sorted(mixing.mix(docs).collect())


def test_mixed_documents_hold_the_words_taken(docs):
    taken = {r.doc_id: r.taken for r in mixing.mix(docs).collect() if r.taken}
    words: Counter = Counter()
    mixed = mixing.repeated_documents(docs)
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.encode().split())
    assert mixed.columns == docs.columns and words == taken


def test_empty_tables(docs):
    empty = docs.limit(0)
    for run in (simhash.near_duplicates, repeats.remove_repeats, line_chunks.remove_repeated_chunks, order_minhash.compare_with_edits, mixing.mix):
        assert run(empty).count() == 0

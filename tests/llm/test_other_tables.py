"""Language, tokens, packing, pages, archives and vectors: round trips, held-out accuracy, brute force."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickband.llm import arc, language_id, near_vectors, packing
from tickband.llm.jobs import stored_payloads, tokenizer_path
from tickband.llm.tokens import WordTokens


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = language_id.identify(docs, learn_from=docs["doc_id"] % 4 != 2).join(docs, "doc_id").where("doc_id % 4 = 2")
    rows = found.select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 ² _ !?", "de"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert {r.doc_id for r in language_id.keep_identified(docs).collect()} == {1, 2}
    assert language_id.identify(docs.where("lang IS NULL")).first().lang_pred == "und"
    assert language_id.identify(docs.limit(0)).count() == 0


def test_rare_languages_and_copies_in_a_sample(spark):
    rows = [(f"the cat and the dog number {k}", "en") for k in range(600)] + [("der Hund und die Katze", "de")] * 400
    rows += [(f"kissa ja koira {k}", "fi") for k in range(2)]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, lang string").repartition(3)
    model = language_id.fit(docs, max_docs=30)
    assert model.languages == ["de", "en", "fi"] and model.predict("koira ja kissa")[0] == "fi"
    assert (model.weights == language_id.fit(docs.dropDuplicates(["text"]), max_docs=30).weights).all()


def test_packed_pieces_are_the_tokens_in_order(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdeéßñ.,'7 ") for _ in range(9))
    texts = [" ".join(word() for _ in range(pick.choice([1, 40, 300, 900]))) for _ in range(60)]
    texts += [None, "", " \n", "It's <|endoftext|> x", "ΑΣ ΟΔΟΣ, x́ ́y a b\tc İx.", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    capacity = 512
    rows = packing.pack(docs, tokenizer_path(), capacity).collect()
    whole = Tokenizer.from_file(tokenizer_path())
    expected = {}
    for doc, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at : at + capacity]
            expected[doc, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= capacity
    gaps: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):  # best fit, longest first
        fit = min((g for g in gaps if g >= length), default=None)
        if fit is not None:
            gaps.remove(fit)
        gaps.append((capacity if fit is None else fit) - length)
    assert len(sequences) <= len(gaps) + 1


def test_tokens_of_every_letter_and_sign():
    signs = [c for c in map(chr, range(1, 0x2FFF)) if not "\ud800" <= c <= "\udfff"]
    texts = [t for c in signs for t in (f"A{c},", f"{c}.", f"x{c}b{c}'s")] + ["PARTİSİ, ΟΔΟΣ. Ｆｕｌｌ, K, x́."]
    tokens, whole = WordTokens(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [ids[:-1].tolist() for ids in tokens.encode(pa.array(texts))] == expected


def test_tokens_of_part_of_a_column():
    texts = pa.array(["à é", "ça va à", None, "été, là."] * 3)
    tokens = WordTokens(tokenizer_path())
    whole = [ids.tolist() for ids in tokens.encode(texts)]
    assert [ids.tolist() for ids in tokens.encode(texts.slice(5, 4))] == whole[5:9]


def archive(version: int, records: list[tuple[str, bytes]]) -> bytes:
    middle = b"" if version == 1 else b" 200 - - 0 f"
    block = b"%d 0 Somebody\nfields\n" % version
    out = b"filedesc://f 0.0.0.0 20010203040506 text/plain" + middle + b" %d\n" % len(block) + block
    for url, body in records:
        out += b"\n" + url.encode() + b" 192.0.2.7 20010203040506 text/html" + middle + b" %d\n" % len(body) + body
    return out + b"\n"


@pytest.mark.parametrize("version", [1, 2])
def test_archives_survive_conversion(spark, tmp_path, version):
    head, long = b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\n", b"\x00\xff\r\n\r\nWARC/1.1\r\n" * 20
    records = [("http://a/1", head + long), ("http://a/b c", head + long), ("http://a/2", head + b"short"), ("http://a/3", head + b"short")]
    records += [("dns:a", b"no http"), ("http://a/4", head)]
    files = [("one", archive(version, records)), ("two", archive(version, records)[:-40]), ("none", None), ("empty", b"")]
    archives = spark.createDataFrame([(*f, 1) for f in files], "path string, content binary, length int")
    folder = str(tmp_path / "warc")
    arc.write_warc(arc.convert(arc.arc_records(archives.where("path <> 'two'"))), folder)
    read = {r.headers.get("WARC-Target-URI"): r for r in arc.read_warc(spark, folder).collect()}
    assert {u: r.headers["WARC-Type"] for u, r in read.items()} == {
        None: "warcinfo", "http://a/1": "response", "http://a/b c": "revisit", "http://a/2": "response",
        "http://a/3": "response", "dns:a": "resource", "http://a/4": "response",
    }
    assert bytes(read["http://a/1"].payload) == long and read["http://a/1"].http.encode("latin-1") == head
    assert bytes(read["http://a/b c"].payload) == b"" and bytes(read["dns:a"].payload) == b"no http"
    assert read["http://a/b c"].headers["WARC-Refers-To"] == read["http://a/1"].headers["WARC-Record-ID"]
    assert read["http://a/b c"].headers["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(long).hexdigest()
    assert read["http://a/1"].headers["WARC-Date"] == "2001-02-03T04:05:06Z"
    assert arc.arc_records(archives.where("path = 'two'")).count() >= 5
    for file in (tmp_path / "warc").glob("part-*"):
        left = file.read_bytes()
        while left:  # one record in each gzip member
            member = zlib.decompressobj(31)
            text, left = member.decompress(left), member.unused_data
            assert member.eof and text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


@pytest.mark.parametrize("size", [0, 5, (16 << 20) - 1, 16 << 20, 17 << 20])
def test_a_zipped_record_ends_in_a_zero_byte(size):
    assert arc.zipped(b"x" * size)[-1] == 0 and gzip.decompress(arc.zipped(b"x" * size)) == b"x" * size


def test_damaged_payloads_show(spark):
    whole = b"a page's text"
    told = {"X-Page-Id": "1", "X-Payload-Length": "13", "WARC-Payload-Digest": "sha256:" + hashlib.sha256(whole).hexdigest()}
    # The second payload is cut short on purpose.
    rows = [(told | {"WARC-Type": "response"}, "", whole), (told | {"WARC-Type": "response", "X-Page-Id": "2"}, "", whole[:5])]
    rows += [(told | {"WARC-Type": "revisit", "X-Page-Id": "3", "X-Refers-To-Page-Id": "1"}, "", b""), ({"WARC-Type": "warcinfo"}, "", b"")]
    found = {r.page_id: r for r in stored_payloads(spark.createDataFrame(rows, arc.WARC_RECORD)).collect()}
    assert {k: r.payload_bytes for k, r in found.items()} == {1: 13, 2: 5, 3: 13}
    assert {k: r.payload_digest for k, r in found.items()} == {k: hashlib.sha256(whole[:n]).hexdigest() for k, n in ((1, 13), (2, 5), (3, 13))}


@pytest.mark.parametrize("hot", [8192, 6])
def test_near_vectors(spark, monkeypatch, hot):
    monkeypatch.setattr(near_vectors, "HOT_ROWS", hot)
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((12, 16))
    vectors = [c + pick.standard_normal(16) * s for c in centres for s in (0, 0.1, 0.15, 0.2, 0.25)]
    rows = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 3 + [(2 * vectors[0]).tolist(), vectors[0][:8].tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, n_links int")
    unit = np.array(rows[:-1]) / np.linalg.norm(rows[:-1], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in unit:
        group = np.array([group[row].min() for row in near])
    links = [*(near.sum(1) - 1), *[0] * (1 + len(odd))]
    groups = [*group, *range(len(unit), len(rows + odd))]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert found == {i: (n, g, g == i) for i, (n, g) in enumerate(zip(links, groups))}
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_close_vectors_have_close_sketches():
    pick = np.random.default_rng(6)
    a = pick.standard_normal((20_000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    aside = pick.standard_normal(a.shape)
    aside -= (aside * a).sum(1, keepdims=True) * a
    b = 0.95 * a + (1 - 0.95**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    apart = np.bitwise_count(near_vectors.sketches(a, 11) ^ near_vectors.sketches(b, 11)).sum(1)
    assert (apart <= near_vectors.sketch_radius(0.95)).mean() > 0.9999
    others = np.bitwise_count(near_vectors.sketches(a, 11) ^ near_vectors.sketches(aside, 11)).sum(1)
    assert (others <= near_vectors.sketch_radius(0.95)).mean() < 0.001


def test_partners_in_a_bucket_match_a_loop(monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 7)
    pick = np.random.default_rng(7)
    sketch = pick.integers(0, 256, (60, 16), dtype=np.uint8)
    sketch[30:45] = sketch[:15] ^ pick.choice([0, 1, 2], (15, 16)).astype(np.uint8)
    for own in (np.zeros(60, dtype=int), np.arange(60) // 20 % 2):
        expected = [any(i != j and (own.max() == 0 or own[i] != own[j]) and np.bitwise_count(sketch[i] ^ sketch[j]).sum() <= 10
                        for j in range(60)) for i in range(60)]
        assert near_vectors.has_partner(sketch, own, 10).tolist() == expected and 0 < sum(expected) < 60

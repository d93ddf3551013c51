"""Order MinHash fingerprints: text signatures that follow edit distance, in SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickband.llm.common import with_next

SLOT_BITS = 6  # a signature has 2**6 slots
K = 3  # words in a k-mer
PER_SLOT = 2  # k-mers whose order a slot remembers
PLACE_BITS = 24  # of a 64-bit item; the others hold the k-mer's hash

PLACE = (1 << PLACE_BITS) - 1


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def signature(text: str) -> Column:
    """Order MinHash signature of the text expression ``text``, an array of up to 64 ints.

    Every k-mer of words is numbered by how often it has occurred before, so repeats count. Its
    hash deals it to a slot. Each slot selects its minimal k-mers, puts them back into text order
    and hashes that tuple: a moved or changed passage changes the tuples it takes part in. The
    first 6 bits of an int are its slot's number. Slots without a k-mer are absent, as in short
    texts; the last words form shorter k-mers, so no text is without one.
    """
    slot = f"shiftrightunsigned({{}}, {64 - SLOT_BITS})"
    kmer = ", ".join(["w", *(f"get(words, i + {k})" for k in range(1, K))])
    items = f"transform(words, (w, i) -> (xxhash64({kmer}) & ~{PLACE}L) | i)"
    starts = (
        f"filter(transform(sorted, (x, i) -> if(i > 0 AND shiftright(get(sorted, i - 1), {PLACE_BITS})"
        f" = shiftright(x, {PLACE_BITS}), -1, i)), s -> s >= 0)"
    )
    numbered = (
        "flatten(transform(starts, (s, j) -> transform("
        "slice(sorted, s + 1, coalesce(get(starts, j + 1), size(sorted)) - s), (x, nth) -> "
        f"(xxhash64(shiftright(x, {PLACE_BITS}), nth) & ~{PLACE}L) | (x & {PLACE}L))))"
    )
    minimal = f"filter(ranked, (x, i) -> i < {PER_SLOT} OR {slot.format(f'get(ranked, i - {PER_SLOT})')} <> {slot.format('x')})"
    members = f"filter(slice(chosen, i + 1, {PER_SLOT}), y -> {slot.format('y')} = {slot.format('x')})"
    in_order = f"sort_array(transform({members}, y -> shiftleft(y & {PLACE}L, {64 - PLACE_BITS}) | shiftrightunsigned(y, {PLACE_BITS})))"
    hashed = f"xxhash64(transform({in_order}, y -> y & {(1 << (64 - PLACE_BITS)) - 1}L))"
    kept = f"(({hashed} & {(1 << (64 - SLOT_BITS)) - 1}L) | shiftleft({slot.format('x')}, {64 - SLOT_BITS}))"
    tuples = (
        f"filter(transform(chosen, (x, i) -> if(i > 0 AND {slot.format('get(chosen, i - 1)')} = {slot.format('x')},"
        f" null, cast(shiftright({kept}, 32) AS int))), t -> t IS NOT NULL)"
    )
    body = _let(minimal, "chosen", tuples)
    body = _let(f"sort_array({numbered})", "ranked", body)
    body = _let(starts, "starts", body)
    body = _let(f"sort_array({items})", "sorted", body)
    return F.expr(_let(f"split({text}, '[ \\\\t-\\\\r]+')", "words", body))


def likeness(a: str, b: str) -> Column:
    """Share of equal slots among those that either signature fills, from 0 to 1."""
    slots = "transform({}, t -> shiftrightunsigned(t, {}))"
    either = f"size(array_union({slots.format(a, 32 - SLOT_BITS)}, {slots.format(b, 32 - SLOT_BITS)}))"
    return F.expr(f"size(array_intersect({a}, {b})) / {either}")


def as_text(signature_column: str) -> Column:
    """The signature in lower-case hex, eight digits for each slot."""
    return F.expr(f"lower(array_join(transform({signature_column}, t -> right(concat('0000000', hex(t)), 8)), ''))")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited form of it and its neighbour, and compare them.

    The edited form of a text of n characters replaces its last ``floor(n / 2)`` by as many (or
    all) first characters of the next document by ascending ``doc_id``; the last document is
    followed by the first. Null texts count as empty. ``doc_id`` must be unique and not null;
    other columns are ignored; an empty table gives an empty table. Equal texts have equal
    fingerprints and likeness 1.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. Only half of each text moves to its neighbour's key.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("signature", signature("text")).repartition("doc_id")
    following = with_next(docs.select(F.col("doc_id").cast("long").alias("doc_id")), ["doc_id"], ring=True)
    n = F.char_length("text")
    heads = texts.join(following.select("doc_id", F.col("next.doc_id").alias("next_id")), "doc_id").select(
        "doc_id",
        "next_id",
        n.cast("long").alias("n_chars"),
        F.expr("left(text, char_length(text) - char_length(text) div 2)").alias("head"),
        "signature",
    )
    others = texts.select(
        F.col("doc_id").alias("next_id"), F.col("text").alias("other"), F.col("signature").alias("next_signature")
    )
    edited = heads.join(others, "next_id").withColumn(
        "edited", F.expr("concat(head, left(other, cast(n_chars div 2 AS int)))")
    )
    edited = edited.withColumn("edited_signature", signature("edited"))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("signature").alias("fingerprint"),
        as_text("edited_signature").alias("edited_fingerprint"),
        likeness("signature", "edited_signature").alias("near_edited"),
        likeness("signature", "next_signature").alias("near_next"),
    )

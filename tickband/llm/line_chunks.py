"""Removal of passages of several lines that repeat across documents, by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tickband.llm.common import saved, small


def line_pairs(text: str) -> list[tuple[int, int, int]]:
    """Every two lines that follow each other: the first one's number, the number behind the second, a hash.

    Blank lines are no lines of their own; those between the two belong to the pair.
    """
    lines = text.split("\n")
    full = [i for i, line in enumerate(lines) if line.strip()]
    return [(a, b + 1, xxhash.xxh64_intdigest("\n".join(lines[a : b + 1])) - (1 << 63)) for a, b in zip(full, full[1:])]


def remove_repeated_chunks(docs: DataFrame, least_words: int = 1) -> DataFrame:
    """Remove every passage of two or more lines and ``least_words`` words that occurs before, in this or another document.

    ``docs`` has ``doc_id`` and ``text``. A hash rolls over every two lines. A chunk reaches as far as
    these pairs follow each other in an earlier place too, so its ends do not depend on the lines
    around it. Earlier means a smaller doc_id or, in one document, further up without a shared
    line. A chunk is removed only after its bytes are compared with that place. The first occurrence of
    every line stays, and so does a line that is repeated alone, without its neighbours.

    Returns all columns with the new ``text`` (and ``n_chars``, if there is one) and the column
    ``removed_lines``, which replaces one of that name. Documents may end up empty but are not dropped. Null texts stay null; rows that
    repeat a doc_id count as one document. An empty table gives an empty table.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            texts = zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist())
            rows = [(doc, *pair) for doc, text in texts for pair in line_pairs(text or "")]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a", "z", "digest"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = texts.mapInArrow(listed, "doc_id long, a int, z int, digest long")
    firsts = pairs.groupBy("digest").agg(F.min(F.struct("doc_id", "a", "z")).alias("first"), F.count("*").alias("n"))
    later = (
        pairs.join(firsts.where("n > 1").select("digest", "first"), "digest")
        .where("doc_id <> first.doc_id OR a >= first.z")
        .select("doc_id", "a", "z", F.col("first.doc_id").alias("first_doc"), (F.col("first.a") - F.col("a")).alias("shift"))
    )
    passage = ["doc_id", "first_doc", "shift"]
    along = Window.partitionBy(*passage).orderBy("a")
    begins = F.coalesce(F.lag("z").over(along) <= F.col("a"), F.lit(True)).cast("int")
    chunks = saved(
        later.withColumn("begins", begins)
        .withColumn("nth", F.sum("begins").over(along))
        .groupBy(*passage, "nth")
        .agg(F.min("a").alias("a"), F.max("z").alias("z"))
        .select("doc_id", "a", "z", "first_doc", F.expr("a + shift AS first_a"), F.expr("z + shift AS first_z"))
    )
    place = ["first_doc", "first_a", "first_z"]

    def quoted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            rows = []
            for doc, text, places in zip(*(b.column(c).to_pylist() for c in ("first_doc", "text", "places"))):
                lines = text.split("\n")
                parts = ((p["first_a"], p["first_z"], "\n".join(lines[p["first_a"] : p["first_z"]])) for p in places)
                rows += [(doc, *part) for part in parts if len(part[-1].split()) >= least_words]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, [*place, "original"])

    places = chunks.groupBy("first_doc").agg(F.collect_set(F.struct("first_a", "first_z")).alias("places"))
    originals = places.join(texts.where("text IS NOT NULL").withColumnRenamed("doc_id", "first_doc"), "first_doc")
    kept = originals.mapInArrow(quoted, "first_doc long, first_a int, first_z int, original string").distinct()
    repeats = chunks.join(kept, place).groupBy("doc_id").agg(F.collect_set(F.struct("a", "z", "original")).alias("_repeats"))

    def cut(text: str | None, repeats) -> tuple[str | None, int]:
        if text is None or repeats is None:
            return text, 0
        lines = text.split("\n")
        kept_lines: list[str | None] = list(lines)
        for r in repeats:
            if "\n".join(lines[r["a"] : r["z"]]) == r["original"]:
                kept_lines[r["a"] : r["z"]] = [None] * (r["z"] - r["a"])
        left = [line for line in kept_lines if line is not None]
        return "\n".join(left), len(kept_lines) - len(left)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            found = [cut(t, r) for t, r in zip(b.column("text").to_pylist(), b.column("_repeats").to_pylist())]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int32())]
            yield pa.RecordBatch.from_arrays([b.column("row"), *columns], ["row", "text", "removed_lines"])

    marked = docs.join(repeats.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left")
    row = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row")
    schema = marked.select(row, "text").schema.add("removed_lines", IntegerType())
    out = marked.select(row, "text", "_repeats").mapInArrow(cleaned, schema)
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    out = out.select(*columns, "removed_lines")
    if "n_chars" in docs.columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("removed_lines") > 0, size).otherwise(F.col("n_chars")))
    return out

"""Near-duplicate embeddings: random-hyperplane buckets with exact cosine verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.llm.common import in_groups, saved
from tickband.llm.components import connected_components

BUCKET_ROWS = 256  # vectors in a bucket, about
GROUP_ROWS = 20_000
HOT_ROWS = 8_192
BLOCK = 1_024  # rows compared with all others at once
MISSED = 1e-4  # share of pairs right at the threshold that no table may bring together
SKETCH_BITS = 128
SPREAD = 5  # standard deviations by which a linked pair's sketches may differ in more bits than expected

USABLE = (
    "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    " AND exists(embedding, x -> x <> 0)"
)


def table_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Bits per table, so that buckets stay small, and the tables needed to miss few pairs."""
    bits = min(24, max(4, round(math.log2(max(1, rows / BUCKET_ROWS)))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def sign_codes(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """For each vector and table, the number whose bits are its sides of random hyperplanes."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits))


def sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """For each vector its sides of more random hyperplanes, as bytes."""
    planes = np.random.default_rng([seed, vectors.shape[1], SKETCH_BITS]).standard_normal((vectors.shape[1], SKETCH_BITS))
    return np.packbits(vectors @ planes > 0, axis=1)


def sketch_radius(threshold: float) -> int:
    """Bits in which the sketches of two vectors may differ if their cosine reaches the threshold."""
    share = math.acos(threshold) / math.pi
    return math.ceil(SKETCH_BITS * share + SPREAD * math.sqrt(SKETCH_BITS * share * (1 - share)))


def has_partner(sketch: np.ndarray, own: np.ndarray, radius: int) -> np.ndarray:
    """Which rows of a bucket have another one whose sketch differs in no more than ``radius`` bits.

    With two parts in ``own``, only rows of different parts meet.
    """
    words, split = np.ascontiguousarray(sketch).view(np.uint64), own.min() != own.max()
    found = np.zeros(len(words), dtype=bool)
    for at in range(0, len(words), BLOCK):
        part = slice(at, at + BLOCK)
        apart = np.zeros((len(words[part]), len(words)), dtype=np.int16)
        for word in words.T:
            apart += np.bitwise_count(word[part, None] ^ word)
        near = apart <= radius
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        if split:
            near &= own[part, None] != own
        found[part] = near.any(1)
    return found


def link_bucket(
    vectors: np.ndarray, codes: np.ndarray, nth: int, members: np.ndarray, own: np.ndarray, threshold: float, root: np.ndarray
) -> np.ndarray:
    """Link rows of a bucket of table ``nth`` whose cosine reaches the threshold.

    Returns for each row how many vectors it is linked to here, ``members`` being how many each row
    stands for, and joins the rows' groups in ``root``. Pairs that an earlier table has brought
    together are left to that table. With two parts in ``own``, only rows of different parts meet.
    """

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = np.zeros(len(vectors), dtype=np.int64)
    split = own.min() != own.max()
    for at in range(0, len(vectors), BLOCK):
        i, j = np.nonzero(vectors[at : at + BLOCK] @ vectors[at:].T >= threshold)
        i, j = i[i < j] + at, j[i < j] + at
        if split:
            i, j = i[own[i] != own[j]], j[own[i] != own[j]]
        new = ~(codes[i, :nth] == codes[j, :nth]).any(1)
        i, j = i[new], j[new]
        np.add.at(links, i, members[j])
        np.add.at(links, j, members[i])
        apart = root[i] != root[j]
        for a, b in zip(i[apart].tolist(), j[apart].tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return links


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.95, seed: int = 11) -> DataFrame:
    """Link vectors by cosine and group them: ``vec_id, n_links, component_id, kept``.

    ``rows`` has ``vec_id`` (unique, whole numbers) and ``embedding``; other columns are ignored.
    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more, ``component_id`` is
    the smallest vec_id reachable over links, and ``kept`` marks that vector. Vectors that are null,
    empty, zero, or hold null or non-finite numbers link with nothing, as do vectors of different
    length. An empty table gives an empty table.

    Equal vectors are merged first and count as often as they occur. The others meet in buckets of
    several sign-hash tables, whose number follows from the threshold. Only short sketches go through all tables; a vector
    follows to those in which it has a partner with a sketch like its own. There every pair is
    verified in double precision. Buckets over ``HOT_ROWS`` are split into pairs of parts.
    """
    vectors = rows.select(F.col("vec_id").cast("long"), "embedding")
    classes = saved(
        vectors.where(USABLE).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("members"))
    )
    count = classes.count()
    bits, tables = table_plan(count, threshold)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = b.column("embedding")
            length = values.value_lengths().to_numpy(zero_copy_only=False)
            codes, sketch = np.empty((b.num_rows, tables), dtype=np.int32), np.empty((b.num_rows, SKETCH_BITS // 8), dtype=np.uint8)
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                matrix = _matrix(values.take(pa.array(at)))
                codes[at], sketch[at] = sign_codes(matrix, bits, tables, seed), sketches(matrix, seed)
            codes = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), pa.array(codes.ravel()))
            sketch = pa.array([row.tobytes() for row in sketch], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns, codes, sketch], [*b.schema.names, "codes", "sketch"])

    kind = classes.schema["embedding"].dataType.simpleString()
    coded = classes.mapInArrow(hashed, f"embedding {kind}, first_id long, members long, codes array<int>, sketch binary")
    coded = coded.withColumn("length", F.size("embedding"))
    key, groups = ["nth", "length", "code"], max(1, count // GROUP_ROWS)
    radius = sketch_radius(threshold)

    def partners(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "code"], ignore_index=True)
        sketch, own = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(group), -1), group["own"].to_numpy()
        found = np.zeros(len(group), dtype=bool)
        for a, b in _buckets(group):
            found[a:b] = has_partner(sketch[a:b], own[a:b], radius)
        return group.loc[found, ["first_id", "nth"]]

    sketched = coded.select("first_id", "length", "sketch", F.posexplode("codes").alias("nth", "code"))
    met = in_groups(sketched, key, "first_id", HOT_ROWS, groups).groupBy("nth", "share", "part")
    wanted = met.applyInPandas(partners, "first_id long, nth int").groupBy("first_id").agg(F.collect_set("nth").alias("tables"))
    keyed = coded.drop("sketch").join(saved(wanted), "first_id").withColumn("nth", F.explode("tables")).drop("tables")
    dealt = in_groups(keyed.withColumn("code", F.col("codes")[F.col("nth")]), key, "first_id", HOT_ROWS, groups)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        root, links = np.arange(len(group)), np.zeros(len(group), dtype=np.int64)
        group = group.sort_values(["length", "code"], ignore_index=True)
        codes, own, members = np.stack(group["codes"].to_numpy()), group["own"].to_numpy(), group["members"].to_numpy()
        for a, b in _buckets(group):
            unit = np.stack(group["embedding"].iloc[a:b].to_numpy()).astype(np.float64)
            unit /= np.abs(unit).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            part = np.arange(b - a)
            links[a:b] = link_bucket(unit, codes[a:b], int(group["nth"][0]), members[a:b], own[a:b], threshold, part)
            while (part[part] != part).any():
                part = part[part]
            root[a:b] = part + a
        ids = group["first_id"].to_numpy()
        found = links > 0
        return pd.DataFrame({"a": ids[found], "b": ids[root[found]], "links": links[found]})

    links = saved(dealt.groupBy("nth", "share", "part").applyInPandas(link, "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    components = connected_components(links).withColumnRenamed("node", "first_id")
    named = classes.join(counts, "first_id", "left").join(components, "first_id", "left").select(
        "embedding",
        (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    return vectors.join(named, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def _buckets(group: pd.DataFrame) -> list[tuple[int, int]]:
    """Begin and end of each bucket with two rows or more, the rows being sorted by length and code."""
    edges = np.flatnonzero(np.diff(group["length"]) | np.diff(group["code"])) + 1
    return [(a, b) for a, b in zip([0, *edges], [*edges, len(group)]) if b - a > 1]


def _matrix(values: pa.ListArray) -> np.ndarray:
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    flat = flat.reshape(len(values), -1)
    return flat / np.abs(flat).max(1, keepdims=True)

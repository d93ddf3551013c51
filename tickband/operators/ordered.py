"""Work along a total order without one task holding it: ranges of rows side by side, with a row each for their edges."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickband.config import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """Rows dealt into sorted ranges of ``order`` (nulls first), with the number of their range in ``_block``.

    Ranges follow each other in order and hold about equally many rows. They are saved,
    as a second evaluation could deal the rows differently.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(dealt.withColumn("_block", F.spark_partition_id()))


def with_total_and_next(rows: DataFrame, order: list[str], amount: Column | None = None) -> DataFrame:
    """Each row with ``total``, the sum of ``amount`` (default: 1 a row) up to it, and ``next``, the row after it.

    ``order`` must be unique; ``next`` is a struct of its columns, null for the last row. ``amount`` may use ``next``.
    """
    amount = F.lit(1) if amount is None else amount
    blocks, key = in_blocks(rows, *order), F.struct(*order)
    along = Window.orderBy("_block")
    within = Window.partitionBy("_block").orderBy(*order)
    firsts = blocks.groupBy("_block").agg(F.min(key).alias("first"))
    firsts = firsts.select("_block", F.lead("first").over(along).alias("after"))
    followed = (
        blocks.withColumn("_next", F.lead(key).over(within))
        .join(F.broadcast(firsts), "_block")
        .withColumn("next", F.coalesce("_next", "after"))
        .withColumn("_amount", amount)
    )
    sums = followed.groupBy("_block").agg(F.sum("_amount").alias("own"))
    sums = sums.select("_block", (F.sum("own").over(along) - F.col("own")).alias("before"))
    return (
        followed.withColumn("_sum", F.sum("_amount").over(within))
        .join(F.broadcast(sums), "_block")
        .select(*rows.columns, (F.col("before") + F.col("_sum")).alias("total"), "next")
    )


class State(Protocol):
    """What a scan remembers of the rows of one group so far; plain numbers and texts in its attributes."""

    def add(self, *row: object) -> None:
        """Take in one more row."""

    def append(self, later: State) -> None:
        """Take in all rows that ``later``, which began without any, has seen after this one's."""


def scan(rows: DataFrame, group: str, order: list[str], state: type[State], values: list[str],
         report: Callable[[State, tuple], tuple | None], schema: str) -> DataFrame:
    """Walk through each group's rows in order and report what ``state`` tells about the rows up to each.

    For every row, ``report`` gets the state of the group's rows before it and the row's ``values``, adds the row to the
    state and returns an output row or None. A group that is spread over several ranges is walked through in
    all of them at once: its rows in all ranges but the last are first summed up as a state each, and these are put together.
    """
    blocks = in_blocks(rows.select(group, *order, *(v for v in values if v not in (group, *order))), group, *order)
    edges = blocks.groupBy("_block").agg(F.min(group).alias("first"), F.max(group).alias("last"))
    ahead = F.lead("first").over(Window.orderBy("_block"))
    edges = saved(edges.withColumn("split", F.col("last") == ahead))

    def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, list[tuple]]]:
        for b in batches:
            yield from zip(b.column("_block").to_pylist(), b.column(group).to_pylist(), zip(*(b.column(v).to_pylist() for v in values)))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, State] = {}
        for block, _, row in by_block(batches):
            if block not in found:
                found[block] = state()
            found[block].add(*row)
        yield pa.RecordBatch.from_pydict(
            {"_block": pa.array(found, pa.int32()), "state": pa.array([json.dumps(vars(s)) for s in found.values()], pa.string())}
        )

    def restored(text: str) -> State:
        new = state()
        vars(new).update(json.loads(text))
        return new

    split = edges.where("split").select("_block", F.col("last").alias("_last"))
    parts = blocks.join(F.broadcast(split), "_block").where(F.col(group) == F.col("_last")).drop("_last")
    ends = parts.mapInArrow(sum_up, "_block int, state string")
    # One row for each range.
    carried: dict[int, str] = {}
    before, split_before = None, False
    for row in edges.join(ends, "_block", "left").orderBy("_block").collect():
        if split_before:
            carried[row["_block"]] = json.dumps(vars(before))
        if row["split"]:
            own = restored(row["state"])
            if split_before and row["first"] == row["last"]:
                before.append(own)
            else:
                before = own
        split_before = bool(row["split"])

    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, now = None, state()
        for b in batches:
            out = []
            for block, name, row in by_block(iter([b])):
                if at != (block, name):
                    if at is None or at[0] != block:
                        now = restored(carried[block]) if block in carried else state()
                    else:
                        now = state()
                    at = block, name
                if (found := report(now, row)) is not None:
                    out.append(found)
            columns = zip(*out) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds)], kinds.names)

    return blocks.mapInArrow(walk, schema)

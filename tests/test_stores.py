"""Writers and the shared output folder: never replace a caller's folder, same rows in any layout."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tickband.config import ensure_checkpoint_dir, work_dir
from tickband.sinks.files import read_slices, replace_batch_slices, write_table
from tickband.sources.tables import DOCUMENT_SCHEMA, TICK_MESSAGE_SCHEMA


def test_outputs_go_under_the_sessions_checkpoint_folder(spark):
    base = spark.sparkContext.getCheckpointDir()
    assert base and ensure_checkpoint_dir(spark) == base
    one, two = work_dir(spark), work_dir(spark)
    assert one != two and one.startswith(base.rstrip("/")) and two.startswith(base.rstrip("/"))


def test_whole_table_writes_never_replace_a_folder(spark, tmp_path):
    target = str(tmp_path / "kept")
    write_table(spark.range(3), target)
    with pytest.raises(Exception):
        write_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


@pytest.fixture()
def tables(spark, tmp_path):
    """Made up for the test: one batch with two signals of a ticker and a tick inside its band."""
    folder = str(tmp_path / "tables")
    start = dt.datetime(2026, 3, 16, 7, 0, 0, tzinfo=dt.timezone.utc)
    ticks = [(1, 0.2, "k1,VOD,2026-03-16T07:00:00,110"), (2, 0.8, "k2,VOD,2026-03-16T07:00:00,102"),
             (3, 1.5, "k3,VOD,2026-03-16T07:00:01,90")]
    rows = [(0, off, start + dt.timedelta(seconds=s), "md", None, m) for off, s, m in ticks]
    spark.createDataFrame(rows, TICK_MESSAGE_SCHEMA).write.parquet(f"{folder}/tick_messages.parquet")
    _write_history(spark, folder, [("h1", "100"), ("h2", "102"), ("h3", "104")])
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(f"{folder}/price_documents.parquet")
    return folder


def _write_history(spark, folder, rows):
    schema = "rowkey string, PRICE_INFO struct<ticker: string, timeissued: string, price: string>"
    data = [(key, ("VOD", f"2026-03-16T06:00:0{key[1]}", price)) for key, price in rows]
    spark.createDataFrame(data, schema).write.mode("append").parquet(f"{folder}/price_history.parquet")


def _keys(spark, path, column="key"):
    return sorted(r[0] for r in spark.read.parquet(path).select(column).collect())


def test_replacing_some_batches_keeps_the_others_of_their_hour(spark, tmp_path):
    root = str(tmp_path / "slices")
    batches = lambda *rows: spark.createDataFrame(list(rows), "batch_id long, text string")
    replace_batch_slices(batches((1, "a"), (2, "b"), (3, "c"), (5000, "d")), root)
    replace_batch_slices(batches((2, "new")), root, 2, 4)
    found = lambda: sorted(map(tuple, read_slices(spark, root, batches()).collect()))
    assert found() == [(1, "a"), (2, "new"), (5000, "d")]
    replace_batch_slices(batches(), root, 4000, 6000)
    assert found() == [(1, "a"), (2, "new")]

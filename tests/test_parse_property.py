"""The message parser against the DuckDB statement of the rule, on generated messages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_frames_match, oracle
from tickband.plans import signals
from tickband.sources.tables import DOCUMENT_SCHEMA, TICK_MESSAGE_SCHEMA

# Characters that exercise splitting, trimming and number syntax; the messages are made up for the test.
FIELD = st.text(alphabet=list("0123456789.,+-eE \t") + ["﻿", "£", "N", "a", "I", "n", "f", "Q", "Z", "V"],
                max_size=12)
MESSAGE = st.one_of(st.none(), FIELD, st.lists(FIELD, min_size=1, max_size=6).map(",".join))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MESSAGE, min_size=50, max_size=200))
def test_parser_agrees_with_sql(spark, messages):
    folder = tempfile.mkdtemp(prefix="parse-", dir=os.environ.get("TMPDIR", "/tmp"))
    ts = dt.datetime(2026, 3, 16, 7, 0, 0)
    rows = [(i % 3, i, ts, "md", None, m) for i, m in enumerate(messages)]
    spark.createDataFrame(rows, TICK_MESSAGE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "tick_messages.parquet"))
    spark.createDataFrame([], "rowkey string, PRICE_INFO struct<ticker:string,timeissued:string,price:string>") \
        .write.parquet(os.path.join(folder, "price_history.parquet"))
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(os.path.join(folder, "price_documents.parquet"))
    assert_frames_match(signals.parse_ticks(spark, folder), oracle("parse_ticks", folder),
                        key=["msg_partition", "msg_offset"])

"""Signal jobs against their reference SQL on DuckDB, at two table sizes and on odd rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_frames_match, near_bound, oracle
from tickband.plans import signals as S

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_ticks(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_frames_match(S.parse_ticks(spark, d), oracle("parse_ticks", d), key=["msg_partition", "msg_offset"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_n(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_frames_match(S.latest_n(spark, d), oracle("latest_n", d), key=["rowkey"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_confidence_bands(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_frames_match(S.confidence_bands(spark, d), oracle("confidence_bands", d), key=["ticker"])


@pytest.mark.parametrize("folder", FOLDERS + ["sf01"])
def test_classify_signals(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_frames_match(
        S.classify_signals(spark, d), oracle("classify_signals", d), key=["msg_partition", "msg_offset"],
        loose=near_bound,
    )

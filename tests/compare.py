"""Comparison of Spark results with expected rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd

from tests.conftest import duck

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "tickband", "plans")


def oracle(name: str, table_dir: str) -> pd.DataFrame:
    """Run the reference SQL of a job on DuckDB over the given table folder."""
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        sql = f.read()
    return duck(table_dir).execute(sql).df()


def _cell(v):
    """Normalise one value; pandas shows a null double as NaN, so NaN compares as null."""
    if isinstance(v, dict):
        return [_cell(x) for x in v.values()]
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return [_cell(x) for x in list(v)]
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, rel: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def to_rows(df, columns) -> list[tuple]:
    pdf = df if isinstance(df, pd.DataFrame) else df.toPandas()
    pdf = pdf[list(columns)].astype(object)
    return [tuple(_cell(x) for x in rec) for rec in pdf.itertuples(index=False, name=None)]


def assert_frames_match(actual, expected, key, columns=None, rel: float = 1e-9, loose=None):
    """Rows of ``actual`` equal rows of ``expected`` matched on ``key``.

    ``loose`` is an optional predicate (actual_row, expected_row) -> bool that
    excuses a mismatch, for values that may legitimately differ.
    """
    columns = list(columns or (expected.columns if isinstance(expected, pd.DataFrame) else expected.columns))
    a = to_rows(actual, columns)
    e = to_rows(expected, columns)
    idx = [columns.index(k) for k in key]
    amap = {tuple(r[i] for i in idx): r for r in a}
    emap = {tuple(r[i] for i in idx): r for r in e}
    assert len(amap) == len(a), "duplicate keys in actual"
    assert len(emap) == len(e), "duplicate keys in expected"
    missing = set(emap) - set(amap)
    extra = set(amap) - set(emap)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, er in emap.items():
        ar = amap[k]
        if not all(_same(x, y, rel) for x, y in zip(ar, er)):
            if loose is None or not loose(dict(zip(columns, ar)), dict(zip(columns, er))):
                bad.append((ar, er))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def near_bound(a: dict, e: dict, rel: float = 1e-9) -> bool:
    """Signals may differ when the price is within ``rel`` of a bound."""
    price = e["price"]
    for b in ("lower", "upper"):
        v = e.get(b)
        if v is not None and math.isclose(price, v, rel_tol=rel):
            return True
    return False

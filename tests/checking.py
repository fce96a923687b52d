"""Compares a job's result with a reference SQL statement run in DuckDB.

Used by the test-suite: the raw Parquet tables are registered as DuckDB views
under their table names, the SQL runs there, and both results are compared
row by row on the key columns, with a relative tolerance for doubles.
"""

from __future__ import annotations

import glob
import math
import os
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, str)) and not hasattr(v, "__len__"):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or hasattr(a, "__len__") and not isinstance(a, str):
        a_l, b_l = list(a), list(b)
        return len(a_l) == len(b_l) and all(_close(x, y, rel, abs_tol) for x, y in zip(a_l, b_l))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare_with_sql(
    df: DataFrame,
    sql: str,
    data_dir: str,
    keys: Sequence[str],
    rel: float = 1e-9,
    abs_tol: float = 1e-12,
    max_report: int = 5,
) -> list[str]:
    """Returns a list of differences (empty when the results agree)."""
    got = df.toPandas()
    want = duckdb_result(sql, data_dir)
    problems: list[str] = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    key_list = list(keys)
    if key_list:
        g = {}
        for r in got.itertuples(index=False):
            g[tuple(str(_norm(getattr(r, k))) for k in key_list)] = r
        w = {}
        for r in want.itertuples(index=False):
            w[tuple(str(_norm(getattr(r, k))) for k in key_list)] = r
        if len(g) != len(got):
            problems.append(f"duplicate keys in result: {len(got) - len(g)}")
        missing = [k for k in w if k not in g]
        extra = [k for k in g if k not in w]
        if missing:
            problems.append(f"{len(missing)} keys missing, e.g. {missing[:max_report]}")
        if extra:
            problems.append(f"{len(extra)} extra keys, e.g. {extra[:max_report]}")
        n_bad = 0
        for k, rw in w.items():
            rg = g.get(k)
            if rg is None:
                continue
            for c in got.columns:
                if not _close(getattr(rg, c), getattr(rw, c), rel, abs_tol):
                    n_bad += 1
                    if n_bad <= max_report:
                        problems.append(f"key {k} column {c}: {getattr(rg, c)!r} vs {getattr(rw, c)!r}")
        if n_bad > max_report:
            problems.append(f"... {n_bad} differing values in all")
    else:
        order = lambda df: sorted(df.itertuples(index=False), key=lambda r: tuple(str(_norm(v)) for v in r))
        for rg, rw in zip(order(got), order(want)):
            for c, a, b in zip(got.columns, rg, rw):
                if not _close(a, b, rel, abs_tol):
                    problems.append(f"column {c}: {a!r} vs {b!r}")
    return problems

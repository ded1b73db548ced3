"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["meter_readings", "meters", "legacy_load_lines", "score_runs",
               "tuning_trials", "training_runs"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _close(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (datetime.date, datetime.datetime)) or isinstance(b, (datetime.date, datetime.datetime)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(spark_df, columns):
    return [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]


def assert_matches(spark_df, base_dir: str, sql: str, keys: list[str], tol: float = 1e-9):
    columns = spark_df.columns
    got = rows_of(spark_df, columns)
    con = duck(base_dir)
    ref = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in ref.columns]
    assert not missing, f"oracle lacks columns {missing}"
    exp = [tuple(_norm(x) for x in row) for row in ref[columns].itertuples(index=False, name=None)]
    assert len(got) == len(exp), f"row count {len(got)} != oracle {len(exp)}"
    idx = [columns.index(k) for k in keys]

    def key(row):
        return tuple((0, "") if _norm(row[i]) is None else (1, _norm(row[i])) for i in idx)

    got_s = sorted(got, key=key)
    exp_s = sorted(exp, key=key)
    for g, e in zip(got_s, exp_s):
        for c, a, b in zip(columns, g, e):
            assert _close(a, b, tol), f"column {c}: spark {a!r} != oracle {b!r} in row {g}"

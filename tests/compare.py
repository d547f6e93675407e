"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["methane_feed", "temperature_feed", "synced_methane_feed", "synced_temperature_feed", "sensor_files",
          "status_feed", "average_feed", "station_state"]
WRITE_TIME_COLUMNS = {"update_timestamp"}


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Plain Python values; NaN, NaT and None all mean null."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False, name=None)]


def _key(row):
    def one(v):
        if v is None:
            return (0, 0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(v, 6) if isinstance(v, float) else v, "")
        return (2, 0, str(v))
    return tuple(one(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(sdf, cols):
    pdf = sdf.select(*cols).toPandas()
    return rows_of(pdf, cols)


def duck_rows(con, sql, cols):
    pdf = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").df()
    return rows_of(pdf, cols)


def assert_same(sdf, con, sql, key=None, ignore=WRITE_TIME_COLUMNS):
    """Spark rows equal DuckDB rows as multisets (floats to 1e-9 relative)."""
    cols = [c for c in sdf.columns if c not in ignore]
    left = sorted(spark_rows(sdf, cols), key=_key)
    right = sorted(duck_rows(con, sql, cols), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(left)

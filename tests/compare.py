"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat() if not hasattr(v, "hour") else v.replace(tzinfo=None).isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x if not (isinstance(x, float) and math.isnan(x)) else None) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns=list(columns))
    return rows_of(pdf, columns)


def assert_same(df, sql: str, tables_dir: str, columns=None, rel_tol: float = 1e-9):
    columns = list(columns or df.columns)
    expected = duckdb_frame(sql, tables_dir)
    got = spark_rows(df, columns)
    exp = rows_of(expected, columns)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} duckdb {len(exp)}"
    for g, e in zip(got, exp):
        for col, a, b in zip(columns, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (col, g, e)
            else:
                assert _loose(a) == _loose(b), (col, g, e)


def _loose(v):
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return str(v) if v is not None and not isinstance(v, (int, float, tuple)) else v

"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["log_lines", "feed_posts", "stop_words"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return int(pd.Timestamp(v).tz_localize("UTC").value // 1000)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm_value(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    return [tuple(_norm_value(x) for x in r) for r in res.fetchall()]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _frame(pdf: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in pdf.columns:
        col = pdf[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            ts = col.dt.tz_localize("UTC") if col.dt.tz is None else col.dt.tz_convert("UTC")
            out[c] = pd.array([None if pd.isna(x) else int(x.value // 1000) for x in ts], dtype="Int64")
        elif col.dtype == object:
            values = [_norm_value(x) for x in col]
            if values and all(isinstance(x, int) and not isinstance(x, bool) for x in values if x is not None):
                out[c] = pd.array(values, dtype="Int64")
            else:
                out[c] = pd.Series([repr(x) if x is not None else None for x in values], dtype=object)
        elif pd.api.types.is_float_dtype(col):
            out[c] = col.round(6)
        elif pd.api.types.is_bool_dtype(col):
            out[c] = col.astype("boolean")
        else:
            out[c] = col.astype("Int64") if pd.api.types.is_integer_dtype(col) else col
    f = pd.DataFrame(out)
    f.columns = range(f.shape[1])
    return f.sort_values(list(f.columns), na_position="first").reset_index(drop=True)


def compare_fast(spark_df, con, sql: str) -> tuple[bool, str]:
    """Compare as sorted pandas frames (Arrow transfer); for large results."""
    a = _frame(spark_df.toPandas())
    b = _frame(con.execute(sql).df())
    if a.shape != b.shape:
        return False, f"spark {a.shape}, duckdb {b.shape}"
    a2, b2 = a.astype(object).where(a.notna(), None), b.astype(object).where(b.notna(), None)
    diff = [(i) for i in range(a.shape[0]) if list(a2.iloc[i]) != list(b2.iloc[i])][:3] if not a2.equals(b2) else []
    if not diff and a2.equals(b2):
        return True, f"{a.shape[0]} rows equal"
    if not diff:
        return True, f"{a.shape[0]} rows equal"
    return False, f"{a.shape[0]} rows; first differences spark={[list(a2.iloc[i]) for i in diff]} duckdb={[list(b2.iloc[i]) for i in diff]}"


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    a = sorted(spark_rows(spark_df), key=sort_key)
    b = sorted(duck_rows(con, sql), key=sort_key)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"

"""Comparing a Spark result with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ["products_raw", "listing_pages", "listing_export", "price_corrections", "changes_log", "etl_runs",
          "snapshot_markers"]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.map(lambda x: x if pd.isna(x) else float(f"{x:.10g}"))
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64")
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda x: x.astype(str)).reset_index(drop=True)


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    pdf = pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            pdf[f.name] = pd.to_datetime(pdf[f.name])
    return pdf


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_frame(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _normalise(got), _normalise(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    mismatch = [(i, ra, rb) for i, (ra, rb) in enumerate(zip(a.values.tolist(), b.values.tolist())) if ra != rb]
    assert not mismatch, f"{len(mismatch)} rows differ, first: {mismatch[0]}"

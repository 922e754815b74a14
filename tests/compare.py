"""Compare a Spark result with a DuckDB result as multisets of rows, floats within a tolerance."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["metric_points", "planted_breaks", "breaks_archive", "customer_csv_lines", "order_csv_lines",
          "gen_settings", "task_runs"]


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, pd.Timestamp):
        return ("t", v.tz_localize(None) if v.tzinfo else v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("v", v)


def _key(row):
    return tuple((k[0], str(k[1:])) if k[0] != "f" else ("f", f"{k[1]:.6g}") for k in row)


def rows_of(pdf):
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (v is pd.NaT or (not isinstance(v, float) and pd.isna(v))) else v)
                         for v in rec))
    return out


def same_multiset(a, b, rel=1e-9):
    ra, rb = sorted(rows_of(a), key=_key), sorted(rows_of(b), key=_key)
    if len(ra) != len(rb):
        return False, f"{len(ra)} rows against {len(rb)}"
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if u[0] == "f" and v[0] == "f":
                if not math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif u[0] == "f" or v[0] == "f":
                if not (u[0] in ("f", "v") and v[0] in ("f", "v") and math.isclose(float(u[1]), float(v[1]))):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""

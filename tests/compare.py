"""Compare a Spark DataFrame with a DuckDB query over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("access_log", "feed_lines", "query_events", "metric_dumps", "metric_lines", "socket_chunks", "landed_files")


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _value(x):
    if isinstance(x, float):
        return "NaN" if math.isnan(x) else float(f"{x:.10g}")
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, dict):
        return tuple(sorted(x.items()))
    if isinstance(x, list) and x and isinstance(x[0], tuple):
        return tuple(sorted(x))
    return x


def rows(table) -> tuple[list[str], list[tuple]]:
    if hasattr(table, "read_all"):
        table = table.read_all()
    cols = table.column_names
    data = [table.column(c).to_pylist() for c in cols]
    out = [tuple(_value(v) for v in r) for r in zip(*data)]
    return cols, sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str) -> int:
    s_cols, s_rows = rows(spark_df.toArrow())
    d_cols, d_rows = rows(con.sql(sql).arrow())
    assert s_cols == d_cols
    if s_rows != d_rows:
        only_s = set(s_rows) - set(d_rows)
        only_d = set(d_rows) - set(s_rows)
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; spark only {list(only_s)[:3]}; "
                             f"sql only {list(only_d)[:3]}")
    return len(s_rows)

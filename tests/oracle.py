"""Run the DuckDB statements of ``sunlit.plans.sql`` and compare with Spark."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("readings", "payloads", "metric_rows", "dead_letters")


def run_sql(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if isinstance(value, pd.Timestamp):
        return (value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value).to_pydatetime()
    if hasattr(value, "isoformat") and hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    import datetime as dt

    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same(a, b, tol: float = 1e-9) -> bool:
    import datetime as dt

    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) and isinstance(b, dt.date):
        return (a.date() if isinstance(a, dt.datetime) else a) == (b.date() if isinstance(b, dt.datetime) else b)
    numbers = (int, float)
    if isinstance(a, numbers) and isinstance(b, numbers) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, oracle: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(oracle.columns), (columns, list(oracle.columns))
    g, o = rows_of(got, columns), rows_of(oracle, columns)
    assert len(g) == len(o), (len(g), len(o))
    bad = [(x, y) for x, y in zip(g, o) if not all(same(p, q) for p, q in zip(x, y))]
    assert not bad, bad[:3]

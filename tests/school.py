"""Small tables, table folders and row comparison for the tests of the school jobs."""

import datetime as dt
import decimal
import os

import duckdb

from classbook.sources.tables import SCHEMAS, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(base, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def norm_rows(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, columns):
    return norm_rows(tuple(r) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return norm_rows(con.sql(f"SELECT {cols} FROM rel").fetchall())


def assert_same_rows(df, con, sql):
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = sorted(got_set - want_set, key=repr)[:5]
        missing = sorted(want_set - got_set, key=repr)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")


def tiny_tables(spark, **rows):
    """A Tables object over small in-memory frames; tables not given are empty with their declared schema."""
    from classbook.sources.tables import Tables

    frames = {}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, None, frames)


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(text):
    return dt.date.fromisoformat(text)


def user(uid, role, username=None, first="F", last="L", active=True, country="GB"):
    return (uid, username or f"u{uid}", first, last, role, active, country)


def request(rid, route, body, actor=1, at="2026-12-14 10:00:00"):
    return (rid, route, actor, ts(at), body)

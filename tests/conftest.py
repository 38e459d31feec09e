"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["fixtures", "match_events", "odds_feed", "players", "teams", "style_tags", "competitions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pitchspark.session import build_session

    s = build_session("local[4]", shuffle_partitions=8, app_name="pitchspark-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf(data_dir):
    return duck(data_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck(odd_dir)


def _norm(v, digits):
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NaT or v is pd.NA:
            return None
    except ImportError:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(pdf, digits):
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if hasattr(v, "isoformat"):
                v = str(v)[:19].replace("T", " ")
                if v.endswith(" 00:00:00"):
                    v = v[:10]
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return cols, sorted(out, key=_sort_key)


def assert_frames_match(spark_df, con, sql, digits=6, rel=1e-6):
    """Spark result equals the DuckDB statement: same columns, same rows."""
    sp = spark_df.toPandas()
    dd = con.execute(sql).df()
    assert list(sp.columns) == list(dd.columns), (list(sp.columns), list(dd.columns))
    assert len(sp) == len(dd), (len(sp), len(dd))
    _, a = rows_of(sp, digits)
    _, b = rows_of(dd, digits)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=10 ** (-digits + 1)), (ra, rb)
            elif isinstance(va, (int, float)) and isinstance(vb, (int, float)) and not isinstance(va, bool):
                assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=10 ** (-digits + 1)), (ra, rb)
            else:
                assert va == vb, (ra, rb)

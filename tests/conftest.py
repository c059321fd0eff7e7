import math
import os
import tempfile

import pandas as pd
import pytest

from clickscope.session import build_session

TABLES = ["impressions", "impressions_test", "score_runs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, app_name="clickscope-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clickscope-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") or len(text) == 10 else text
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, rel=1e-9):
    """Compare a Spark result with a DuckDB result as multisets of rows."""
    columns = spark_df.columns
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = rows_of(duck_pdf.astype(object).where(duck_pdf.notna(), None), columns)

    def key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)

    got.sort(key=key)
    want.sort(key=key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)

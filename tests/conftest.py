import os
import tempfile
from decimal import Decimal

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from fundtrace.session import build_session

    scratch = tempfile.mkdtemp(prefix="fundtrace-test-")
    extra = {"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")}
    s = build_session("local[4]", "fundtrace-tests", 4, extra)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df_or_rows, columns=None):
    """Rows as sorted tuples with numbers normalised for comparison."""
    if hasattr(df_or_rows, "collect"):
        rows = [tuple(r) for r in df_or_rows.collect()]
    else:
        rows = [tuple(r) for r in df_or_rows]
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duckdb_rows(base_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    a = rows_of(actual)
    e = rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert abs(x - y) <= max(abs_tol, rel * max(abs(x), abs(y))), (ra, re_)
            else:
                assert x == y, (ra, re_)

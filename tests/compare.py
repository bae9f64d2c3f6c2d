"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["feature_points", "raster_grids", "raster_cells", "run_files", "run_log_lines",
          "sheet_lines"]

SPARK_TO_DUCK = {
    "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "boolean": "BOOLEAN",
    "int": "INTEGER", "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return "0"
        return f"{v:.{digits}g}"
    if isinstance(v, int):
        return f"{float(v):.{digits}g}" if abs(v) > 2 ** 53 else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def canonical_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in r) for r in rows)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    try:
        fa, fb = float(a), float(b)
    except (TypeError, ValueError):
        return False
    return math.isclose(fa, fb, rel_tol=1e-8, abs_tol=1e-12)


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match leftover rows that differ only in the last digits of floating values."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, cand in enumerate(right):
            if _close(row, cand):
                right.pop(i)
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same(spark_df, con, sql: str, digits: int = 9, check_types: bool = True) -> None:
    """Same columns (names and types) and the same multiset of rows."""
    rel = con.sql(sql)
    duck_cols = rel.columns
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols], \
        (spark_df.columns, duck_cols)
    if check_types:
        duck_types = [str(t) for t in rel.types]
        for (name, st), dtype in zip(spark_df.dtypes, duck_types):
            want = SPARK_TO_DUCK.get(st)
            if want is not None:
                assert dtype == want, f"{name}: spark {st} vs duckdb {dtype}"
    expected_rows = rel.fetchall()
    got_rows = [tuple(r) for r in spark_df.collect()]
    expected = canonical_rows(expected_rows, digits)
    got = canonical_rows(got_rows, digits)
    missing = expected - got
    extra = got - expected
    if missing or extra:
        missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")

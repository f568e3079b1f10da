"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
from decimal import Decimal



def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same(spark_df, duck_con, sql, rel=1e-9, abs_=1e-9, ignore=()):
    """Rows of ``spark_df`` equal the rows of ``sql`` (multiset; floats within tolerance)."""
    columns = [c for c in spark_df.columns if c not in ignore]
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    rel_ = duck_con.sql(sql)
    names = list(rel_.columns)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    ref = rows_of([dict(zip(names, r)) for r in rel_.fetchall()], columns)
    assert len(got) == len(ref), (len(got), len(ref))
    got.sort(key=_sort_key)
    ref.sort(key=_sort_key)
    for g, r in zip(got, ref):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, r)), (g, r)


def rows_by_key(frame, n_key):
    """Rows by their first ``n_key`` values: the other values as a tuple."""
    found = {tuple(r[:n_key]): tuple(r[n_key:]) for r in frame.collect()}
    assert len(found) == frame.count()
    return found

"""Row-multiset comparison of a Spark result with a DuckDB one."""

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows, name=""):
    a = normalized([tuple(r) for r in spark_rows])
    b = normalized(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{name}: {len(a)} spark rows vs {len(b)} duckdb rows; "
            f"only in spark {only_spark}; only in duckdb {only_duck}")

"""Marts and metrics built by Spark against their reference SQL run by DuckDB on the same inputs."""

import math
import os
import tempfile

import duckdb
import pytest

from fieldspark.plans.sql import statement
from fieldspark.plans.warehouse import warehouse


@pytest.fixture(scope="module")
def built(spark, data_dir):
    w = warehouse(spark, os.path.join(data_dir, "sf0.001"))
    out = tempfile.mkdtemp(prefix="fieldspark-oracle-")
    frames = {
        "fact_service_case": w.fact_service_case_full, "dim_site": w.dim_site,
        "fact_service_order": w.fact_service_order_full, "fact_service_cost": w.fact_service_cost,
        "service_orders": w.staged("service_orders"),
    }
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in frames.items():
        path = os.path.join(out, name)
        df.write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return w, con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    try:
        return float(v) if v.__class__.__name__ == "Decimal" else v
    except (TypeError, ValueError):
        return v


def _same(spark_rows, sql_rows, key_len):
    got = {tuple(_norm(x) for x in r[:key_len]): [_norm(x) for x in r[key_len:]] for r in spark_rows}
    want = {tuple(_norm(x) for x in r[:key_len]): [_norm(x) for x in r[key_len:]] for r in sql_rows}
    assert got.keys() == want.keys()
    for k in got:
        for a, b in zip(got[k], want[k]):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (k, a, b)
            else:
                assert a == b, (k, a, b)


def test_first_time_fix(built):
    w, con = built
    _same(w.first_time_fix.collect(), con.execute(statement("first_time_fix")).fetchall(), 1)


def test_repeat_failure(built):
    w, con = built
    _same(w.repeat_failure.collect(), con.execute(statement("repeat_failure")).fetchall(), 1)


def test_asset_downtime(built):
    w, con = built
    _same(w.asset_downtime.collect(), con.execute(statement("asset_downtime")).fetchall(), 1)

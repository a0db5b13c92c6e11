"""Each report against its reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from kpimart.plans import ferry, quality, streams
from kpimart.plans.quality_sql import QUALITY_SQL

REPORTS = {n: next(getattr(m, n) for m in (quality, streams, ferry) if hasattr(m, n)) for n in QUALITY_SQL}
SETS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module", params=SETS)
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    con = duckdb.connect()
    for t in ("vehicle_availability", "vehicle_utilization", "ferry_tickets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = REPORTS[name](spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    cur = con.execute(QUALITY_SQL[name])
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
    assert df.columns == [c[0] for c in cur.description]
    assert got == want

"""Distributed order statistics against a brute-force computation."""

import random
import statistics

import pytest

from kpimart.operators.ordering import dense_key, exact_median


@pytest.mark.parametrize("n", [1, 2, 3, 4, 101, 1000])
def test_exact_median_matches_brute_force(spark, n):
    rng = random.Random(n)
    values = [rng.choice([0, 1, 2, 5, 10, 10, 10, 7229, rng.randint(0, 500)]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v bigint")
    row = exact_median(df, "v", max_alias="mx", partitions=7).first()
    assert row["median"] == statistics.median(values)
    assert row["mx"] == max(values)


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (5,), (10,)], "v bigint")
    assert exact_median(df, "v").first()["median"] == 3.5


def test_exact_median_empty_gives_null(spark):
    df = spark.createDataFrame([(None,)], "v bigint")
    assert exact_median(df, "v").first()["median"] is None


def test_grouped_median(spark):
    rows = [("a", v) for v in (1, 2, 3)] + [("b", v) for v in (4, 8)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    out = {r.g: r["median"] for r in exact_median(df, "v", ["g"], partitions=3).collect()}
    assert out == {"a": 2.0, "b": 6.0}


def test_dense_key_is_gapless_and_ordered(spark):
    names = [f"N{i:04d}" for i in range(500)]
    random.Random(1).shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = dense_key(df, ["name"], "k", partitions=9).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(1, 501))
    assert [r.name for r in rows] == sorted(names)

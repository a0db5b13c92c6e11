import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = str(Path(__file__).resolve().parents[1])
sys.path.insert(0, ROOT)

from kpimart.operators import dimensions, joins
from tests.fixtures import ferry_rows, frames

# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kpimart-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kpimart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="kpimart-case-")


@pytest.fixture(scope="session")
def model(spark):
    """Availability, utilization, the joined vehicle rows and the class targets."""
    a, u = frames(spark)
    return a, u, joins.vehicle_rows(a, u), dimensions.class_targets(spark)


@pytest.fixture
def few_years(spark):
    """2018 is missing; 2015 and 2026 are incomplete years."""
    at = [(2015, 7, 50, 1), (2016, 7, 100, 90), (2017, 1, 150, 160), (2019, 7, 300, 10), (2020, 7, 60, 70), (2026, 1, 40, 2)]
    return ferry_rows(spark, *[(dt.datetime(y, m, 6, 9, 20), s, r, "A") for y, m, s, r in at], (None, 7, 8, "B"))

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from itertools import count
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from onemark import Register, build_session
from onemark.cli.reports import QUERIES
from tests.messy import make_messy_tables
from tests.tables import write_tables

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start in a temp directory so that workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Map dataset names to the directories of a realistic, an adversarial and an empty register."""
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "messy": write_tables(
            tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def results(request, spark, datasets):
    """Return a function that looks up a query's cached columns and rows for a dataset.

    Small jobs leave most cores idle, so the queries for all selected tests parametrized by
    `query` and `dataset` are run concurrently up front, once each.
    """

    def run_query(query, dataset):
        df = QUERIES[query](spark, datasets[dataset])
        return df.columns, df.collect()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    cases = {
        (p["query"], p["dataset"])
        for p in test_params
        if {"query", "dataset"} <= p.keys()
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            pair: pool.submit(run_query, *pair) for pair in sorted(cases, reverse=True)
        }
    return lambda query, dataset: futures[query, dataset].result()


@pytest.fixture
def rows(results, query, dataset):
    """Return the result rows for the test's `query` and `dataset`."""
    return results(query, dataset)[1]


@pytest.fixture
def register(spark, tmp_path):
    """Return a factory that builds a register from rows per table, with its own output directory."""
    counter = count()

    def build_register(points=(), occupations=(), **tables):
        base_dir = tmp_path / f"register{next(counter)}"
        tables = {"bases_history": points, "occupations_history": occupations, **tables}
        return Register.open(
            spark, write_tables(base_dir / "in", **tables), str(base_dir / "out")
        )

    return build_register


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

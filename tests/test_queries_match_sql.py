"""Tests that every query with a SQL equivalent returns the same rows as its SQL statement."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from studyloom.queries import catalog
from studyloom.queries.statements import build_sql_statement, list_sql_queries
from tests.support import LARGE_DATA_CONF, assert_same_rows, get_physical_plan, run_sql

# Spark session configuration used to query each dataset.
CONF_BY_DATASET = {"programme_dir": {}, "awkward_dir": LARGE_DATA_CONF, "empty_dir": {}}


def assert_scalable_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Validate each plan before a write or checkpoint, since downstream plans show only a scan."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_checkpoint = dataframe_cls.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: assert_scalable_plan(df) or original_write(df)),
        )
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: assert_scalable_plan(df) or original_checkpoint(df),
        )
        yield


@pytest.fixture(scope="module")
def results(request, spark, checked_writes):
    """Yield a future per selected test case, run concurrently since one query leaves cores idle."""
    sessions = {dataset: spark.newSession() for dataset in CONF_BY_DATASET}
    for dataset, session in sessions.items():
        for key, value in CONF_BY_DATASET[dataset].items():
            session.conf.set(key, value)

    def run_query(name, session, data_dir):
        result = catalog()[name](session, data_dir)
        assert_scalable_plan(result)
        return result.columns, result.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, dataset): pool.submit(
            run_query, name, sessions[dataset], request.getfixturevalue(dataset)
        )
        for name, dataset in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("tables", CONF_BY_DATASET)
def test_query_matches_its_sql(request, results, name, tables):
    columns, rows = results[name, tables].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), build_sql_statement(name)
    )
    assert expected_rows or tables == "empty_dir"
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)

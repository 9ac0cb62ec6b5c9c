"""Test each job against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from footfall.plans.catalog import discover_jobs
from footfall.plans.sql import has_sql, load_sql
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    data_dir,
    get_physical_plan,
    settings,
    write_tables,
)

JOBS = discover_jobs()
SESSION_SETTINGS = {
    "sample": {},
    "awkward": {
        **LARGE_INPUT_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty": {},
}


def compare(session: SparkSession, name: str, tables: str, folder: str) -> None:
    with settings(session, SESSION_SETTINGS[tables]):
        result_df = JOBS[name](session, folder)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        assert_matches_sql(result_df, folder, load_sql(name))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": data_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single small job leaves cores idle."""
    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, tables): pool.submit(
                compare, spark.newSession(), name, tables, folders[tables]
            )
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_SETTINGS)
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", [name for name in JOBS if not has_sql(name)])
def test_job_without_reference_sql_handles_empty_tables(spark, folders, name):
    rows = JOBS[name](spark, folders["empty"]).collect()
    if name == "identity_layer_tests":
        assert {row.status for row in rows} == {"pass"}
    else:
        assert rows == []

"""Tests that each job with a SQL spec matches that spec on sample and edge-case data."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from careledger.jobs import JOBS
from careledger.specs import spec_files, render_spec_sql
from tests.awkward import generate_edge_case_tables
from tests.building import write_data_folder
from tests.comparing import assert_same_rows, run_sql

# Load jobs generate their own surrogate keys, so their SQL specs cover every column except id.
INSERTED_ROWS_SPECS = {
    "load_reference_tables": "new_catalogue_rows",
    "load_facilities": "new_facilities",
    "load_rules": "new_rules",
    "load_roster": "new_roster",
    "load_claims": "new_claims",
    "stream_load_claims": "new_claims",
}
JOBS_WITH_SPECS = [
    name for name in JOBS if name in spec_files() or name in INSERTED_ROWS_SPECS
]
MAX_CONCURRENT_JOBS = 6


def compare(name: str, spark, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    expected = run_sql(data_dir, render_spec_sql(INSERTED_ROWS_SPECS.get(name, name)))
    assert expected.num_rows > 0
    assert_same_rows(
        result_df.drop("id") if name in INSERTED_ROWS_SPECS else result_df, expected
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single job leaves most cores idle."""
    edge_case_dir = write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )
    # Use a separate session per dataset because both register views under the same names.
    datasets = {"awkward": (spark.newSession(), edge_case_dir)}
    if "TEST_DATA_DIR" in os.environ:
        datasets["sample"] = spark, request.getfixturevalue("sample_dir")
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in test_items
    ]
    selected_cases = [
        (job, dataset) for job, dataset in selected_cases if dataset in datasets
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (job, dataset): pool.submit(compare, job, *datasets[dataset])
        for job, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("job", JOBS_WITH_SPECS)
def test_job_output_matches_sql_spec(request, comparisons, job, data):
    if data == "sample":
        request.getfixturevalue("sample_dir")
    comparisons[job, data].result()

"""Test that every job with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from duewatch import plans
from duewatch.plans.definitions import SQL_FILES, render_sql_definition
from duewatch.sources.schemas import MODEL_TREES
from tests.books import make_random_trees, write_tables
from tests.support import assert_same_rows, run_sql, get_sample_data_dir

JOBS = [name for name in plans.__all__ if name in SQL_FILES]


@pytest.fixture(scope="module")
def folders(book, tmp_path_factory) -> dict[str, str]:
    model_only = {MODEL_TREES: make_random_trees(random.Random(1))}
    empty_data_dir = write_tables(tmp_path_factory.mktemp("empty"), model_only)
    return {
        "sample": get_sample_data_dir("sf0.001"),
        "awkward": book,
        "empty": empty_data_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit all selected cases to a thread pool, since a single case leaves most cores idle."""

    def run_job(job: str, dataset: str):
        return getattr(plans, job)(spark, folders[dataset]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["job"], item.callspec.params["data"]) for item in selected
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_definition(results, folders, job, data):
    expected = run_sql(folders[data], render_sql_definition(job))
    assert expected.num_rows or data != "awkward"
    assert_same_rows(results[job, data].result(), expected)

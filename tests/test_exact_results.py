"""Compare every job whose result can be expressed in SQL against its reference query."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablevec.cli import discover_jobs
from tests.fakes import FakeStore, code_point_model
from tests.support import assert_same_rows, collect_dicts, run_sql


def get_reference_sql(job):
    package = job.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), job.__name__.upper(), None
    )


JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future per selected case. Jobs mostly wait on small tables, so run them concurrently."""

    def run_job(name, warehouse_dir, store_dir):
        dependencies = {
            "connect": FakeStore(store_dir).connect,
            "model": code_point_model,
        }
        accepted_params = (
            dependencies.keys() & inspect.signature(JOBS[name]).parameters.keys()
        )
        return collect_dicts(
            JOBS[name](
                spark,
                warehouse_dir,
                **{key: dependencies[key] for key in accepted_params},
            )
        )

    stores_dir = tmp_path_factory.mktemp("stores")
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, tables): pool.submit(
                run_job,
                name,
                request.getfixturevalue(tables),
                stores_dir / f"{name}-{tables}",
            )
            for name, tables in cases
        }


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_its_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), get_reference_sql(JOBS[name]))
    assert expected or tables == "empty"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "other",
    [
        [],
        [{"id": "1", "x": 1.0, "v": [1.0]}] * 2,
        [{"id": "1 ", "x": 1.0, "v": [1.0]}],
        [{"id": "1", "x": 1.000001, "v": [1.0]}],
        [{"id": "1", "x": None, "v": [1.0]}],
        [{"id": "1", "x": 1.0, "v": [1.0, 0.0]}],
        [{"id": "1", "y": 1.0, "v": [1.0]}],
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"id": "1", "x": 1.0, "v": [1.0]}], other)

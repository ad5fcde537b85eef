"""Check that every command that persists output can be rerun with the same output directory."""

import inspect

import pytest

from cotejo.cli import get_audit_commands
from tests.expected import assert_same_rows
from tests.side_by_side import side_by_side

JOBS = {
    name: job
    for name, job in get_audit_commands().items()
    if "out_dir" in inspect.signature(job).parameters
}


@pytest.fixture(scope="module")
def results(request, spark, awkward, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("reruns")

    def run_twice(job_name: str) -> list:
        return [
            JOBS[job_name](spark, awkward.data_dir, str(base_dir / job_name)).toArrow()
            for _ in range(2)
        ]

    with side_by_side(request, run_twice) as futures:
        yield futures


@pytest.mark.parametrize("case", JOBS)
def test_job_is_idempotent(case, results, request):
    first_result, second_result = results[request.node.nodeid].result()
    assert first_result.num_rows > 0
    assert_same_rows(second_result, first_result)

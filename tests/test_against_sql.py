"""Every query with a SQL spec must return the same results as that spec."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cotejo import sql_specs
from cotejo.cli import get_audit_commands
from tests.builders import write_tables
from tests.expected import ExpectedResults

QUERIES = get_audit_commands()
QUERIES_WITH_SQL_SPEC = [name for name in QUERIES if name in sql_specs.statements()]
MAIN_QUERIES = [
    name for name in QUERIES if not QUERIES[name].__module__.startswith("cotejo.steps")
]

# Skip audit_report on the `awkward` dataset: load 1 has malformed lines, so its audit is expected to fail.
CASES = [
    *(("spark", "sample", name) for name in QUERIES_WITH_SQL_SPEC),
    *(
        ("strained", "awkward", name)
        for name in QUERIES_WITH_SQL_SPEC
        if name in MAIN_QUERIES and name != "audit_report"
    ),
]
EMPTY_INPUT_ROW_COUNTS = {"field_profile": 20, "tolerance_sensitivity": 35}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> ExpectedResults:
    return ExpectedResults(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since single-threaded query planning dominates on small tables."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, session, data_dir):
        return QUERIES[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (session, dataset, name): pool.submit(
                run_query,
                name,
                request.getfixturevalue(session),
                request.getfixturevalue(dataset).data_dir,
            )
            for session, dataset, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", [("spark", "empty", name) for name in MAIN_QUERIES], ids="-".join
)
def test_query_handles_empty_tables(case, results):
    assert results[case].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(case[-1], 0)

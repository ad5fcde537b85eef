from collections import Counter

import pytest

from cotejo.cli import get_audit_commands
from tests.builders import write_tables
from tests.expected import to_multiset
from tests.side_by_side import side_by_side
from tests.worked_cases import CASES, Case

QUERIES = get_audit_commands()


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(case: Case) -> Counter:
        data_dir = write_tables(base_dir / str(CASES.index(case)), **case.tables)
        return to_multiset(
            QUERIES[case.query](spark, data_dir).select(case.columns.split())
        )

    with side_by_side(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids=lambda case: f"{case.query}: {case.about}")
def test_query_matches_hand_calculated_result(case, results, request):
    assert results[request.node.nodeid].result() == Counter(case.expected)

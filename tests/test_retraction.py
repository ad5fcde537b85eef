"""Check retraction scan counts and that the changes are the same with or without a prior merge."""

import pytest

from cotejo.jobs.current import merge_loads
from cotejo.jobs.retraction import Retraction, retract_withdrawn_loads
from cotejo.sources.tables import scan_staged_lines
from tests.builders import payload, collect_sorted_rows, write_tables
from tests.scans import recorded_scans

CHANGE_COLUMNS = (
    "tit_id",
    "change_kind",
    "withdrawn_load_id",
    "restored_load_id",
    "restored_linea",
    "net_change",
)
EXPECTED_CHANGES = [
    ("a", "restored", 5, 2, None, -1071),
    ("b", "restored", 5, 1, 2, 0),
    ("c", "removed", 5, None, None, -1071),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Write synthetic loads: 1 and 2 are active, 3 has a null status, and 4 and 5 are withdrawn."""
    holders_by_load = {
        1: "abd",
        2: "bb",
        3: "c",
        4: "c",
        5: ["a", "b", "c", "d", "d", None],
        None: "c",
    }
    staged_rows = [
        (load_id, n, payload(tit_id=holder_id), 1)
        for load_id, ids in holders_by_load.items()
        for n, holder_id in enumerate(ids, 1)
    ]
    staged_rows += [
        (2, None, payload(tit_id="a", nov_valor_neto=None), None),
        (2, 8, None, 1),
    ]
    staged_rows += [(2, 9, payload(tit_id="c", nov_iva="?"), 1)]
    statuses = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (5, 0),
        (5, 0),
        (None, 1),
    ]
    return write_tables(
        tmp_path,
        load_fields=staged_rows,
        loads=[(load_id, "a.csv", status) for load_id, status in statuses],
    )


def test_first_run_scans_payloads_and_stored_keys_once(either, data_dir):
    with recorded_scans() as scans:
        changes_df = retract_withdrawn_loads(either, data_dir, f"{data_dir}/out")
    assert collect_sorted_rows(changes_df, *CHANGE_COLUMNS) == EXPECTED_CHANGES
    current_table = Retraction(either, f"{data_dir}/out").current
    assert collect_sorted_rows(current_table.read(), "tit_id", "load_id") == [
        ("a", 2),
        ("b", 1),
        ("d", 1),
    ]
    assert sum("valor" in scan.columns for scan in scans) == 1
    assert (
        sum(
            current_table.path in scan.paths and "load_id" not in scan.columns
            for scan in scans
        )
        == 1
    )


def test_retraction_after_prior_merge_returns_same_changes(spark, data_dir):
    merge_loads(
        Retraction(spark, f"{data_dir}/out").current,
        scan_staged_lines(spark, data_dir).filter("load_id != 3"),
    )
    assert (
        collect_sorted_rows(
            retract_withdrawn_loads(spark, data_dir, f"{data_dir}/out"), *CHANGE_COLUMNS
        )
        == EXPECTED_CHANGES
    )

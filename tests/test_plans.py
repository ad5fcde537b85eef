"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from cotejo import settings
from cotejo.duplicates.keys import cross_load_duplicates, duplicate_groups
from cotejo.finance.discrepancies import top_discrepancies
from cotejo.members.conflicts import update_conflicts
from cotejo.operators.joins import SkewAwareJoins
from cotejo.plans.lines import parse_lines, typed_lines, unreadable_cells
from cotejo.plans.loads import active_loads, read_loads
from cotejo.plans.roster import baseline_roster
from cotejo.quality.drift import monthly_mix_drift
from cotejo.quality.profile import field_profile
from cotejo.sources.tables import scan_load_catalog, scan_staged_lines
from tests.expected import assert_same_rows

# Matches the argument of the payload-parsing `from_json` call as it appears in a query plan.
PAYLOAD_ENVELOPE_PATTERN = r'concat\(\{"\w{32}":'


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        typed_lines,
        unreadable_cells,
        baseline_roster,
        duplicate_groups,
        cross_load_duplicates,
        update_conflicts,
        field_profile,
        monthly_mix_drift,
    ],
)
def test_payloads_are_parsed_once_in_the_jvm(spark, sample, plan_of, query):
    plan = plan_of(query(spark, sample.data_dir))
    assert len(re.findall(PAYLOAD_ENVELOPE_PATTERN, plan)) == 1
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoop")
    )


def test_load_filter_is_pushed_down(spark, sample, plan_of):
    lines_df = parse_lines(scan_staged_lines(spark, sample.data_dir)).filter(
        "load_id = 1"
    )
    assert "EqualTo(load_id,1)" in plan_of(lines_df)


def test_roster_scan_prunes_partitions(spark, awkward, plan_of, tmp_path):
    scan_staged_lines(spark, awkward.data_dir).write.parquet(
        f"{tmp_path}/load_fields.parquet", partitionBy="load_id"
    )
    scan_load_catalog(spark, awkward.data_dir).write.parquet(
        f"{tmp_path}/loads.parquet"
    )
    roster_df = baseline_roster(spark, str(tmp_path))
    assert re.search(r"PartitionFilters: \[load_id#\d+L IN", plan_of(roster_df))
    assert_same_rows(roster_df, awkward.table("baseline_roster"))


def test_roster_load_filter_is_pushed_down(either, sample, plan_of):
    plan = plan_of(baseline_roster(either, sample.data_dir))
    assert re.search(r"PushedFilters: .*(In|GreaterThanOrEqual)\(load_id", plan)


def test_load_filtering_does_not_shuffle_raw_payloads(spark, sample, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.MAX_LISTED_LOADS, 1)
    active_load_ids = active_loads(scan_load_catalog(session, sample.data_dir))
    plan = plan_of(
        read_loads(
            scan_staged_lines(session, sample.data_dir), active_load_ids, parse_lines
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert any("nov_tipo" in columns for columns in shuffle_inputs) and not re.search(
        r"\bvalor#", "".join(shuffle_inputs)
    )


@pytest.mark.parametrize("query", [baseline_roster, top_discrepancies])
def test_rank_limits_apply_before_the_shuffle(spark, sample, plan_of, query):
    plan_lines = plan_of(query(spark, sample.data_dir), "simple").splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_chained_salted_joins_shuffle_each_input_once(strained, plan_of):
    df = strained.range(1000).selectExpr("id % 2 AS key")
    first_df, second_df = (
        strained.range(size).selectExpr("id AS key", f"id AS value_{size}")
        for size in (5, 6)
    )
    plan = plan_of(
        SkewAwareJoins(df, ["key"]).lookup(first_df).lookup(second_df).rows(), "simple"
    )
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert len(shuffles) == 3 and all("_row_slice" in line for line in shuffles)

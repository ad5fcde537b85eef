"""Test the generic operators against brute-force results under default and stress-test settings."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, product
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from cotejo import settings
from cotejo.operators.asof import asof_join
from cotejo.operators.components import connected_components, build_star_edges
from cotejo.operators.edits import one_edit_pairs
from cotejo.operators.groups import explode_range, with_group_size
from cotejo.operators.hot_keys import find_hot_keys
from cotejo.operators.joins import (
    fan_out,
    fits_broadcast,
    lookup,
    split_by_bloom_filter,
    anti_join_keys,
)
from cotejo.operators.ordered import OrderedGroups
from cotejo.operators.quantiles import histogram, quantiles
from cotejo.operators.similar_sets import similar_sets
from cotejo.sources.scratch import materialize_with_ids
from tests.builders import make_dataframe, collect_sorted_rows
from tests.expected import assert_same_rows, to_multiset


@pytest.fixture
def rng() -> random.Random:
    return random.Random(0)


@pytest.fixture
def lopsided(rng) -> list[tuple]:
    """Return skewed (key, unique number) rows: one hot key and the null key each account for a third."""
    keys = ["hot"] * 100 + [None] * 100 + [f"k{rng.randrange(40)}" for _ in range(100)]
    rng.shuffle(keys)
    return list(zip(keys, rng.sample(range(1000), len(keys))))


def get_max_partition_fraction(df) -> float:
    sizes = to_multiset(df.select(spark_partition_id())).values()
    return max(sizes) / sum(sizes)


def test_hot_keys_are_detected_only_above_threshold(spark, strained, lopsided):
    assert (
        find_hot_keys(make_dataframe(spark, "key string, n int", lopsided), ["key"])
        is None
    )
    df = make_dataframe(strained, "key string, n int", lopsided)
    assert collect_sorted_rows(
        find_hot_keys(df, ["key"]).only(df).select("key").distinct()
    ) == [(None,), ("hot",)]


def test_fits_broadcast_uses_size_estimate(spark, strained):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(strained.range(1))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained, lopsided, how):
    df = make_dataframe(strained, "key string, n int", lopsided)
    lookup_df = make_dataframe(
        strained,
        "key string, m int",
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_fan_out_matches_plain_join_when_both_sides_are_skewed(strained, lopsided, how):
    left_df = make_dataframe(strained, "key string, n int", lopsided)
    right_df = make_dataframe(
        strained, "key string, m int", lopsided[:60] + [("k1", 0)] * 30
    )
    assert_same_rows(
        fan_out(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_duplicate_rows_are_spread_across_partitions(strained):
    duplicates_df = strained.range(0, 4000, numPartitions=8).select(
        (col("id") * 0).alias("key")
    )
    lookup_df = strained.range(1).select(col("id").alias("key"), lit(1).alias("found"))
    numbered_df = (
        OrderedGroups(duplicates_df, ["key"], ["key"]).row_number("place").rows()
    )
    assert (
        get_max_partition_fraction(lookup(duplicates_df, lookup_df, ["key"], "inner"))
        <= 0.75
    )
    assert (
        get_max_partition_fraction(fan_out(lookup_df, duplicates_df, ["key"], "inner"))
        <= 0.75
    )
    assert (
        get_max_partition_fraction(
            with_group_size(duplicates_df, ["key"], "size").filter("size = 4000")
        )
        <= 0.75
    )
    assert get_max_partition_fraction(numbered_df.filter("place > 0")) <= 0.75
    assert collect_sorted_rows(numbered_df, "place") == [
        (row_number,) for row_number in range(1, 4001)
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
def test_hot_key_on_both_sides_is_redistributed_from_single_partition(
    spark, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    session.conf.set(settings.HOT_KEY_ROWS, 100)
    left_df, right_df = (
        session.range(0, size, numPartitions=1).selectExpr("id div 1000 AS key")
        for size in (1000, 50)
    )
    assert (
        max(
            to_multiset(
                find_hot_keys(left_df, ["key"]).split(left_df, "slice")
            ).values()
        )
        < 250
    )
    joined_df = fan_out(left_df, right_df, ["key"], "inner")
    assert joined_df.count() == 50_000 and get_max_partition_fraction(joined_df) < 0.3


def test_hot_key_count_is_bounded_by_task_count(strained):
    df = strained.range(20_000).selectExpr("if(id < 5000, -1, id % 500) AS key")
    assert collect_sorted_rows(find_hot_keys(df, ["key"]).only(df).distinct()) == [
        (-1,)
    ]


def test_salting_is_deterministic_across_task_retries(strained, lopsided):
    """A task retried after executor loss receives the same rows, but in arbitrary order."""
    df = make_dataframe(strained, "key string, n int", lopsided).repartition(4, "n")
    hot_keys = find_hot_keys(df, ["key"])
    first_df, retry_df = (
        hot_keys.split(df.sortWithinPartitions(order), "slice")
        for order in (asc("n"), desc("n"))
    )
    assert_same_rows(first_df, retry_df)


def test_group_sizes(either, lopsided):
    sizes = Counter(key for key, _ in lopsided)
    result_df = with_group_size(
        make_dataframe(either, "key string, n int", lopsided), ["key"], "size"
    )
    assert to_multiset(result_df) == Counter(
        (key, n, sizes[key]) for key, n in lopsided
    )


def test_ranges_are_exploded_across_blocks(spark):
    exploded_df = explode_range(spark.range(1), "n", lit(5), lit(200_000))
    assert exploded_df.agg(
        F.min("n"), F.max("n"), F.count("n"), count_distinct("n")
    ).first() == ((5, 200_000, 199_996, 199_996))


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups(either, lopsided, keys):
    expected = Counter()
    for group in {key if keys else None for key, _ in lopsided}:
        group_rows = sorted(
            (row for row in lopsided if not keys or row[0] == group),
            key=lambda row: -row[1],
        )
        numbers = [n for _, n in group_rows]
        for index, (row, running_total) in enumerate(
            zip(group_rows, accumulate(numbers))
        ):
            last_marked = min((n for n in numbers[:index] if n % 50 == 0), default=None)
            expected[*row, index + 1, running_total, last_marked] += 1
    n = col("n")
    ordered_groups = OrderedGroups(
        make_dataframe(either, "key string, n int", lopsided), keys, [n.desc()]
    ).row_number("place")
    assert (
        to_multiset(
            ordered_groups.running_sum("reached", n)
            .previous("last_marked", when(n % 50 == 0, n))
            .rows()
        )
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(either, lopsided, rng, forward):
    rows = [(key, rng.choice([None, *range(30)])) for key, _ in lopsided]
    events = sorted(
        {(key, rng.choice([None, *range(5, 25, 3)])) for key, _ in lopsided[:150]},
        key=repr,
    )

    def find_asof_match(key, time):
        times = [
            event_time
            for event_key, event_time in events
            if None not in (key, time, event_time) and event_key == key
        ]
        if forward:
            return min(
                (event_time for event_time in times if event_time >= time), default=None
            )
        return max(
            (event_time for event_time in times if event_time <= time), default=None
        )

    left_df = make_dataframe(either, "key string, time int", rows)
    right_df = make_dataframe(either, "key string, at int", events)
    joined_df = asof_join(left_df, right_df, ["key"], "time", "at", forward=forward)
    assert to_multiset(joined_df) == Counter(
        (*row, find_asof_match(*row)) for row in rows
    )


def test_weighted_quantiles(either, lopsided):
    rows = [(key, n // 7, 1 + n % 3) for key, n in lopsided if key]
    expected = Counter()
    for key, percent in product({row[0] for row in rows}, [1, 50, 100]):
        values = sorted(
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        )
        expected[
            key, percent, len(values), values[-(-percent * len(values) // 100) - 1]
        ] += 1
    values = histogram(
        make_dataframe(either, "key string, x int, w int", rows),
        ["key"],
        col("x"),
        col("w"),
    )
    assert to_multiset(quantiles(values, ["key"], [1, 50, 100])) == expected


def test_connected_components_of_chain_star_and_pairs(either):
    groups = [
        range(60),
        range(100, 140),
        *(range(n, n + 2) for n in range(200, 220, 2)),
    ]
    edges = (
        [(n, n + 1) for n in range(59)]
        + [(139, n) for n in range(100, 139)]
        + [tuple(g) for g in groups[2:]]
    )
    components_df = connected_components(
        make_dataframe(either, "node int, peer int", edges)
    )
    assert collect_sorted_rows(components_df) == [
        (node, group[0], len(group)) for group in groups for node in group
    ]


def test_shared_link_produces_star_edges_instead_of_all_pairs(spark):
    memberships_df = make_dataframe(
        spark,
        "node int, link string",
        [(n, "shared") for n in range(100)] * 2 + [(500, "own")],
    )
    assert collect_sorted_rows(build_star_edges(memberships_df)) == [
        (0, n) for n in range(1, 100)
    ]


def test_one_edit_pairs(spark, rng):
    alphabet = "ab😀"
    texts = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product(alphabet, repeat=length)
    ]
    inputs = [*rng.sample(texts, 70), "ab" * 300]
    references = [*rng.sample(texts, 70), "ab" * 299 + "ba"]

    def generate_single_edits(text):
        for head, tail in ((text[:pos], text[pos:]) for pos in range(len(text) + 1)):
            yield from (head + tail[1:], head + tail[:2][::-1] + tail[2:])
            yield from (
                head + letter + rest for letter in alphabet for rest in (tail, tail[1:])
            )

    left_df = materialize_with_ids(make_dataframe(spark, "typed string", zip(inputs)))
    right_df = materialize_with_ids(
        make_dataframe(spark, "known string", zip(references))
    )
    expected = sorted(
        (text, other)
        for text in inputs
        for other in set(generate_single_edits(text)) & set(references) - {text}
    )
    assert (
        collect_sorted_rows(one_edit_pairs(left_df, "typed", right_df, "known"))
        == expected
    )


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", Fraction(1, 2)), ("strained", Fraction(4, 5))]
)
def test_similar_sets(request, rng, session, threshold):
    base_sets = [set(rng.sample(range(40), size)) for size in (3, 5, 5, 10, 20, 30)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(45), rng.randrange(4))) | {99}
        for _ in range(80)
    ]
    expected = Counter(
        (i, j, len(a), len(b), round(len(a & b) / len(a | b), 9))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5 and len(a & b) >= threshold * len(a | b)
    )
    items = [(set_id, item) for set_id, members in enumerate(sets) for item in members]
    df = make_dataframe(
        request.getfixturevalue(session), "set_id bigint, item int", items + items[::5]
    )
    assert to_multiset(similar_sets(df, threshold, min_size=5)) == expected


def count_unshuffled_rows(df) -> int:
    """Count rows that still have an input file name, which is lost in a shuffle."""
    return sum(
        count
        for (name,), count in to_multiset(
            df.rdd.toDF(df.schema).select(input_file_name())
        ).items()
        if name
    )


@pytest.mark.parametrize(("words", "passing"), [(1 << 19, 300), (1, 1000)])
def test_bloom_filter_split_preserves_rows_and_matches_even_when_saturated(
    spark, words, passing
):
    df = make_dataframe(spark, "key long", [(n,) for n in [*range(999), None]])
    with patch("cotejo.operators.joins.SIEVE_WORDS", words):
        candidates_df, unmatched_df = split_by_bloom_filter(
            df, make_dataframe(spark, "key int", [(n,) for n in range(300)]), ["key"]
        )
    assert to_multiset(candidates_df) + to_multiset(unmatched_df) == to_multiset(df)
    assert (
        candidates_df.count() == passing and unmatched_df.filter("key < 300").isEmpty()
    )


def test_single_row_groups_are_not_shuffled(strained):
    df = materialize_with_ids(
        make_dataframe(
            strained, "key int", [(n,) for n in [*range(200), 0, None, None]]
        )
    )
    result_df = with_group_size(df, ["key"], "size")
    assert collect_sorted_rows(result_df.filter("size != 1"), "key", "size") == [
        (None, 2),
        (None, 2),
        (0, 2),
        (0, 2),
    ]
    assert count_unshuffled_rows(result_df) == 199


def test_anti_join_does_not_shuffle_unmatched_rows(strained):
    df = materialize_with_ids(
        make_dataframe(strained, "key int", [(n,) for n in [*range(200), 0, None]])
    )
    unmatched_df = anti_join_keys(
        df, make_dataframe(strained, "key int", [(0,), (1,), (500,)])
    )
    assert collect_sorted_rows(unmatched_df, "key") == [
        (n,) for n in [None, *range(2, 200)]
    ]
    assert count_unshuffled_rows(unmatched_df) == 199

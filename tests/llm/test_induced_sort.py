import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotejo.llm.induced_sort import sort_suffixes
from cotejo.llm.spill import PagedArray, PageStore, PriorityQueue
from tests.llm.corpora import generate_text

short = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=30).map(bytes)
periodic_strings = st.builds(
    lambda pattern, repeats: pattern[:4] * repeats, short, st.integers(1, 15)
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return f"file:{tmp_path_factory.mktemp('pages')}"


def symbols(string: bytes) -> np.ndarray:
    return np.array([*(byte + 1 for byte in string), 0])


def assert_sorted_with_lcp(
    strings: list[bytes], max_lcp: int, actual: list[tuple[int, int]]
) -> None:
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    assert sorted(position for position, _ in actual) == [
        index for index, suffix in enumerate(suffixes) if suffix
    ]
    actual_suffixes = [suffixes[position] for position, _ in actual]
    assert actual_suffixes == sorted(actual_suffixes, reverse=True)
    expected_lcps = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *actual_suffixes], actual_suffixes)
    ]
    assert [lcp for _, lcp in actual] == expected_lcps


@settings(max_examples=80, deadline=None, database=None, derandomize=True)
@given(
    st.lists(short | periodic_strings, max_size=6),
    st.sampled_from([1, 2, 7, 50]),
    st.sampled_from([2_000, 1 << 26]),
)
def test_suffix_order_and_lcp_match_naive_sort(folder, strings, max_lcp, memory_bytes):
    strings += strings[:2]
    with PageStore(folder, memory_bytes) as store:
        actual = [
            pair
            for batch in sort_suffixes(map(symbols, strings), max_lcp, store)
            for pair in zip(*batch)
        ]
    assert_sorted_with_lcp(strings, max_lcp, actual)


def test_oversized_shard_spills_to_disk_and_cleans_up(tmp_path):
    strings = [generate_text(seed % 25, 30).encode() for seed in range(40)] + [
        b"a" * 300 + b"b"
    ] * 3
    with PageStore(f"file:{tmp_path}", memory_bytes=4_000) as store:
        store.batch_size = 256
        actual = [
            pair
            for batch in sort_suffixes(map(symbols, strings), 50, store)
            for pair in zip(*batch)
        ]
        assert store.spilled_bytes > 50 * store.memory_bytes
    assert_sorted_with_lcp(strings, 50, actual)
    assert not list(tmp_path.iterdir())


def test_peak_memory_stays_bounded_as_shard_grows(folder):
    def measure_peak_memory(n_arrays: int) -> int:
        rng = np.random.default_rng(0)
        strings = (
            rng.integers(1, 20, 5000) * (np.arange(1, 5001) % 100 > 0)
            for _ in range(n_arrays)
        )
        tracemalloc.start()
        with PageStore(folder, memory_bytes=200_000) as store:
            store.batch_size = 4096
            assert (
                sum(
                    len(positions) for positions, _ in sort_suffixes(strings, 50, store)
                )
                == n_arrays * 4950
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(40) < 1.5 * measure_peak_memory(10)


def test_priority_queue_pops_smallest_keys_with_interleaved_pushes(folder):
    keys = np.random.default_rng(0).permutation(3000).astype([("key", "u8")])
    with PageStore(folder, memory_bytes=1_000) as store:
        queue, pending_keys = PriorityQueue(store), []
        for batch in np.array_split(keys, 20):
            queue.push(batch)
            pending_keys = sorted([*pending_keys, *batch["key"]])
            popped = list(queue.pop()["key"])
            assert popped and popped == pending_keys[: len(popped)]
            del pending_keys[: len(popped)]
        assert [
            key for records in queue.drain() for key in records["key"]
        ] == pending_keys


def test_paged_array_round_trips_across_pages(folder):
    with PageStore(folder, memory_bytes=600) as store:
        array = PagedArray(store, np.uint32)
        for batch in np.array_split(np.arange(1000) * 3, 7):
            array.append(batch)
        assert array.take(np.array([999, 0, 500, 0])).tolist() == [2997, 0, 1500, 0]
        assert np.concatenate(list(array.batches())).tolist() == list(range(0, 3000, 3))

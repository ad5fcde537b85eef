from collections import Counter
from itertools import combinations
from math import isfinite

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cotejo.llm.cover_tree import (
    BASE,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    CoverTree,
    DualTreeSearch,
)
from cotejo.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from cotejo.llm.search import find_top_k_matches
from tests.llm.corpora import collect_rows, with_conflicting_columns


def clustered(num_rows, seed=0, dimensions=12):
    centres = np.random.default_rng(0).integers(-200, 200, (20, dimensions))
    rng = np.random.default_rng(seed)
    return centres[rng.integers(0, 20, num_rows)] + rng.integers(
        -3, 4, (num_rows, dimensions)
    )


def vectors(spark, rows, element_type="long"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_top_k(queries, rows, k=5):
    def filter_valid(records):
        non_null = [
            (i, v)
            for i, v in records
            if i is not None and v is not None and None not in v
        ]
        return [(i, v) for i, v in non_null if all(map(isfinite, v))]

    def clamped_dot_product(left, right):
        return min(
            max(sum(a * b for a, b in zip(left, right)), LOWEST_SCORE), HIGHEST_SCORE
        )

    for query_id, query in filter_valid(queries):
        scored = sorted(
            (-clamped_dot_product(query, v), i)
            for i, v in filter_valid(rows)
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    "points", [clustered(600), np.random.default_rng(2).integers(-50, 51, (400, 48))]
)
def test_cover_tree_nesting_covering_and_separation_invariants(points):
    tree = CoverTree(points, leaf_size=4)
    for node in tree.nodes:
        assert np.linalg.norm(
            points[node.members] - points[node.centre], axis=1
        ).max() == pytest.approx(node.radius)
        if children := [tree.nodes[child] for child in node.children]:
            assert children[0].centre == node.centre
            assert sorted(
                np.concatenate([child.members for child in children])
            ) == sorted(node.members)
            assert all(child.radius <= node.radius / BASE for child in children)
            distances = (
                np.linalg.norm(points[a.centre] - points[b.centre])
                for a, b in combinations(children, 2)
            )
            assert min(distances) > node.radius / BASE


@pytest.mark.parametrize(
    "shape", ["clustered", "scattered", "many ties", "all equal", "uneven norms"]
)
def test_dual_tree_search_matches_brute_force(shape):
    rng = np.random.default_rng(1)
    data = {
        "clustered": clustered(3000),
        "scattered": rng.integers(-50, 51, (3000, 64)),
        "many ties": rng.integers(-1, 2, (3000, 3)),
        "all equal": np.full((3000, 4), -7),
        "uneven norms": rng.integers(-9, 10, (3000, 6))
        * rng.integers(0, 10**7, (3000, 1)),
    }[shape]
    ids = rng.permutation(len(data))
    search = DualTreeSearch(
        CoverTree(data[:300], 8), ids[:300], CoverTree(data, 16), ids, k=5
    )
    for query, scores in enumerate(data[:300] @ data.T):
        order = np.lexsort([ids, -scores])
        assert search.found[query].tolist() == order[order != query][:5].tolist()
    assert search.products <= 300 * 3000 * (0.25 if shape == "clustered" else 1)


def test_ties_between_identical_float_vectors_are_broken_by_id():
    data = np.tile(clustered(200, dimensions=37) / 7, (8, 1))
    ids = np.random.default_rng(3).permutation(len(data))
    search = DualTreeSearch(
        CoverTree(data[:200], 2), ids[:200] + 10_000, CoverTree(data, 4), ids, k=5
    )
    for match_indices in search.found:
        assert (
            ids[match_indices].tolist()
            == sorted(ids[match_indices[0] % 200 :: 200])[:5]
        )


def test_handles_multiple_blocks_ties_and_edge_cases(any_size):
    rows = list(enumerate(clustered(150).tolist())) + [
        (500 + copy, [200] * 12) for copy in range(60)
    ]
    rows += [
        rows[0],
        (3, [1] * 12),
        (600, None),
        (601, [1, None]),
        (None, [900] * 12),
        (602, []),
        (603, [5000]),
    ]
    queries = rows[::10] + rows[-7:]
    matches_df = find_top_k_matches(
        vectors(any_size, queries), vectors(any_size, rows), block_rows=20
    )
    assert Counter(collect_rows(matches_df)) == Counter(
        brute_force_top_k(queries, rows)
    )


def test_float_vectors_with_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, -1.0]),
        (2, [0.25, 2.0]),
        (3, [float("nan"), 1.0]),
        (4, [float("inf"), 0.0]),
    ]
    matches_df = find_top_k_matches(
        vectors(spark, rows, "float"), vectors(spark, rows, "float")
    )
    assert sorted(collect_rows(matches_df)) == [(1, 1, 2, -1.875), (2, 1, 1, -1.875)]


@pytest.mark.parametrize("k", [5, 400])
def test_large_vector_scores_are_exact_within_long_range(spark, k):
    large_vectors = [
        [10**11] * 12,
        [-(10**11)] * 12,
        [2**62, 1 - 2**62],
        [2**62, 2**62],
        [2**63 - 1] * 12,
        [-(2**63)] * 12,
    ]
    rows = list(enumerate(large_vectors + clustered(300).tolist()))
    matches_df = find_top_k_matches(vectors(spark, rows[:10]), vectors(spark, rows), k)
    assert Counter(collect_rows(matches_df)) == Counter(
        brute_force_top_k(rows[:10], rows, k)
    )


def test_returns_no_matches_when_either_input_is_empty(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        find_top_k_matches(non_empty_df, empty_df).collect()
        == find_top_k_matches(empty_df, non_empty_df).collect()
        == []
    )


def test_nearest_embeddings_matches_reference_sql(spark, corpus_dir, tmp_path):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet")
    edge_cases = [
        None,
        [None] * 64,
        [float("nan")] * 64,
        [float("-inf")] * 64,
        [-0.001] * 64,
    ]
    edge_case_table = pa.table(
        {"vec_id": range(5000, 5250, 50), "embedding": edge_cases, "label": [0] * 5},
        table.schema,
    )
    embeddings = pa.concat_tables([table, edge_case_table])
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect()
        .register("embeddings", embeddings)
        .sql(NEAREST_EMBEDDINGS_SQL)
        .fetchall()
    )
    assert sorted(collect_rows(nearest_embeddings(spark, str(tmp_path)))) == sorted(
        expected
    )

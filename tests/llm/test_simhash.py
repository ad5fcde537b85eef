import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cotejo.llm.hashing import span_hashes
from cotejo.llm.popcount_grid import find_spanning_edges
from cotejo.llm.queries import near_duplicate_groups
from cotejo.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    read_documents,
    split_words,
)


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(documents):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    fingerprints = [fingerprint for _, fingerprint in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in rows if row[0] is not None):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in rows
    ]


def make_near_duplicates():
    base = generate_text(1, 500)
    return [
        *(
            (seed, f"{base} {generate_text(seed, seed % 9)}")
            for seed in range(60, 10, -1)
        ),
        *(
            (
                100 + copy,
                generate_text(2, 50).upper() if copy % 2 else generate_text(2, 50),
            )
            for copy in range(30)
        ),
        *make_edge_case_documents(),
    ]


def test_components_match_brute_force(any_size):
    rows = collect_rows(
        simhash_components(make_documents_df(any_size, make_near_duplicates()))
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in rows
    ]
    assert Counter(unsigned_rows) == Counter(
        brute_force_clusters(make_near_duplicates())
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits", "cell_rows"),
    [(3, 2, 2048), (3, 2, 20), (2, 16, 15), (0, 4, 50), (9, 8, 100)],
)
def test_spanning_edges_preserve_components_for_any_grid_partitioning(
    spark, distance, segment_bits, cell_rows
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
        fingerprints.append(
            fingerprints[0]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        distance,
        segment_bits,
        cell_rows,
    )
    assert find_connected_components(
        signed, collect_rows(edges_df)
    ) == find_connected_components(signed, find_near_duplicate_pairs(signed, distance))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    df = make_documents_df(spark, make_near_duplicates())
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [
        -(2**63),
        *{
            cluster_id
            for _, _, cluster_id in brute_force_clusters(make_near_duplicates())[:80]
        },
        9000,
        9003,
        9004,
        9005,
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*expected, 9006, 9006, 9007, None]
    )


def test_deduplication_shuffles_text_once(cramped, capsys):
    drop_near_duplicates(
        make_documents_df(cramped, make_near_duplicates()[-20:], clashing=False)
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum(bool(re.search(r"\b(row|text)#", columns)) for columns in exchange_inputs)
        == 1
    )


def test_handles_empty_input(spark):
    assert simhash_components(make_documents_df(spark, [])).count() == 0


def test_near_duplicate_groups_matches_brute_force(spark, corpus_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_clusters(
            read_documents(corpus_dir)
        )
    ]
    assert sorted(collect_rows(near_duplicate_groups(spark, corpus_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("size", [0, 1, 7, 70])
def test_span_hashes_match_xxhash_for_all_lengths(size):
    content = random.Random(size).randbytes(size)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxh64_intdigest(content[start:end], 42) for start, end in zip(starts, ends)
    ]
    assert span_hashes(content, starts, ends, 42).tolist() == expected

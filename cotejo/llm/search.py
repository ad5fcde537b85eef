"""Exact top-k search by inner product.

Data and queries are each partitioned into blocks of bounded size. Every pair of query block and data block is
processed in a task, which builds a cover tree on each and runs a dual-tree search. The partial results are then merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from cotejo import settings
from cotejo.llm.cover_tree import CoverTree, DualTreeSearch
from cotejo.llm.tasks import stored
from cotejo.sources.workers import ship_library

QUERY_LEAF_SIZE = 32
DATA_LEAF_SIZE = 128


def find_top_k_matches(
    queries: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = 8192
) -> DataFrame:
    """For each query, return the `k` rows of `vectors` with the highest inner product, or all if there are fewer.

    Both inputs have columns (`vec_id`, `embedding`). Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, with
    ties broken by the smaller id. Scores are exact longs if both inputs are integral, and doubles otherwise. A task
    holds about `block_rows` vectors from each side.

    A query never matches its own id. Duplicate queries each get their own results, and duplicate vectors are ranked
    separately. Shorter vectors are zero-padded. A row is skipped if its id or vector is null, if a component is
    null or not finite, or if its squared norm overflows a double, which cannot happen with integer or float
    components. Integer scores that overflow a long saturate to the highest or lowest score. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(vectors.sparkSession)
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    value_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    blocked_queries, num_query_blocks = _assign_blocks(
        queries, value_type, block_rows, "query_block"
    )
    blocked_data, num_data_blocks = _assign_blocks(
        vectors, value_type, block_rows, "data_block"
    )

    # Tasks are compute-heavy for their input size, so set the partition count to prevent size-based coalescing.
    num_tasks = min(
        2 * num_query_blocks * num_data_blocks,
        settings.shuffle_partitions(vectors.sparkSession),
    )

    def group_by_block_pair(
        df: DataFrame, other_block_col: str, num_blocks: int
    ) -> GroupedData:
        replicated = df.withColumn(
            other_block_col, explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
        )
        return replicated.repartition(num_tasks, "query_block", "data_block").groupBy(
            "query_block", "data_block"
        )

    pairs = group_by_block_pair(blocked_queries, "data_block", num_data_blocks).cogroup(
        group_by_block_pair(blocked_data, "query_block", num_query_blocks)
    )
    schema = f"query_row long, query_id long, vec_id long, score {value_type}"
    candidates = pairs.applyInArrow(
        lambda left, right: _search_block(k, left, right), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_blocks(
    df: DataFrame, value_type: str, block_rows: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return valid rows with a block id, and the block count. Hashing the row id also spreads duplicate vectors."""
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{value_type}>")
    )
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_rows = typed.filter(col("vec_id").isNotNull() & (squared_norm < 1e307))
    numbered = stored(valid_rows.withColumn("row_id", monotonically_increasing_id()))
    num_blocks = max(-(-numbered.count() // block_rows), 1)
    return (
        numbered.withColumn(block_col, pmod(xxhash64("row_id"), lit(num_blocks))),
        num_blocks,
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _search_block(k: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    query_idx = match_idx = np.empty(0, np.intp)
    scores = pa.array([], data["embedding"].type.value_type)
    if len(queries) and len(data):
        query_matrix = _to_matrix(queries)
        data_matrix = _to_matrix(data)
        dim = min(query_matrix.shape[1], data_matrix.shape[1])
        query_tree = CoverTree(query_matrix[:, :dim], QUERY_LEAF_SIZE)
        data_tree = CoverTree(data_matrix[:, :dim], DATA_LEAF_SIZE)
        search = DualTreeSearch(
            query_tree,
            queries["vec_id"].to_numpy(),
            data_tree,
            data["vec_id"].to_numpy(),
            k,
        )
        query_idx, ranks = np.nonzero(search.found >= 0)
        match_idx = search.found[query_idx, ranks]
        scores = search.scores[query_idx, ranks]
    query_ids = queries.select(["row_id", "vec_id"]).take(query_idx)
    return pa.table(
        [*query_ids.columns, data["vec_id"].take(match_idx), scores],
        ["query_row", "query_id", "vec_id", "score"],
    )

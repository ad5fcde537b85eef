"""Join keys extracted from texts, such as n-grams, to their corpus-wide totals.

A corpus has roughly one key per word, and one Spark row per key would be several times larger than the text.
Documents are therefore stored in blocks of a few megabytes, and keys are shuffled as arrays:

1. Each block pre-aggregates its keys and sends one request row to every bucket (a range of key hashes).
2. Each bucket builds its partition of the totals table and joins the incoming requests to it.
3. Totals are returned to each block in request order, so the keys do not need to be shuffled back.

A block emits each key at most once, and blocks are split by size only. Hot keys and large groups of
duplicates therefore do not skew block or bucket sizes.

A large corpus has so many buckets that a block would send only a key or two to each. In that case keys are
routed through relays, an intermediate stage in which each relay aggregates one hash range for a group of blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from cotejo.llm.arrays import from_binary, runs, to_binary
from cotejo.llm.tasks import Chunks, chunk_bytes, map_chunks, map_partitions, stored

BLOCKS_PER_BUCKET = 2
# A block emits at most one row per this many bytes of text, to keep per-row overhead small relative to the keys.
BYTES_PER_ROW = 512

_REQUEST_SCHEMA = "block long, bucket long, asks boolean, keys binary, values binary"
_RESPONSE_SCHEMA = "block long, bucket long, totals binary"


@dataclass(frozen=True)
class CorpusAggregation:
    """Definition of a corpus-wide aggregation by key.

    `keyed` maps a block's rows to its distinct keys (uniformly distributed 64-bit hashes, sorted ascending) and one
    `dtype` value per key. `combine` reduces values sorted by key to one value per key, given the start and length of
    each key's run, and must accept its own partial results as input. `finish` is applied to the final aggregates.
    """

    keyed: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    combine: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    dtype: type
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray


class Blocks:
    """Rows with a non-null `text`, packed into blocks. Blocks are materialized so that reads are deterministic."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        serialized = map_chunks(rows, _serialize_batch, "size long, content binary")
        self._blocks = stored(
            serialized.withColumn("block", monotonically_increasing_id())
        )
        self._size = self._blocks.agg(F.sum("size")).first()[0] or 0

    def totals(
        self, agg: CorpusAggregation, corpus: "Blocks | None" = None
    ) -> DataFrame:
        """Compute and materialize the totals for each block's keys, for use with `with_totals`.

        If `corpus` is given, the totals come from it alone and these blocks' own values count as zero.
        """
        total_bytes = self._size + (corpus._size if corpus else 0)
        block_bytes = chunk_bytes(self.spark)
        num_buckets = max(
            self.spark.sparkContext.defaultParallelism,
            total_bytes // (BLOCKS_PER_BUCKET * block_bytes),
        )
        is_direct = num_buckets <= block_bytes // BYTES_PER_ROW
        fanout = num_buckets if is_direct else isqrt(num_buckets) + 1
        requests = self._scattered(agg, fanout, asks=True, counted=corpus is None)
        if corpus:
            requests = requests.union(
                corpus._scattered(agg, fanout, asks=False, counted=True)
            )
        return stored(
            _aggregate_buckets(requests, agg)
            if is_direct
            else _aggregate_via_relays(stored(requests), agg, fanout)
        )

    def with_totals(
        self,
        tables: Sequence[DataFrame],
        dtype: type,
        kernel: Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch],
        schema: StructType | str,
    ) -> DataFrame:
        """Call `kernel` with each block's rows and one array per `totals` table, aligned with the block's keys."""
        tagged_tables = [
            table.withColumn("table", lit(table_id))
            for table_id, table in enumerate(tables)
        ]
        table_ids = range(len(tables))

        def apply_with_totals(
            rows: pa.RecordBatch, responses: pa.Table
        ) -> pa.RecordBatch:
            parts = (
                responses.filter(pc.equal(responses["table"], table_id)).sort_by(
                    "bucket"
                )
                for table_id in table_ids
            )
            return kernel(
                rows, [from_binary(part["totals"], dtype)[0] for part in parts]
            )

        return self.with_notes(
            reduce(DataFrame.unionByName, tagged_tables), apply_with_totals, schema
        )

    def with_notes(
        self,
        annotations: DataFrame,
        kernel: Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch],
        schema: StructType | str,
    ) -> DataFrame:
        """Call `kernel` with each block's rows, plus a `block` column, and the `annotations` cogrouped with it."""

        def process_block(block: pa.Table, block_annotations: pa.Table) -> pa.Table:
            rows = _deserialize_batch(block["content"][0])
            return pa.table(
                kernel(
                    rows.append_column(
                        "block", pa.repeat(block["block"][0], len(rows))
                    ),
                    block_annotations,
                )
            )

        return (
            self._blocks.groupBy("block")
            .cogroup(annotations.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _scattered(
        self, agg: CorpusAggregation, num_buckets: int, asks: bool, counted: bool
    ) -> DataFrame:
        def emit_requests(chunks: Chunks) -> Iterator[pa.RecordBatch]:
            for chunk in chunks:
                for block_id, content in zip(chunk["block"], chunk["content"]):
                    keys, values = agg.keyed(_deserialize_batch(content))
                    yield _rows_to_buckets(
                        block_id,
                        asks,
                        keys,
                        values.astype(agg.dtype) * counted,
                        num_buckets,
                    )

        return map_partitions(self._blocks, emit_requests, _REQUEST_SCHEMA, "content")


class _ReceivedRows:
    """The request rows received by one bucket or relay, and their distinct `keys`."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        keys, self._lengths = from_binary(rows["keys"], np.uint64)
        self._order = np.argsort(keys)
        self._starts, self._counts = runs(keys[self._order])
        self.keys = keys[self._order[self._starts]]

    def combined(self, agg: CorpusAggregation) -> np.ndarray:
        values, _ = from_binary(self._rows["values"], agg.dtype)
        return agg.combine(values[self._order], self._starts, self._counts)

    def joined_to(self, totals: np.ndarray) -> pa.Table:
        """Build a response for each request with `asks` set, given the total for each distinct key."""
        aligned_totals = np.empty(len(self._order), totals.dtype)
        aligned_totals[self._order] = np.repeat(totals, self._counts)
        responses = self._rows.select(["block", "bucket"]).append_column(
            "totals", to_binary(aligned_totals, self._lengths)
        )
        return responses.filter(self._rows["asks"])


def _rows_to_buckets(
    block_id: pa.Scalar,
    asks: bool,
    keys: np.ndarray,
    values: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    bucket_ids = (
        (keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.int64)
    starts, lengths = runs(bucket_ids)
    return pa.record_batch(
        {
            "block": pa.repeat(block_id, len(starts)),
            "bucket": bucket_ids[starts],
            "asks": pa.repeat(asks, len(starts)),
            "keys": to_binary(keys, lengths),
            "values": to_binary(values, lengths),
        }
    )


def _aggregate_buckets(requests: DataFrame, agg: CorpusAggregation) -> DataFrame:
    def join_to_totals(bucket: pa.Table) -> pa.Table:
        received = _ReceivedRows(bucket)
        return received.joined_to(agg.finish(received.combined(agg)))

    return requests.groupBy("bucket").applyInArrow(join_to_totals, _RESPONSE_SCHEMA)


def _aggregate_via_relays(
    requests: DataFrame, agg: CorpusAggregation, fanout: int
) -> DataFrame:
    """Aggregate in two stages, hashing blocks into `fanout` groups. Buckets treat each relay as a single block."""

    def forward_requests(relay: pa.Table) -> pa.Table:
        received = _ReceivedRows(relay)
        return pa.table(
            _rows_to_buckets(
                relay["relay"][0],
                True,
                received.keys,
                received.combined(agg),
                fanout**2,
            )
        )

    def route_responses(relay: pa.Table, responses: pa.Table) -> pa.Table:
        return _ReceivedRows(relay).joined_to(
            from_binary(responses.sort_by("bucket")["totals"], agg.dtype)[0]
        )

    group_id = pmod(xxhash64("block"), lit(fanout))
    relays = requests.withColumn("relay", group_id * fanout + col("bucket")).groupBy(
        "relay"
    )
    bucket_responses = _aggregate_buckets(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), agg
    )
    return relays.cogroup(bucket_responses.groupBy("block")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def _serialize_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return pa.record_batch(
        {"size": [rows["text"].nbytes], "content": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_batch(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()

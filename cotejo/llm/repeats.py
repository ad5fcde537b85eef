"""Exact substring deduplication against earlier documents, using suffix arrays (Lee et al., 2022).

A *window* is a substring of `min_length` bytes. Sorting suffixes groups identical windows, which identifies the
first document containing each. A single suffix array for the whole corpus would be limited to one machine, so
the text is sharded such that identical windows are always co-located:

1. A window's *anchor* is its minimizer: the substring of a fixed, shorter length with the lowest hash. Identical
   windows have the same anchor, and adjacent windows usually do.
2. Each anchor gets a shard key (the `home` column) derived from one of its locations in the corpus. An anchor
   unique to one row gets none: its windows cannot occur in another row and do not need sorting.
3. Consecutive windows with the same shard key form a *piece*. Each distinct piece is sent to its shard once,
   with its first document as `owner`, and the shard's suffixes are sorted by external induced sorting.
   After deduplication, a piece often shares nothing with other documents' pieces. A prefilter with longer
   anchors detects this and excludes it from the sort.

Hashes only determine partitioning. Duplicates are identified by comparing bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cotejo import settings
from cotejo.llm.anchors import find_anchor_runs
from cotejo.llm.arrays import (
    run_offsets,
    changes,
    from_binary,
    run_indices,
    positions_in_run,
    run_sums,
    runs,
    mix64,
    sorted_distinct,
    to_binary,
    to_lists,
)
from cotejo.llm.blocks import Blocks, CorpusAggregation
from cotejo.llm.induced_sort import Suffixes, sort_suffixes
from cotejo.llm.spill import PagedArray, PageStore, PriorityQueue
from cotejo.llm.tables import doc_id, row_struct, unpack_row_with_fields
from cotejo.llm.tasks import Chunks, chunk_bytes, map_partitions, stored
from cotejo.operators.joins import lookup
from cotejo.sources.scratch import scratch_folder, scratch_scope
from cotejo.sources.workers import qualify_path

SPANS_TYPE = "array<struct<start: long, end: long>>"
MAX_OWNER_ID = 2**63 - 1

# Maximum bytes of one text per shard key, so that copies of a very large text spread across many shards.
HOME_BYTES = 1 << 16
# Pieces are also split at one in this many anchors, so near-duplicates yield mostly identical pieces, sorted only once.
ANCHORS_PER_PIECE = 16
MAX_PIECE_WINDOWS = 2048
# An average shard sorts within the default memory budget. One with a hot key may spill to disk.
SHARDS_PER_CHUNK = 2
TASKS_FACTOR = 4
# Approximate memory per anchor when comparing a shard's anchors.
BYTES_PER_ANCHOR = 96

_PIECE_DTYPE = np.dtype([("piece", "i8"), ("owner", "i8"), ("start", "i8")])
_POSITION_DTYPE = np.dtype([("key", "u8")])


def find_duplicate_spans(
    documents: DataFrame, min_length: int = 50, memory_bytes: int = 96 << 20
) -> DataFrame:
    """For each row (`doc_id`, `text`), find spans covered by `min_length`-byte substrings also found under a smaller id.

    Returns `doc_id`, `n_bytes`, the maximal `spans` to remove, as byte offsets [start, end), and the `kept`
    bytes. Matches never cross document boundaries, may overlap, and are evaluated against the original input.
    Each task sorts a shard of any size within about `memory_bytes`, spilling the rest to shared scratch space.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id, including duplicate
    rows, are not matched against each other, nor is a text matched against itself. Null ids sort last. Other
    columns are ignored, and empty input gives an empty result.
    """
    blocks = Blocks(documents.select(doc_id(), *_owner_and_text_columns()))
    spans = _Search.for_windows(min_length, memory_bytes).repeated_spans(blocks)
    return blocks.with_notes(
        spans,
        _build_span_report,
        f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary",
    )


def remove_duplicate_spans(
    documents: DataFrame, min_length: int = 50, memory_bytes: int = 96 << 20
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, preserving all other columns.

    Partially matched characters are removed entirely, so texts remain valid UTF-8. Documents whose entire
    text is removed are dropped. Texts that were already null or empty are left unchanged.
    """
    row_without_text = row_struct().withField("text", when(col("text").isNotNull(), ""))
    rows = documents.select(row_without_text.alias("row"), *_owner_and_text_columns())
    blocks = Blocks(rows)
    spans = _Search.for_windows(min_length, memory_bytes).repeated_spans(blocks)
    deduplicated = blocks.with_notes(
        spans, _remove_spans, StructType([rows.schema["row"]]).add("kept", "binary")
    )
    return unpack_row_with_fields(
        deduplicated,
        {"text": when(col("row.text").isNotNull(), col("kept").cast("string"))},
    )


def _owner_and_text_columns() -> list[Column]:
    text = coalesce(col("text").cast("binary"), lit(b""))
    return [coalesce(doc_id(), lit(MAX_OWNER_ID)).alias("owner"), text.alias("text")]


@dataclass(frozen=True)
class _Search:
    """Finds windows that also occur under a smaller `owner` id, in blocks of rows (`owner`, `text`)."""

    window: int
    anchor: int
    memory_bytes: int

    @classmethod
    def for_windows(cls, min_length: int, memory_bytes: int) -> "_Search":
        """Create a search with anchors 3/5 of the window length, which keeps anchors sparse and chance matches rare."""
        if min_length < 1:
            raise ValueError("min_length must be at least 1")
        return cls(min_length, max(1, min_length * 3 // 5), memory_bytes)

    def repeated_spans(self, blocks: Blocks) -> DataFrame:
        """Return duplicate spans (`block`, `start`, `end`) in each block's concatenated text. Spans may overlap."""
        out_dir = scratch_folder(blocks.spark)
        with scratch_scope(blocks.spark):
            return stored(self._spans_of_occurrences(blocks), out_dir)

    def _spans_of_occurrences(self, blocks: Blocks) -> DataFrame:
        shard_keys = blocks.totals(
            CorpusAggregation(
                self._offered_homes, _lowest_homes, np.uint32, _zero_unless_shared
            )
        )
        schema = "block long, offset long, owner long, home long, text binary"
        pieces = stored(
            blocks.with_totals([shard_keys], np.uint32, self._cut_pieces, schema)
        )
        first_owners = pieces.groupBy("text").agg(
            F.min("owner").alias("owner"), F.min("home").alias("home")
        )
        distinct_pieces = stored(
            first_owners.withColumn("piece", monotonically_increasing_id())
        )

        piece_spans = distinct_pieces.join(
            self._spans_within(distinct_pieces), "piece", "left"
        )
        occurrences = lookup(
            pieces,
            piece_spans.select("text", col("owner").alias("first_owner"), "spans"),
            ["text"],
        )
        full_span = array(struct(lit(0), length("text"))).cast(SPANS_TYPE)
        duplicate_spans = when(col("owner") > col("first_owner"), full_span).otherwise(
            col("spans")
        )
        spans = occurrences.select("block", "offset", inline(duplicate_spans))
        return spans.select(
            "block",
            *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
        )

    def _spans_within(self, pieces: DataFrame) -> DataFrame:
        """Return the `spans` of each distinct `piece` that also occur in a piece with a smaller owner id.

        A passage shared by many documents skews its shard key with pieces that differ only in the surrounding text.
        Those pieces are searched again with full windows as anchors, so the differing text no longer shares an anchor.
        """
        key_sizes = pieces.groupBy("home").agg(F.sum(length("text")).alias("load"))
        hot_keys = stored(
            key_sizes.filter(col("load") > chunk_bytes(pieces.sparkSession)).select(
                "home"
            )
        )
        if self.anchor == self.window or hot_keys.isEmpty():
            return self._sort_shards(pieces)
        blocks = Blocks(
            lookup(pieces, hot_keys, ["home"], "left_semi").select(
                "piece", "owner", "text"
            )
        )
        spans = replace(self, anchor=self.window).repeated_spans(blocks)
        hot_key_spans = blocks.with_notes(
            spans, _get_piece_spans, f"piece long, spans {SPANS_TYPE}"
        )
        return self._sort_shards(
            lookup(pieces, hot_keys, ["home"], "left_anti")
        ).unionByName(hot_key_spans)

    def _sort_shards(self, pieces: DataFrame) -> DataFrame:
        """Suffix-sort each shard and return the duplicate spans per piece.

        Sorting is expensive per byte, so it gets more tasks than other shuffles. Beyond that limit, each task
        processes several shards sequentially.
        """
        spark = pieces.sparkSession
        num_shards = (
            pieces.agg(F.sum(length("text"))).first()[0] or 0
        ) * SHARDS_PER_CHUNK // chunk_bytes(spark) + 1
        num_tasks = min(
            max(num_shards, spark.sparkContext.defaultParallelism),
            TASKS_FACTOR * settings.shuffle_partitions(spark),
        )
        shard_in_task = pmod(xxhash64("home"), lit(-(-num_shards // num_tasks))).alias(
            "turn"
        )
        sharded = (
            pieces.repartition(num_tasks, "home")
            .select(shard_in_task, "piece", "owner", "text")
            .sortWithinPartitions("turn")
        )
        sort_partition = partial(
            self._sort_in_turn, qualify_path(spark, scratch_folder(spark))
        )
        spans = map_partitions(
            sharded, sort_partition, "piece long, start long, end long"
        )
        return stored(
            spans.groupBy("piece").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )

    def _offered_homes(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's anchors and each one's minimum shard key, with the low bit set if several rows share it."""
        content, lengths = from_binary(rows["text"])
        row_idx, starts, _, anchor_keys = find_anchor_runs(
            content, lengths, self.window, self.anchor
        )
        segment_idx = (starts - run_offsets(lengths)[row_idx]) // HOME_BYTES
        shard_keys = (
            mix64(
                mix64(rows["owner"].to_numpy())[row_idx] + segment_idx.astype(np.uint64)
            ).astype(np.uint32)
            << 1
        )
        order = np.argsort(anchor_keys)
        run_starts, _ = runs(anchor_keys[order])
        is_shared = np.minimum.reduceat(
            row_idx[order], run_starts
        ) != np.maximum.reduceat(row_idx[order], run_starts)
        return (
            anchor_keys[order[run_starts]],
            np.minimum.reduceat(shard_keys[order], run_starts) | is_shared,
        )

    def _cut_pieces(
        self, rows: pa.RecordBatch, totals: list[np.ndarray]
    ) -> pa.RecordBatch:
        content, lengths = from_binary(rows["text"])
        row_idx, starts, ends, anchor_keys = find_anchor_runs(
            content, lengths, self.window, self.anchor
        )
        shard_keys = totals[0][np.unique(anchor_keys, return_inverse=True)[1]]
        run_starts, counts = runs(
            row_idx, shard_keys, np.cumsum(anchor_keys % ANCHORS_PER_PIECE == 0)
        )
        window_counts = np.where(
            shard_keys[run_starts] > 0,
            ends[run_starts + counts - 1] - starts[run_starts],
            0,
        )

        piece_counts = -(-window_counts // MAX_PIECE_WINDOWS)
        run_idx = run_indices(piece_counts)
        offsets_in_run = positions_in_run(piece_counts) * MAX_PIECE_WINDOWS
        offsets = starts[run_starts[run_idx]] + offsets_in_run
        sizes = (
            np.minimum(window_counts[run_idx] - offsets_in_run, MAX_PIECE_WINDOWS)
            + self.window
            - 1
        )
        text_bytes = content.tobytes()
        return pa.record_batch(
            {
                "block": rows["block"].take(row_idx[run_starts[run_idx]]),
                "offset": offsets,
                "owner": rows["owner"].take(row_idx[run_starts[run_idx]]),
                "home": shard_keys[run_starts[run_idx]].astype(np.int64),
                "text": pa.array(
                    [
                        text_bytes[offset : offset + size]
                        for offset, size in zip(offsets, sizes)
                    ],
                    pa.binary(),
                ),
            }
        )

    def _sort_in_turn(
        self, spill_folder: str, chunks: Chunks
    ) -> Iterator[pa.RecordBatch]:
        batches = (
            chunk.slice(*run)
            for chunk in chunks
            for run in zip(*runs(chunk["turn"].to_numpy()))
        )
        for _, shard in groupby(batches, lambda batch: batch["turn"][0].as_py()):
            yield from self._sort_shard(spill_folder, self._contested(shard))

    def _contested(self, shard: Iterator[pa.RecordBatch]) -> Chunks:
        """Keep pieces that may share a window with another owner. Shards too large for memory are returned unfiltered."""
        anchor_length = max(1, self.window * 4 // 5)
        windows_per_anchor = (self.window - anchor_length + 2) // 2
        buffered = []
        remaining_bytes = self.memory_bytes // BYTES_PER_ANCHOR * windows_per_anchor
        for chunk in shard:
            buffered.append(chunk)
            if (remaining_bytes := remaining_bytes - chunk["text"].nbytes) < 0:
                return chain(buffered, shard)
        pieces = pa.Table.from_batches(buffered)
        row_idx, _, _, anchor_keys = find_anchor_runs(
            *from_binary(pieces["text"]), self.window, anchor_length
        )
        order = np.argsort(anchor_keys)
        run_starts, counts = runs(anchor_keys[order])
        owners = pieces["owner"].to_numpy()[row_idx[order]]
        is_shared = np.minimum.reduceat(owners, run_starts) != np.maximum.reduceat(
            owners, run_starts
        )
        candidate_idx = sorted_distinct(row_idx[order[np.repeat(is_shared, counts)]])
        return filter(len, pieces.take(candidate_idx).to_batches())

    def _sort_shard(
        self, spill_folder: str, chunks: Chunks
    ) -> Iterator[pa.RecordBatch]:
        with PageStore(spill_folder, self.memory_bytes) as pages:
            shard = _Shard(pages)
            duplicate_queue = PriorityQueue(pages)
            for positions in shard.repeats(
                sort_suffixes(shard.strings(chunks), self.window, pages), self.window
            ):
                duplicate_queue.push(positions.view(_POSITION_DTYPE))
            for records in duplicate_queue.drain():
                positions = records.view(np.int64)
                run_starts, counts = runs(positions - np.arange(len(positions)))
                pieces = shard.pieces_at(positions[run_starts])
                starts = positions[run_starts] - pieces["start"]
                ends = starts + counts + self.window - 1
                yield pa.record_batch(
                    {"piece": pieces["piece"], "start": starts, "end": ends}
                )


class _Shard:
    """Concatenates a shard's pieces and maps each position back to its piece."""

    def __init__(self, pages: PageStore):
        self._pieces = PagedArray(pages, _PIECE_DTYPE)
        self._piece_numbers = PagedArray(pages, np.uint32)

    def strings(self, chunks: Chunks) -> Iterator[np.ndarray]:
        for chunk in chunks:
            content, lengths = from_binary(chunk["text"])
            starts = len(self._piece_numbers) + run_offsets(lengths + 1)[:-1]
            self._piece_numbers.append(len(self._pieces) + run_indices(lengths + 1))
            self._pieces.append(
                np.column_stack([chunk["piece"], chunk["owner"], starts])
                .view(_PIECE_DTYPE)
                .ravel()
            )
            yield np.insert(content.astype(np.uint16) + 1, run_offsets(lengths)[1:], 0)

    def pieces_at(self, positions: np.ndarray) -> np.ndarray:
        return self._pieces.take(self._piece_numbers.take(positions))

    def repeats(self, suffixes: Suffixes, window: int) -> Iterator[np.ndarray]:
        """Yield the start positions of windows that also occur under a smaller owner id.

        Identical windows form a run of sorted suffixes. A batch's last run may continue into the next batch,
        so its positions with the smallest owner id so far are carried over.
        """
        carryover = np.empty(0, np.int64)
        for positions, lcp in suffixes:
            positions = np.concatenate([carryover, positions])
            run_starts = np.flatnonzero(
                np.concatenate([np.arange(len(carryover)) == 0, lcp < window])
            )
            counts = np.diff(run_starts, append=len(positions))
            owners = self.pieces_at(positions)["owner"]
            is_duplicate = owners > np.repeat(
                np.minimum.reduceat(owners, run_starts), counts
            )
            carryover = positions[run_starts[-1] :][~is_duplicate[run_starts[-1] :]]
            yield positions[is_duplicate]


def _lowest_homes(
    offers: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.minimum.reduceat(offers, starts) | (counts > 1)


def _zero_unless_shared(homes: np.ndarray) -> np.ndarray:
    return homes * (homes & 1)


@dataclass(frozen=True)
class _Cut:
    """A block's texts with a per-byte removal mask, `goes`."""

    content: np.ndarray
    lengths: np.ndarray
    goes: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, spans: pa.Table) -> "_Cut":
        content, lengths = from_binary(rows["text"])
        coverage = np.zeros(len(content) + 1, np.int32)
        np.add.at(coverage, spans["start"].to_numpy(), 1)
        np.add.at(coverage, spans["end"].to_numpy(), -1)
        return cls(content, lengths, np.cumsum(coverage, out=coverage)[:-1] > 0)

    def spans(self) -> pa.Array:
        row_offsets = run_offsets(self.lengths)
        boundaries = np.union1d(np.flatnonzero(changes(self.goes)), row_offsets)
        removed_idx = np.flatnonzero(self.goes[boundaries[:-1]])
        row_idx = np.searchsorted(row_offsets, boundaries[removed_idx], "right") - 1
        span_bounds = [
            boundaries[removed_idx] - row_offsets[row_idx],
            boundaries[removed_idx + 1] - row_offsets[row_idx],
        ]
        spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        return to_lists(spans, np.bincount(row_idx, minlength=len(self.lengths)))

    def kept_lengths(self) -> np.ndarray:
        return self.lengths - run_sums(self.goes, self.lengths, np.int32)

    def kept(self) -> pa.Array:
        return to_binary(self.content[~self.goes], self.kept_lengths())

    def widened_to_characters(self) -> "_Cut":
        is_continuation = self.content & 0xC0 == 0x80
        is_continuation[run_offsets(self.lengths)[:-1][self.lengths > 0]] = False
        removal_mask = self.goes.copy()
        while len(
            split_positions := np.flatnonzero(changes(removal_mask) & is_continuation)
        ):
            removal_mask[split_positions] = removal_mask[split_positions - 1] = True
        return replace(self, goes=removal_mask)


def _build_span_report(rows: pa.RecordBatch, spans: pa.Table) -> pa.RecordBatch:
    masked = _Cut.of(rows, spans)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": masked.lengths,
            "spans": masked.spans(),
            "kept": masked.kept(),
        }
    )


def _get_piece_spans(rows: pa.RecordBatch, spans: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        {"piece": rows["piece"], "spans": _Cut.of(rows, spans).spans()}
    )


def _remove_spans(rows: pa.RecordBatch, spans: pa.Table) -> pa.RecordBatch:
    masked = _Cut.of(rows, spans).widened_to_characters()
    should_keep = (masked.kept_lengths() > 0) | (masked.lengths == 0)
    return pa.record_batch({"row": rows["row"], "kept": masked.kept()}).filter(
        should_keep
    )

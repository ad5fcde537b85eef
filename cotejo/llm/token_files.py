"""Random-access binary file format for a tokenized corpus, using patched frame-of-reference (PFOR) blocks.

    blocks           concatenated token ids of the file's documents, encoded by `cotejo.llm.pfor`
    block index      start offset of each block, plus the end offset of the last (8 bytes each)
    document index   per document: id (8 bytes), non-null flag (1) and token count (8)
    footer           block count and document count (8 bytes each), then the magic bytes "PFORIDS1"

A `manifest` Parquet table in the same directory lists each file with its global token offset. Each task attempt
uses unique file names and Spark commits the manifest last, so it covers each document exactly once despite retries.
"""

from collections.abc import Iterator
from itertools import chain, count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from cotejo.llm.arrays import run_offsets, split_by_size, to_binary
from cotejo.llm.pfor import BLOCK_IDS, decode_blocks, encode_blocks
from cotejo.llm.tables import doc_id, sanitized_text
from cotejo.llm.tasks import Chunks, map_partitions, stored
from cotejo.llm.tokens import encoder_of, broadcast_tokenizer
from cotejo.operators.ordered import OrderedGroups
from cotejo.sources.files import exists
from cotejo.sources.workers import open_folder, qualify_path, ship_library

MAGIC_BYTES = b"PFORIDS1"
BLOCK_OFFSET_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("mark", "S8")])

IDS_PER_BATCH = 1 << 18
IDS_PER_READ_TASK = 1 << 25


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    eos_id: int,
    percentile: float = 90,
    ids_per_file: int = 1 << 26,
) -> None:
    """Tokenize each (`doc_id`, `text`) row, append `eos_id`, and write the tokens to `folder` in `doc_id` order.

    Files roll over once they reach `ids_per_file` tokens, but a document is never split across files. Null or empty
    text produces only `eos_id`. Null document ids sort last, ties are broken by text hash, and duplicate rows are
    preserved. Other columns are ignored, and empty input produces an empty manifest. Raises `FileExistsError` if
    `folder` already contains a completed corpus.
    """
    spark = documents.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a tokenized corpus")
    output_dir = qualify_path(spark, folder)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)

    def write_partition(chunks: Chunks) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(output_dir)
        part = TaskContext.get().partitionId()
        chunks = iter(chunks)
        for file_num, first_chunk in zip(count(), chunks):
            name = f"ids-{part:06}-{file_num:04}-{uuid4().hex}.pfor"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{name}") as sink:
                writer = _Writer(sink, percentile)
                for chunk in chain([first_chunk], chunks):
                    writer.add(
                        chunk["doc_id"],
                        *encoder_of(tokenizer_bc.value).encode(chunk["text"], eos_id),
                    )
                    if writer.n_tokens >= ids_per_file:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [name],
                    "part": [part],
                    "number": [file_num],
                    "n_tokens": [writer.n_tokens],
                }
            )

    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    tiebreakers = [
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    ]
    partitioned_df = documents.select(
        doc_id(), sanitized_text(), *tiebreakers
    ).repartitionByRange(*sort_keys)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    files_df = stored(
        map_partitions(
            sorted_df,
            write_partition,
            "file string, part long, number long, n_tokens long",
        )
    )
    offsets_df = (
        OrderedGroups(files_df, [], ["part", "number"])
        .running_sum("end", col("n_tokens"))
        .rows()
    )
    manifest_df = offsets_df.select(
        "file", (col("end") - col("n_tokens")).alias("start"), "n_tokens"
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds the token ids packed as little-endian unsigned 32-bit integers.
    """
    input_dir = qualify_path(spark, folder)

    def read_partition(batches: Chunks) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(input_dir)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as input_file:
                yield from TokenFile(input_file).document_batches(entry["start"])

    ship_library(spark)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    n_files, n_tokens = manifest_df.agg(F.count("*"), F.sum("n_tokens")).first()
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism, (n_tokens or 0) // IDS_PER_READ_TASK
    )
    partitioned_df = manifest_df.repartition(max(min(n_partitions, n_files), 1))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for a single token file, suitable for data loaders."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        end = source.size() - FOOTER_DTYPE.itemsize
        if (
            end < 0
            or (footer := self._read(end, 1, FOOTER_DTYPE)[0])["mark"] != MAGIC_BYTES
        ):
            raise ValueError("This is not a complete token file")
        end -= footer["documents"] * DOCUMENT_DTYPE.itemsize
        self.documents = self._read(end, footer["documents"], DOCUMENT_DTYPE)
        n_offsets = footer["blocks"] + 1
        self._block_starts = self._read(
            end - n_offsets * BLOCK_OFFSET_DTYPE.itemsize, n_offsets, BLOCK_OFFSET_DTYPE
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`), reading only the blocks that contain them."""
        offsets = self._block_starts[start // BLOCK_IDS : -(-end // BLOCK_IDS) + 1]
        data = self._read(offsets[0], offsets[-1] - offsets[0], np.dtype(np.uint8))
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_IDS :][
            : end - start
        ]

    def document_batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        offsets = run_offsets(self.documents["n_tokens"])
        for start, end in split_by_size(self.documents["n_tokens"], IDS_PER_BATCH):
            doc_ids, has_id, lengths = (
                self.documents[name][start:end].copy() for name in DOCUMENT_DTYPE.names
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=~has_id),
                    "start": base_offset + offsets[start:end],
                    "n_tokens": lengths,
                    "ids": to_binary(
                        self.ids(offsets[start], offsets[end]).astype(
                            "<u4", copy=False
                        ),
                        lengths,
                    ),
                }
            )

    def _read(self, offset: int, n_items: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(n_items * dtype.itemsize, offset), dtype
        )


class _Writer:
    """Streams encoded blocks to `sink`, buffering only the two indexes and the trailing partial block."""

    def __init__(self, sink: pa.NativeFile, percentile: float):
        self.n_tokens = 0
        self._sink = sink
        self._percentile = percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._documents.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0), doc_ids.is_valid(), lengths], DOCUMENT_DTYPE
            )
        )
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) // BLOCK_IDS * BLOCK_IDS]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        offsets = run_offsets(np.concatenate(self._block_sizes)).astype(
            BLOCK_OFFSET_DTYPE
        )
        doc_index = np.concatenate(self._documents)
        for section in (
            offsets,
            doc_index,
            np.array((len(offsets) - 1, len(doc_index), MAGIC_BYTES), FOOTER_DTYPE),
        ):
            self._sink.write(section.tobytes())

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), IDS_PER_BATCH):
            data, block_sizes = encode_blocks(
                token_ids[start : start + IDS_PER_BATCH], self._percentile
            )
            self._sink.write(data)
            self._block_sizes.append(block_sizes)

"""Partitioned Parquet tables with atomic commits and idempotent batch writes.

Overwriting partitions in place loses rows if a job fails between the delete and the write. Instead,
each change is written to a new directory under `data/`, and a manifest under `commits/` then records
which directories make up each partition and which of their files have been replaced. A failed job
leaves the table unchanged, and readers never see a partial write. Files hold a bounded number of rows,
sorted by key, and an update rewrites only the files that contain its keys.

Files are never deleted: `unused_files` lists what a retention policy may remove. Each table supports
one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import nullcontext
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from uuid import uuid4
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from cotejo import settings
from cotejo.operators.joins import lookup, anti_join_keys
from cotejo.operators.rules import all_of
from cotejo.sources import files

PARTITION = "part"
IDS_PER_RANGE = 32_768

# Each partition's keys are hashed across at least this many write tasks. Rebalancing then coalesces small shuffle
# partitions and splits large ones, so a small load produces one file and a large load gets dedicated tasks.
MIN_WRITERS = 4
_WRITER = "_writer"
_FILE = "_file"

# When a partition exceeds this many appends, the smaller half of its writes is compacted. This keeps a
# long-running stream from accumulating small files while rarely rewriting large ones.
MAX_APPENDS = 64

# Rows rewritten without a shuffle are sorted by the task that reads them. This cap keeps that sort in memory.
REWRITE_BYTES = 16 << 20


@dataclass(frozen=True)
class TableLayout:
    """A table's partition expression, as a function of its bucket count, and the sort column for its files."""

    partition: Callable[[int], Column]
    sort_by: str


def by_id_range(column: str) -> TableLayout:
    """Bucket by ID range, so consecutive new loads touch few buckets regardless of the bucket count."""
    return TableLayout(
        lambda num_buckets: expr(f"pmod({column} div {IDS_PER_RANGE}, {num_buckets})"),
        column,
    )


def by_hash(column: str) -> TableLayout:
    return TableLayout(
        lambda num_buckets: pmod(xxhash64(column), lit(num_buckets)), column
    )


def by_month(year_col: str, month_col: str, sort_by: str) -> TableLayout:
    """Partition by calendar month, with partition values such as 202403."""
    return TableLayout(lambda _: col(year_col) * 100 + col(month_col), sort_by)


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: the write IDs in each partition and the logically deleted files in each directory."""

    buckets: int
    number: int = 0
    batch_id: int | None = None
    schema: dict | None = None
    writes: dict[str, list[str]] = field(default_factory=dict)
    dropped: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class PendingWrite:
    """Data that has been written but not yet committed."""

    based_on: _Commit
    write_id: str
    partitions: list[str]
    rows: DataFrame


def _folder(write_id: str, partition: str) -> str:
    return f"{write_id}/{PARTITION}={partition}"


def _commit_name(number: int) -> str:
    return f"{number:012}.json"


def _relative_input_files(df: DataFrame) -> set[str]:
    return {"/".join(path.split("/")[-3:]) for path in df.inputFiles()}


def files_with_ids(df: DataFrame, file_ids: DataFrame) -> list[str]:
    """Return the input files of `df` whose `StoredTable.file_id` is in the single-column DataFrame `file_ids`."""
    target_ids = {row[0] for row in file_ids.distinct().collect()}
    return sorted(
        name
        for name in _relative_input_files(df)
        if crc32(name.partition("=")[2].encode()) in target_ids
    )


class StoredTable:
    """A Parquet table at `path`. Passing a streaming `batch_id` to a write makes replaying that batch a no-op."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._commits = f"{path}/commits"
        self._known = _Commit(settings.table_buckets(spark))

    def exists(self) -> bool:
        return self._latest().number > 0

    def has_batch(self, batch_id: int | None) -> bool:
        last_batch_id = self._latest().batch_id
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def read(self, partitions: Iterable[int | str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later commits do not affect the result."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        partition_names = (
            commit.writes if partitions is None else {str(name) for name in partitions}
        )
        folders = [
            _folder(write_id, name)
            for name in partition_names
            for write_id in commit.writes.get(name, ())
        ]
        remaining_files = self._live_files(
            folder for folder in folders if folder in commit.dropped
        )
        return self.read_files(
            [
                *(folder for folder in folders if folder not in commit.dropped),
                *remaining_files,
            ]
        )

    def read_files(self, relative_paths: Iterable[str]) -> DataFrame:
        return self._scan(StructType.fromJson(self._latest().schema), relative_paths)

    def file_id(self) -> Column:
        """Return a checksum of each row's partition and file name, much cheaper to aggregate than the names.

        Checksums can collide, so use this to select files only where false positives are harmless.
        """
        return F.crc32(concat_ws("/", self._partition(), "_metadata.file_name"))

    def files_holding(
        self,
        keys: DataFrame,
        besides: Sequence[str] = (),
        like: DataFrame | None = None,
    ) -> list[str]:
        """Return the files containing a row that matches one of the distinct `keys`. Only key columns are read.

        Files in `besides` are excluded from both the scan and the result. See `replace` for `like`.
        """
        if not self.exists() or _relative_input_files(
            candidates := self.read_around(keys)
        ).issubset(besides):
            return []
        file_keys = candidates.select(
            *keys.columns, substring_index("_metadata.file_path", "/", -3).alias(_FILE)
        )
        if besides:
            file_keys = file_keys.filter(~col(_FILE).isin(*besides))
        matches = lookup(file_keys, keys, keys.columns, "left_semi", like=like)
        return [row[0] for row in matches.select(_FILE).distinct().collect()]

    def read_where(self, **values: object) -> DataFrame:
        """Read the rows whose layout columns equal the given values, such as one load or one month."""
        schema = self.read(()).schema
        literals = {
            name: lit(value).cast(schema[name].dataType)
            for name, value in values.items()
        }
        df = self.read(self.partitions_of(self.spark.range(1).withColumns(literals)))
        return df.filter(all_of(col(name) == value for name, value in literals.items()))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read candidate matches for `df`, pruned to its partitions and its min/max range of the sort column."""
        sort_key = col(self.layout.sort_by)
        partitions, min_key, max_key = df.agg(
            collect_set(self._partition()), F.min(sort_key), F.max(sort_key)
        ).first()
        return self.read(partitions).filter(
            sort_key.between(lit(min_key), lit(max_key))
        )

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match one of the distinct `keys`, scanning only their partitions."""
        candidates = self.read_around(keys)
        return lookup(candidates, keys, keys.columns, "left_semi").select(
            candidates.columns
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`; the table layout bounds the result size."""
        return [
            str(row[0]) for row in df.select(self._partition()).distinct().collect()
        ]

    def draft(
        self, df: DataFrame, retained_df: DataFrame | None = None
    ) -> PendingWrite:
        """Stage `df` without making it visible to readers, so it can be validated before committing.

        `retained_df` adds rows read directly from this table's files. They already follow the layout and skip the shuffle.
        """
        base_commit = self._latest()
        write_id = uuid4().hex
        folder = f"{self.path}/data/{write_id}"
        num_writers = max(
            MIN_WRITERS,
            2 * settings.shuffle_partitions(self.spark) // base_commit.buckets,
        )
        writer_index = pmod(F.hash(self.layout.sort_by), lit(num_writers))
        partitioned_df = df.withColumns(
            {PARTITION: self._partition(), _WRITER: writer_index}
        )
        partitioned_df = partitioned_df.hint("rebalance", PARTITION, _WRITER).drop(
            _WRITER
        )
        if retained_df is not None:
            partitioned_df = partitioned_df.unionByName(
                retained_df.withColumn(PARTITION, self._partition())
            )
        sorted_df = partitioned_df.sortWithinPartitions(PARTITION, self.layout.sort_by)
        df_writer = sorted_df.write.option(
            "maxRecordsPerFile", settings.max_rows_per_file(self.spark)
        )
        with (
            nullcontext()
            if retained_df is None
            else settings.scan_limit(self.spark, REWRITE_BYTES)
        ):
            df_writer.parquet(folder, partitionBy=PARTITION, compression="zstd")
        partition_names = [
            name.removeprefix(f"{PARTITION}=")
            for name in files.list_names(self.spark, folder)
        ]
        staged_df = self._scan(
            df.schema, [_folder(write_id, name) for name in partition_names]
        )
        return PendingWrite(base_commit, write_id, partition_names, staged_df)

    def commit(
        self,
        pending_write: PendingWrite,
        overwrite_partitions: Iterable[str] | None = None,
        batch_id: int | None = None,
        dropping: Iterable[str] = (),
    ) -> None:
        """Commit a pending write, replacing the files in `dropping` and `overwrite_partitions` (default: all partitions).

        Raises `FileExistsError` if another run has committed since the pending write started.
        """
        base_commit = pending_write.based_on
        replaced_partitions = set(
            base_commit.writes if overwrite_partitions is None else overwrite_partitions
        )
        dropped = defaultdict(list, deepcopy(base_commit.dropped))
        for folder, name in (file.rsplit("/", 1) for file in dropping):
            dropped[folder].append(name)
        changed_folders = (
            folder
            for folder in dropped
            if dropped[folder] != base_commit.dropped.get(folder)
        )
        removed_folders = {
            folder
            for folder in changed_folders
            if set(dropped[folder]) >= set(self._names(folder))
        }
        removed_folders |= {
            _folder(write_id, name)
            for name in replaced_partitions
            for write_id in base_commit.writes.get(name, ())
        }

        writes = {
            name: [
                write_id
                for write_id in write_ids
                if _folder(write_id, name) not in removed_folders
            ]
            for name, write_ids in base_commit.writes.items()
        }
        for name in pending_write.partitions:
            writes[name] = [*writes.get(name, ()), pending_write.write_id]
        dropped = {
            folder: names
            for folder, names in dropped.items()
            if folder not in removed_folders
        }
        batch_id = base_commit.batch_id if batch_id is None else batch_id
        new_commit = _Commit(
            base_commit.buckets,
            base_commit.number + 1,
            batch_id,
            pending_write.rows.schema.jsonValue(),
            writes,
            dropped,
        )
        files.write_text_atomically(
            self.spark,
            self._commits,
            _commit_name(new_commit.number),
            json.dumps(asdict(new_commit)),
        )
        self._known = new_commit
        if files_to_compact := self._live_files(self._small_folders()):
            self.commit(
                self.draft(self.read_files(files_to_compact)),
                (),
                dropping=files_to_compact,
            )

    def overwrite(self, df: DataFrame) -> None:
        self.commit(self.draft(df))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        if not self.has_batch(batch_id):
            self.commit(self.draft(df), (), batch_id)

    def replace(
        self,
        keys: DataFrame,
        df: DataFrame,
        batch_id: int | None = None,
        like: DataFrame | None = None,
    ) -> None:
        """Atomically delete all rows that match one of the distinct `keys` and insert `df`.

        Only files containing a matching key are rewritten. `like` is an optional smaller DataFrame with the same
        hot keys, sampled instead of this table to detect skew.
        """
        if self.has_batch(batch_id):
            return
        if files_to_rewrite := self.files_holding(keys, like=like):
            df = df.unionByName(
                anti_join_keys(self.read_files(files_to_rewrite), keys, like)
            )
        self.commit(self.draft(df), (), batch_id, files_to_rewrite)

    def merge(
        self,
        changes: DataFrame,
        key_cols: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert `changes` by applying `merge_fn` to their union with the files that match on non-null `key_cols`."""
        if self.has_batch(batch_id):
            return
        files_to_rewrite = self.files_holding(changes.select(*key_cols).distinct())
        combined_df = (
            changes.unionByName(self.read_files(files_to_rewrite))
            if files_to_rewrite
            else changes
        )
        self.commit(self.draft(merge_fn(combined_df)), (), batch_id, files_to_rewrite)

    def unused_files(self) -> list[str]:
        """Return the paths of replaced files and orphaned uncommitted files. Call only while no job is writing."""
        writes = self._latest().writes
        live_files = set(
            self._live_files(
                _folder(write_id, name)
                for name, write_ids in writes.items()
                for write_id in write_ids
            )
        )
        folders = (
            f"{write_id}/{name}"
            for write_id in self._names("")
            for name in self._names(write_id)
        )
        all_files = (
            f"{folder}/{name}" for folder in folders for name in self._names(folder)
        )
        return [
            f"{self.path}/data/{file}" for file in all_files if file not in live_files
        ]

    def _latest(self) -> _Commit:
        """Return the latest commit. Numbers are consecutive, so list the log only if the cached commit has a successor."""
        if files.exists(
            self.spark, f"{self._commits}/{_commit_name(self._known.number + 1)}"
        ):
            latest_manifest = files.list_names(self.spark, self._commits)[-1]
            self._known = _Commit(
                **json.loads(
                    files.read_text(self.spark, f"{self._commits}/{latest_manifest}")
                )
            )
        return self._known

    def _partition(self) -> Column:
        return coalesce(self.layout.partition(self._latest().buckets), lit(-1))

    def _names(self, folder: str) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/data/{folder}")

    def _live_files(self, folders: Iterable[str]) -> list[str]:
        dropped = self._latest().dropped
        live_by_folder = (
            (folder, set(self._names(folder)).difference(dropped.get(folder, ())))
            for folder in folders
        )
        return [
            f"{folder}/{name}"
            for folder, names in live_by_folder
            for name in sorted(names)
        ]

    def _small_folders(self) -> Iterator[str]:
        for name, write_ids in self._latest().writes.items():
            if len(write_ids) > MAX_APPENDS:
                folders = [_folder(write_id, name) for write_id in write_ids]
                folders.sort(
                    key=lambda folder: files.size(
                        self.spark, f"{self.path}/data/{folder}"
                    )
                )
                yield from folders[: MAX_APPENDS // 2 + 1]

    def _scan(self, schema: StructType, relative_paths: Iterable[str]) -> DataFrame:
        if not (paths := [f"{self.path}/data/{name}" for name in relative_paths]):
            return self.spark.range(0).select(
                [lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class MergeOnReadTable(StoredTable):
    """An append-only table in which newer rows can supersede older ones.

    Write cost depends on the size of a change, not on its key distribution. `resolve` filters out superseded rows
    on every read and removes them permanently during compaction, so it must be correct for any subset of rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, layout)
        self._resolve = resolve

    def read_files(self, relative_paths: Iterable[str]) -> DataFrame:
        return self._resolve(super().read_files(relative_paths))

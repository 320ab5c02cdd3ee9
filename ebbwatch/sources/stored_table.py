"""Parquet tables with atomic overwrites and upserts.

    <table>/data/<id>/        immutable Parquet directories
    <table>/commits/<n>.json  the directories in each partition, and the job's progress

Each write creates a new directory before the next commit file, so an interrupted job leaves the
previous version readable. A table can be range-partitioned on one column, in which case updates
read and write only the affected partitions. Nothing is ever deleted: directories no longer listed
in `live_folders` are left to the storage retention policy. Concurrent writers to the same table
are not supported.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ebbwatch import settings
from ebbwatch.functions.numbers import integer_divide
from ebbwatch.sources import files

# Compact a partition into one directory once it has this many change sets. This bounds its file
# count and the number of versions per key that a reader must merge.
MAX_CHANGE_SETS = 32

# Keeping one writer open per range partition lets tasks skip a sort that would spill to disk.
_WRITER_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Files per task and per range that a load may write beyond its input file count to avoid a shuffle.
_FILE_SLACK = 2

_SEQUENCE = "_commit"
_RANGE = "key_range"
_WHOLE_TABLE = ""

Selection = Callable[[DataFrame], DataFrame]


class RangePartitioning(NamedTuple):
    """Partitioning of a non-null, immutable integer column into ranges of `width` values."""

    column: str
    width: int


# User IDs are 32-bit integers, so there are at most 16,384 range partitions.
USER_RANGES = RangePartitioning("user_id", 1 << 18)


class StoredTable:
    """A table at `path`, as of its latest commit. `key` lists its non-null primary key columns.

    `key` and `ranges` only apply to new tables. Existing tables use their committed metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        ranges: RangePartitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.version = self._latest_version()
        self._state = {
            "key": list(key),
            "ranges": ranges,
            "partitions": {},
            "progress": {},
        }
        if self.exists:
            self._state = json.loads(
                files.read_text(spark, self._commit_path(self.version))
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def progress(self) -> dict:
        """Job progress metadata committed with the data, such as the last processed batch."""
        return self._state["progress"]

    @property
    def live_folders(self) -> list[str]:
        """The Parquet directories referenced by the current table version."""
        return [
            folder
            for name in self._state["partitions"]
            for folder in self._folders(name)
        ]

    def read(
        self, near: DataFrame | None = None, only: Selection | None = None
    ) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame.

        `near` prunes the scan to the range partitions that its rows belong to. `only` filters rows
        before versions are merged, which avoids shuffling the excluded rows. It must depend only
        on columns that are immutable for a given key.
        """
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return self._read(
            self._state["partitions"] if near is None else self._touched(near), only
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before any data is written."""
        if not self.exists:
            self._commit({}, schema=schema.jsonValue())

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by range partition to reduce the number of output files."""
        if not self._state["ranges"]:
            return rows
        return (
            rows.withColumn(_RANGE, self._range())
            .hint("rebalance", _RANGE)
            .drop(_RANGE)
        )

    def load(
        self, rows: DataFrame, n_tasks: int = 0, max_files: float = math.inf
    ) -> None:
        """Overwrite the table like `replace`, but shuffle only to avoid writing too many files.

        The check takes an extra scan, so `rows` should be cheap to read twice. If known, pass the
        number of input tasks as `n_tasks` and the worst-case output file count (one per task and
        range) as `max_files`. If that count is low enough, the rows are read only once.
        """
        needs_shuffle = self._is_scattered(rows, n_tasks, max_files)
        written = self._write(self.gather(rows) if needs_shuffle else rows)
        self._commit({}, schema=rows.schema.jsonValue(), partitions=written)

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **progress
    ) -> None:
        """Overwrite the table with `rows`, creating it if it does not exist.

        Use `partition_by` only for tables that are not range-partitioned and always overwritten.
        """
        written = self._write(self.gather(rows), partition_by)
        self._commit(progress, schema=rows.schema.jsonValue(), partitions=written)

    def append(self, rows: DataFrame, **progress) -> None:
        """Append rows to a table without a primary key, creating it if it does not exist."""
        if not self.exists:
            self.replace(rows, **progress)
            return
        self.compact(MAX_CHANGE_SETS)
        existing = self._state["partitions"]
        written = self._write(self.gather(rows))
        updated = {
            name: existing.get(name, []) + new_ids for name, new_ids in written.items()
        }
        self._commit(progress, partitions=existing | updated)

    def upsert(self, rows: DataFrame, **progress) -> None:
        """Upsert `rows` by writing them as a change set. Keys must be unique within `rows`."""
        if not self._state["key"]:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        if self.exists:
            rows = rows.withColumn(_SEQUENCE, F.lit(self.version + 1).cast("long"))
        self.append(rows, **progress)

    def rewrite(self, near: DataFrame, transform: Selection) -> None:
        """Rewrite the partitions that the rows of `near` belong to by applying `transform`.

        This writes more data than `upsert`, but later reads are plain scans with no merge step.
        Rows are not repartitioned before writing, so `transform` should call `gather` on any rows
        that it adds or shuffles.
        """
        self._rewrite(self._touched(near), transform)

    def compact(self, min_changes: int = 1) -> None:
        """Compact each partition with at least `min_changes` change sets into one directory."""
        names = [
            name
            for name, ids in self._state["partitions"].items()
            if len(ids) > min_changes
        ]
        if names:
            self._rewrite(names, self.gather)

    def _read(
        self, partitions: Collection[str], only: Selection | None = None
    ) -> DataFrame:
        key_cols = self._state["key"]
        schema = StructType.fromJson(self._state["schema"])
        partition_folders = [self._folders(name) for name in partitions]

        def scan(layers: slice, *extra_fields: StructField) -> DataFrame:
            read_schema = StructType([*schema, *extra_fields])
            paths = (
                folder for folders in partition_folders for folder in folders[layers]
            )
            df = self.spark.read.schema(read_schema).parquet(*paths)
            return (only(df) if only else df).select(*read_schema.names)

        n_layers = max(map(len, partition_folders), default=0)
        if not key_cols or n_layers < 2:
            return scan(slice(None))
        changes_df = scan(slice(1, None), StructField(_SEQUENCE, LongType()))
        unchanged_df = scan(slice(1)).join(
            changes_df.select(*key_cols), key_cols, "left_anti"
        )
        if n_layers > 2:
            newest_first = Window.partitionBy(*key_cols).orderBy(F.desc(_SEQUENCE))
            ranked_df = changes_df.withColumn(
                "_rank", F.row_number().over(newest_first)
            )
            changes_df = ranked_df.filter("_rank = 1")
        return unchanged_df.select(*schema.names).union(
            changes_df.select(*schema.names)
        )

    def _rewrite(self, partitions: Collection[str], transform: Selection) -> None:
        unchanged = dict(self._state["partitions"])
        for name in partitions:
            unchanged.pop(name, None)
        self._commit(
            {}, partitions=unchanged | self._write(transform(self._read(partitions)))
        )

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> dict[str, list[str]]:
        """Write `rows` to a new directory and map each written partition to that directory's ID."""
        folder_id = uuid.uuid4().hex
        folder = f"{self.path}/data/{folder_id}"
        if not self._state["ranges"]:
            rows.write.partitionBy(*partition_by).parquet(folder)
            return {_WHOLE_TABLE: [folder_id]}
        with settings.defaults(rows.sparkSession, _WRITER_DEFAULTS):
            rows.withColumn(_RANGE, self._range()).write.partitionBy(_RANGE).parquet(
                folder
            )
        names = files.list_names(self.spark, folder)
        return {name: [folder_id] for name in names if name.startswith(_RANGE)}

    def _is_scattered(self, rows: DataFrame, n_tasks: int, max_files: float) -> bool:
        """Return whether writing `rows` without a shuffle would produce too many files."""
        n_input_files = len(rows.inputFiles())
        if max_files <= _FILE_SLACK * n_tasks + n_input_files:
            return False
        pairs_df = rows.select(
            F.spark_partition_id().alias("task"), self._range().alias(_RANGE)
        )
        n_output_files, n_baseline_files = (
            pairs_df.distinct()
            .selectExpr("count(*)", f"count(DISTINCT task) + count(DISTINCT {_RANGE})")
            .first()
        )
        return n_output_files > _FILE_SLACK * n_baseline_files + n_input_files

    def _touched(self, rows: DataFrame) -> list[str]:
        if not self._state["ranges"]:
            return [_WHOLE_TABLE]
        range_ids = rows.select(self._range()).distinct().collect()
        return [f"{_RANGE}={range_id}" for (range_id,) in range_ids]

    def _range(self) -> Column:
        return (
            integer_divide(*self._state["ranges"])
            if self._state["ranges"]
            else F.lit(0)
        )

    def _commit(self, progress: dict, **updates) -> None:
        state = {**self._state, **updates, "progress": {**self.progress, **progress}}
        files.create_text(
            self.spark, self._commit_path(self.version + 1), json.dumps(state)
        )
        self.version, self._state = self.version + 1, state

    def _folders(self, partition: str) -> list[str]:
        """Return a partition's data directories, oldest first."""
        ids = self._state["partitions"].get(partition, [])
        return [f"{self.path}/data/{folder_id}/{partition}" for folder_id in ids]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every commit file.
        """
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

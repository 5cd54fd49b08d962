"""Plain Parquet tables with atomic, crash-safe updates.

Parquet has no transactions, and a table cannot be overwritten while it is being read. Every change is therefore written
in full to a fixed staging folder next to the table, then committed with a marker file. New data is moved into the table
and replaced partitions are overwritten. Wherever a run fails, `read` returns the old table before the commit and the
new one after it. The next writer overwrites the same folders, which cleans up any partial output.
Only one writer is supported at a time, and tools that read the folders directly should wait for it to finish.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from starcart.filesystem import FileSystem
from starcart.model import TableSpec
from starcart.operators.skew import lookup_join
from starcart.workspace import run_concurrently, unique_name

PART_BYTES_SETTING = "spark.starcart.tables.partBytes"
DEFAULT_PART_BYTES = 64 * 1024 * 1024

# A partition is compacted once it exceeds this many appends.
MAX_ADDITIONS = 16

# Repartitioning rewrites the whole table, so leave headroom for it to grow by this factor.
_GROWTH_FACTOR = 4

Transform = Callable[[DataFrame], DataFrame]
Parts = Iterable[str]

# Partitions are identified by their folder name, `column=value`. This sentinel refers to the table root.
_UNPARTITIONED = ""
_HASH_COLUMN_PREFIX = "hash_of_"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class StoredTable:
    """A Parquet table stored at `base_path`/`spec.name`."""

    def __init__(self, spark: SparkSession, base_path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{base_path}/{spec.name}"
        self._pending = f"{base_path}/_pending/{spec.name}"
        self._marker = f"{self._pending}.json"
        self._files = FileSystem(spark)

    def exists(self) -> bool:
        return self._files.exists(self.path) or self._replaced() is not None

    def scan(self) -> DataFrame:
        """Scan the table's files directly, exposing Spark's `_metadata` column. The table folder must exist."""
        return self._scan(self.path, [_UNPARTITIONED])

    def read(self) -> DataFrame:
        """Read all rows. Returns an empty DataFrame if the table does not exist."""
        return self._read({_UNPARTITIONED})

    def stored_bytes(self) -> int:
        return self._files.usage(self.path)[1]

    @property
    def revision(self) -> str | None:
        """An ID that changes when external rows are loaded, used to detect stale derived data."""
        return self._state().get("revision")

    def recover(self) -> None:
        """Finish applying a change that was committed but not yet published to the table folder."""
        if (replaced := self._replaced()) is None:
            return
        run_concurrently(
            self.spark, *[partial(self._replace, part) for part in replaced]
        )
        if _UNPARTITIONED not in replaced:
            for name in set(self._files.data_names(self._pending)) - set(replaced):
                self._files.move(f"{self._pending}/{name}", f"{self.path}/{name}")
            self._files.make_folder(self.path)
        self._files.write_text(self._marker, json.dumps({"revision": self.revision}))

    def _change(
        self,
        rows: DataFrame,
        partition_col: str | None,
        replaced: Parts | None,
        revision: str | None,
    ) -> None:
        """Commit and publish `rows`, overwriting the `replaced` partitions or, if None, those present in `rows`."""
        self._commit(rows, partition_col, replaced, revision)
        self.recover()

    def _commit(
        self,
        rows: DataFrame,
        partition_col: str | None,
        replaced: Parts | None,
        revision: str | None,
    ) -> None:
        _overwrite(rows, self._pending, partition_col)
        replaced = set(self._parts(self._pending) if replaced is None else replaced) & {
            _UNPARTITIONED,
            *self._parts(self.path),
        }
        self._files.write_text(
            self._marker,
            json.dumps({"revision": revision, "replaced": sorted(replaced)}),
        )

    def _replace(self, part: str) -> None:
        """Overwrite a partition with its staged rows, if any, coalescing to the staged file count."""
        if part == _UNPARTITIONED and (partitions := self._parts(self._pending)):
            self._write(
                self._scan(self._pending, partitions),
                self.path,
                partitions[0].partition("=")[0],
            )
            return
        staged_df = self._rows(self._pending, {part}).drop(
            *filter(None, [self.spec.partition_column])
        )
        num_files = max(len(self._files.data_names(f"{self._pending}/{part}")), 1)
        sort_cols = [name for name in self.spec.sort_key if name in staged_df.columns]
        self._write(
            staged_df.coalesce(num_files).sortWithinPartitions(sort_cols),
            f"{self.path}/{part}",
            None,
        )

    def _write(self, rows: DataFrame, path: str, partition_col: str | None) -> None:
        _overwrite(rows, path, partition_col)

    def _read(self, partitions: set[str]) -> DataFrame:
        """Read `partitions` as of the last commit, without listing or opening any others."""
        if (replaced := self._replaced()) is None:
            return self._rows(self.path, partitions)
        retained = (
            set(self._parts(self.path))
            if replaced and _UNPARTITIONED in partitions
            else partitions
        )
        retained = set() if _UNPARTITIONED in replaced else retained - set(replaced)
        return self._rows(self.path, retained).unionByName(
            self._rows(self._pending, partitions)
        )

    def _rows(self, path: str, partitions: set[str]) -> DataFrame:
        existing = [
            part for part in sorted(partitions) if self._files.exists(f"{path}/{part}")
        ]
        return (
            self._scan(path, existing).selectExpr(*self.spec.columns)
            if existing
            else self.spec.empty(self.spark)
        )

    def _scan(self, path: str, partitions: Parts) -> DataFrame:
        reader = self.spark.read.schema(self.spec.schema).option("basePath", path)
        return reader.parquet(*[f"{path}/{part}" for part in partitions])

    def _parts(self, path: str) -> list[str]:
        return self._files.names(path, "*=*")

    def _state(self) -> dict:
        return json.loads(self._files.read_text(self._marker) or "null") or {}

    def _replaced(self) -> list[str] | None:
        """Return the partitions replaced by an unpublished commit, or None if there is no such commit."""
        return self._state().get("replaced")


class UnpartitionedTable(StoredTable):
    """A table that is overwritten in full, such as a dimension."""

    def overwrite(self, rows: DataFrame, revision: str | None = None) -> None:
        """Atomically overwrite the table."""
        self.recover()
        self._change(
            rows.select(*self.spec.columns),
            None,
            [_UNPARTITIONED] if self.exists() else [],
            revision,
        )

    def update(self, change: Transform) -> DataFrame:
        """Atomically overwrite the table with `change` applied to its existing rows.

        Returns the output of `change`, including columns outside the table schema. It is valid until the next write.
        """
        self.recover()
        updated_df = change(self.read())
        self._change(updated_df, None, [_UNPARTITIONED], self.revision)
        return self.spark.read.schema(updated_df.schema).parquet(self._pending)


class KeyedTable(UnpartitionedTable):
    """A table that supports lookups and updates by key without a full scan or rewrite.

    Once a keyed write finds it larger than the target partition size, the table is hash-partitioned on its distribution
    key into `hash_of_N=I` folders, and repartitioned as it grows.
    """

    def fill(
        self, rows: DataFrame, expected_bytes: int, revision: str | None = None
    ) -> None:
        """Like `overwrite`, but choose the partition count up front from `expected_bytes`."""
        self.recover()
        self._change(
            *self._hashed(rows, self._ways_for(expected_bytes)),
            [_UNPARTITIONED] if self.exists() else [],
            revision,
        )
        self.fit()

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose distribution key is in `keys_df`."""
        self.recover()
        return lookup_join(
            self._read(self._parts_of(keys_df)),
            keys_df,
            self.spec.distribution_key,
            "left_semi",
        )

    def update_keys(self, keys_df: DataFrame, change: Transform) -> None:
        """Rewrite the partitions containing these keys using `change`, which must pass other keys through."""
        self.fit()
        self._update_parts(self._parts_of(keys_df), change)
        self.fit()

    def append(
        self, rows: DataFrame, compact: Transform, expected_bytes: int = 0
    ) -> None:
        """Append materialized rows as new files, then apply `compact` to partitions with too many appends.

        If adding `expected_bytes` requires more partitions, the table is repartitioned in the same write.
        """
        self.recover()
        if (
            num_partitions := self._ways_for(
                self.stored_bytes() + expected_bytes, self._ways()
            )
        ) > self._ways():
            combined_df = self.read().unionByName(rows.select(*self.spec.columns))
            self._change(
                *self._hashed(combined_df, num_partitions),
                [_UNPARTITIONED],
                self.revision,
            )
        else:
            self._change(*self._hashed(rows, num_partitions), [], self.revision)
        if fragmented_partitions := {
            part
            for part in self._parts_of(rows)
            if self._additions(part) > MAX_ADDITIONS
        }:
            self._update_parts(fragmented_partitions, compact)
        self.fit()

    def fit(self) -> None:
        """Repartition the table if its average partition has outgrown the target size."""
        self.recover()
        if (
            num_partitions := self._ways_for(self.stored_bytes(), self._ways())
        ) > self._ways():
            self._change(
                *self._hashed(self.read(), num_partitions),
                [_UNPARTITIONED],
                self.revision,
            )

    def _ways_for(self, size: int, current_count: int = 1) -> int:
        """Return the partition count for `size` bytes: `current_count` if sufficient, else a count with headroom."""
        target_bytes = int(
            self.spark.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES))
        )
        required_count = 1 << (size // target_bytes).bit_length()
        return (
            current_count
            if required_count <= current_count
            else required_count * _GROWTH_FACTOR
        )

    def _update_parts(self, partitions: set[str], change: Transform) -> None:
        self._change(
            *self._hashed(change(self._read(partitions)), self._ways()),
            partitions,
            self.revision,
        )

    def _ways(self) -> int:
        partitions = self._parts(self.path)
        return (
            int(partitions[0].partition("=")[0].removeprefix(_HASH_COLUMN_PREFIX))
            if partitions
            else 1
        )

    def _hash(self, num_partitions: int) -> Column:
        return pmod(xxhash64(self.spec.distribution_key), lit(num_partitions))

    def _hashed(
        self, rows: DataFrame, num_partitions: int
    ) -> tuple[DataFrame, str | None]:
        rows = rows.select(*self.spec.columns)
        hash_col = f"{_HASH_COLUMN_PREFIX}{num_partitions}"
        if num_partitions == 1:
            return rows, None
        return (
            rows.withColumn(hash_col, self._hash(num_partitions)).hint(
                "rebalance", hash_col
            ),
            hash_col,
        )

    def _parts_of(self, keys_df: DataFrame) -> set[str]:
        if (num_partitions := self._ways()) == 1:
            return {_UNPARTITIONED}
        return {
            f"{_HASH_COLUMN_PREFIX}{num_partitions}={index}"
            for (index,) in keys_df.select(self._hash(num_partitions))
            .distinct()
            .collect()
        }

    def _additions(self, part: str) -> int:
        """Count the writes to a partition. Spark names files part-TASK-JOB-..., with one job ID per write."""
        return len(
            {
                name.split("-")[2]
                for name in self._files.names(f"{self.path}/{part}", "part-*")
            }
        )


class DatePartitionedTable(StoredTable):
    """A table partitioned by date into `column=YYYY-MM-DD` folders that can be overwritten independently."""

    @property
    def column(self) -> str:
        return self.spec.partition_column

    def dates(self) -> list[dt.date]:
        """Return the partition dates, using only a top-level directory listing."""
        partitions = self._parts(self.path) + (
            [] if self._replaced() is None else self._parts(self._pending)
        )
        return sorted(
            {dt.date.fromisoformat(part.partition("=")[2]) for part in partitions}
        )

    def folder(self, day: dt.date) -> str:
        return f"{self.path}/{self._part(day)}"

    def read_dates(self, dates: Iterable[dt.date]) -> DataFrame:
        """Read the partitions for `dates`, without listing or opening any others."""
        return self._read(set(map(self._part, dates)))

    def read_range(self, first: dt.date, last: dt.date) -> DataFrame:
        """Read the partitions from `first` to `last`, inclusive."""
        return self.read_dates(day for day in self.dates() if first <= day <= last)

    def scan_dates(self, dates: Iterable[dt.date]) -> DataFrame:
        """Like `scan`, but limited to the partitions for `dates`, all of which must exist."""
        return self._scan(self.path, map(self._part, sorted(dates)))

    def overwrite(
        self, rows: DataFrame, dates: Iterable[dt.date] | None = None
    ) -> None:
        """Atomically overwrite the partitions for `dates` (by default those in `rows`), leaving others untouched."""
        self.recover()
        replaced = None if dates is None else map(self._part, dates)
        self._change(
            self._laid_out(rows), self.column, replaced, unique_name("revision")
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their date partitions as new files. Frequent small appends will require compaction."""
        self.overwrite(rows, dates=[])

    def update(
        self,
        dates: Iterable[dt.date],
        change: Transform,
        repartition: Transform | None = None,
    ) -> None:
        """Atomically rewrite the partitions for `dates` by applying `change`. A partition may end up empty.

        `change` must return rows for these dates only. `repartition` controls how rows are distributed across files.
        """
        self.recover()
        if partitions := set(map(self._part, dates)):
            self._change(
                self._laid_out(change(self._read(partitions)), repartition),
                self.column,
                partitions,
                self.revision,
            )

    def _laid_out(
        self, rows: DataFrame, repartition: Transform | None = None
    ) -> DataFrame:
        """Repartition and sort for writing. By default, small partitions get one file and large ones span tasks."""
        repartitioned_df = (
            repartition(rows) if repartition else rows.hint("rebalance", self.column)
        )
        return repartitioned_df.select(*self.spec.columns).sortWithinPartitions(
            *self.spec.sort_key
        )

    def _part(self, day: dt.date) -> str:
        return f"{self.column}={day.isoformat()}"


def _overwrite(rows: DataFrame, path: str, partition_col: str | None) -> None:
    rows.write.options(**_WRITE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=partition_col
    )

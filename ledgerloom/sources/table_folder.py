"""A folder of tables updated through atomic snapshot commits.

Parquet has no ACID guarantees, but readers must never see a partial update to ledger transactions
and their items. A job therefore writes its output to new subfolders of `data/`, then commits it
atomically by creating the next versioned manifest in `snapshots/`, which lists every table's data
folders. If a job fails before committing, the previous snapshot remains current. Files are never
overwritten or deleted.

Tables not listed in the snapshot are read from `<table>.parquet`, so a folder of plain Parquet
tables is a valid starting point.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerloom.operators.books import Books
from ledgerloom.operators.keyed import (
    REMOVED,
    apply_upserts,
    build_key_filter,
    get_latest_rows,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.buckets import read_bucketed, write_bucketed
from ledgerloom.sources.catalog import TABLES
from ledgerloom.sources.files import FileStore
from ledgerloom.sources.snapshots import Snapshot, StoredTable
from ledgerloom.sources.validation import conform_to_schema

FACT_TABLES = ("ledger_transactions", "ledger_items")

# Above this many append or upsert folders, folders of similar size are compacted.
MAX_ADDED_FOLDERS = 16

# Compaction rewrites the whole table if upserts exceed this fraction of the base row count.
FOLD_SHARE = 0.5

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without a custom null sentinel, quoted empty strings are also read as null.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": True, "nullValue": "\0"}


@dataclass(frozen=True)
class ChangeSet:
    """The changes to commit in one snapshot, keyed by table name.

    An upsert can flag keys for deletion in a `removed` column. An export replaces a table as CSV.
    `buckets` sets a new bucket count for fact tables being replaced; 0 disables bucketing.
    `marks` are progress markers, committed along with those passed to `TableFolder.publish`.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    upsert: Mapping[str, DataFrame] = field(default_factory=dict)
    export: Mapping[str, DataFrame] = field(default_factory=dict)
    buckets: int | None = None
    marks: Mapping[str, object] = field(default_factory=dict)

    def __or__(self, other: ChangeSet) -> ChangeSet:
        modes = ("replace", "append", "upsert", "export", "marks")
        return replace(
            self, **{mode: {**vars(self)[mode], **vars(other)[mode]} for mode in modes}
        )


def to_fact_tables(books: Books) -> dict[str, DataFrame]:
    """Return the transactions and items DataFrames keyed by fact table name."""
    return dict(zip(FACT_TABLES, books, strict=True))


class TableFolder:
    """The tables in a folder, pinned to the snapshot that was current when it was opened."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileStore(spark, path)
        self._snapshot = Snapshot.current(self._files)

    @property
    def path(self) -> str:
        """The folder's fully qualified path."""
        return self._files.path()

    @property
    def version(self) -> int:
        """The snapshot version, or 0 if nothing has been published."""
        return self._snapshot.version

    def __contains__(self, name: str) -> bool:
        return self._stored(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        stored = self._stored(name)
        if stored is None:
            raise KeyError(f"there is no table {name} in {self.path}")
        return self._read(name, stored)

    def books(self) -> Books:
        """Read the transactions and items fact tables."""
        return Books(*(self[name] for name in FACT_TABLES))

    def or_empty(self, name: str) -> DataFrame:
        """Read a catalog table, or return an empty DataFrame if it does not exist yet."""
        return self._read_or_empty(name, lambda rows: rows)

    def lookup(
        self,
        name: str,
        rows: DataFrame,
        by: Sequence[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the table rows that match `rows` on the primary key, or on the key columns `by`.

        `rows` is evaluated more than once, so it should be cheap to compute. `where` is an extra
        join condition over the table's key columns and the other columns of `rows`.
        """
        stored = self._stored(name)
        if stored is None:
            return self.or_empty(name)
        by = by or TABLES[name].key
        keys_df = rows.select(*by) if where is None else rows
        return self._read(name, stored, build_key_filter(keys_df, by, where))

    def lookup_books(self, keys_df: DataFrame) -> Books:
        """Return the transactions and items that match `keys_df` on all of its columns."""
        key_filter = build_key_filter(keys_df)
        return Books(*(self._read_or_empty(name, key_filter) for name in FACT_TABLES))

    def is_current(self, name: str, *sources: str) -> bool:
        """Return whether a table has been published and none of its `sources` has changed since."""
        tables = self._snapshot.tables
        source_versions = (
            tables[source].changed_in for source in sources if source in tables
        )
        return name in tables and tables[name].changed_in >= max([1, *source_versions])

    def revision(self, name: str) -> str:
        """Return a fingerprint that changes with the table, even for a plain Parquet table."""
        modified_at = self._files.modified_at(self._stored(name).parts[0])
        return sha256(
            f"{modified_at} {sorted(self[name].inputFiles())}".encode()
        ).hexdigest()

    def as_written(self, name: str) -> DataFrame:
        """Read a table with the schema it was written with, ignoring the declared schema."""
        if name in self._snapshot.tables:
            return self[name]
        return self.spark.read.parquet(self._files.path(self._plain_name(name)))

    def mark(self, name: str) -> object:
        """Return the last committed value of a progress marker, or None."""
        return self._snapshot.marks.get(name)

    def publish(
        self, changes: ChangeSet, marks: Mapping[str, object] | None = None
    ) -> TableFolder:
        """Atomically commit `changes` and advance to the new snapshot.

        `marks` are progress markers committed with the changes. If another writer has published
        since this folder was opened, `FileExistsError` is raised and nothing is committed.
        """
        write_modes = [
            (partial(self._replace, buckets=changes.buckets), changes.replace),
            (self._append, changes.append),
            (self._upsert, changes.upsert),
            (self._export, changes.export),
        ]
        write_tasks = {
            name: partial(write, name, df)
            for write, tables in write_modes
            for name, df in tables.items()
        }
        if len(write_tasks) < sum(len(tables) for _, tables in write_modes):
            raise ValueError("a snapshot can change each table in one way only")
        version = self.version + 1
        tables = run_concurrently(self.spark, write_tasks.values())
        updated_tables = {
            name: replace(table, changed_in=version)
            for name, table in zip(write_tasks, tables)
        }
        snapshot = replace(
            self._snapshot,
            version=version,
            tables=self._snapshot.tables | updated_tables,
            marks={**self._snapshot.marks, **changes.marks, **(marks or {})},
        )
        snapshot.commit(self._files)
        self._snapshot = snapshot
        return self

    def fork(self, path: str) -> TableFolder:
        """Create a shallow clone of this snapshot at `path`. Shared files are never modified."""
        shared_snapshot = self._snapshot.with_full_paths(self._files)
        replace(shared_snapshot, version=self.version + 1, marks={}).commit(
            FileStore(self.spark, path)
        )
        return TableFolder(self.spark, path)

    def unused_folders(self) -> list[str]:
        """List the data folders that this snapshot does not reference, for manual cleanup.

        Some may still be in use by older snapshots, forks or running jobs.
        """
        referenced = {
            folder
            for table in self._snapshot.tables.values()
            for folder in table.folders
        }
        existing = {
            f"data/{name}/{folder}"
            for name in self._files.names_in("data")
            for folder in self._files.names_in(f"data/{name}")
        }
        return self._paths(sorted(existing - referenced))

    def _plain_name(self, name: str) -> str:
        return f"{self._snapshot.plain_folder}/{name}.parquet"

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [self._files.path(folder) for folder in folders]

    def _stored(self, name: str) -> StoredTable | None:
        if name in self._snapshot.tables:
            return self._snapshot.tables[name]
        if name in TABLES and self._files.exists(self._plain_name(name)):
            return StoredTable(
                TABLES[name].schema.jsonValue(), [self._plain_name(name)]
            )
        return None

    def _read_or_empty(
        self, name: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        stored = self._stored(name)
        if stored is not None:
            return self._read(name, stored, row_filter)
        null_struct = lit(None).cast(TABLES[name].schema).alias("row")
        return self.spark.range(1).select(null_struct).select("row.*").filter("false")

    def _read(
        self,
        name: str,
        stored: StoredTable,
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        base_df = row_filter(self._read_parts(stored))
        if not stored.upserts:
            return base_df
        upserts_df = row_filter(self._read_upserts(stored))
        if len(stored.upserts) > 1:
            upserts_df = get_latest_rows(upserts_df, TABLES[name].key, "version")
        return apply_upserts(base_df, upserts_df, TABLES[name].key)

    def _read_upserts(self, stored: StoredTable) -> DataFrame:
        schema = (
            StructType.fromJson(stored.schema)
            .add(REMOVED, "boolean")
            .add("version", "long")
        )
        return self.spark.read.schema(schema).parquet(*self._paths(stored.upserts))

    def _read_parts(self, stored: StoredTable) -> DataFrame:
        schema = StructType.fromJson(stored.schema)
        paths = self._paths(stored.parts)
        if stored.buckets:
            return read_bucketed(self.spark, paths, schema, stored.buckets)
        if stored.file_format == "csv":
            return self.spark.read.csv(paths, schema, **_CSV_READ_OPTIONS)
        return self.spark.read.schema(schema).parquet(*paths)

    def _new_folder(self, name: str) -> str:
        return f"data/{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, df: DataFrame, buckets: int = 0) -> str:
        folder = self._new_folder(name)
        if buckets:
            write_bucketed(df, self._files.path(folder), buckets)
        else:
            df.write.parquet(self._files.path(folder))
        return folder

    def _export(self, name: str, df: DataFrame) -> StoredTable:
        folder = self._new_folder(name)
        df.write.csv(self._files.path(folder), **_CSV_OPTIONS)
        return StoredTable(df.schema.jsonValue(), [folder], file_format="csv")

    def _replace(
        self, name: str, df: DataFrame, buckets: int | None = None
    ) -> StoredTable:
        if buckets is None or name not in FACT_TABLES:
            buckets = (
                self._snapshot.tables[name].buckets
                if name in self._snapshot.tables
                else 0
            )
        df = conform_to_schema(name, df)
        folder = self._write(name, df, buckets)
        return StoredTable(df.schema.jsonValue(), [folder], buckets=buckets)

    def _append(self, name: str, df: DataFrame) -> StoredTable:
        stored = self._stored(name)
        if stored is None:
            return self._replace(name, df)
        if stored.upserts:
            return self._upsert(name, df)
        parts = [
            *stored.parts,
            self._write(name, conform_to_schema(name, df), stored.buckets),
        ]
        return self._compact(name, replace(stored, parts=parts))

    def _upsert(self, name: str, df: DataFrame) -> StoredTable:
        """Write only the changed rows, to be merged on read."""
        if REMOVED not in df.columns:
            df = df.withColumn(REMOVED, lit(False))
        active_df = conform_to_schema(name, df.filter(~col(REMOVED)).drop(REMOVED))
        stored = self._stored(name)
        if stored is None:
            return self._replace(name, _cluster_by_key(name, active_df))
        versioned_df = df.withColumn("version", lit(self.version + 1).cast("long"))
        upserts = [*stored.upserts, self._write(name, versioned_df)]
        return self._compact(name, replace(stored, upserts=upserts))

    def _compact(self, name: str, stored: StoredTable) -> StoredTable:
        """Run size-tiered compaction. A folder is merged only with at least as many other rows."""
        delta_folders = stored.upserts or stored.parts[1:]
        if len(delta_folders) <= MAX_ADDED_FOLDERS:
            return stored
        stored = replace(stored, row_counts=self._count_rows(stored))
        get_row_count = stored.row_counts.get
        if sum(map(get_row_count, stored.upserts)) > FOLD_SHARE * sum(
            map(get_row_count, stored.parts)
        ):
            return self._replace(name, _cluster_by_key(name, self._read(name, stored)))
        start = _find_compaction_start(list(map(get_row_count, delta_folders)))
        if start is None:
            return stored
        if stored.upserts:
            upserts_df = self._read_upserts(
                replace(stored, upserts=delta_folders[start:])
            )
            compacted_df = _cluster_by_key(
                name, get_latest_rows(upserts_df, TABLES[name].key, "version")
            )
            return replace(
                stored,
                upserts=[*delta_folders[:start], self._write(name, compacted_df)],
            )
        compacted_df = _cluster_by_key(
            name, self._read_parts(replace(stored, parts=delta_folders[start:]))
        )
        compacted_folder = self._write(name, compacted_df, stored.buckets)
        return replace(
            stored, parts=[stored.parts[0], *delta_folders[:start], compacted_folder]
        )

    def _count_rows(self, stored: StoredTable) -> dict[str, int]:
        uncounted_folders = [
            folder for folder in stored.folders if folder not in stored.row_counts
        ]
        dfs = (
            self._read_parts(replace(stored, parts=[folder], buckets=0))
            for folder in uncounted_folders
        )
        new_counts = run_concurrently(self.spark, (df.count for df in dfs))
        counts = stored.row_counts | dict(
            zip(uncounted_folders, new_counts, strict=True)
        )
        return {folder: counts[folder] for folder in stored.folders}


def _find_compaction_start(sizes: Sequence[int]) -> int | None:
    """Return the start index of the longest suffix in which no size exceeds half the suffix sum."""
    starts = (i for i in range(len(sizes) - 1) if 2 * max(sizes[i:]) <= sum(sizes[i:]))
    return next(starts, None)


def _cluster_by_key(name: str, rows: DataFrame) -> DataFrame:
    """Sort rows so that each file covers a narrow key range, enabling data skipping in lookups.

    `transaction_id` is the leading sort column because ids increase over time, so the ids in a
    batch are close together.
    """
    key = TABLES[name].key if name in TABLES else ()
    sort_columns = sorted(key, key=lambda column: column != "transaction_id")
    return rows.orderBy(*sort_columns) if sort_columns else rows.hint("rebalance")

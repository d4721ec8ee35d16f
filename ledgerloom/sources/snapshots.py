"""Versioned snapshot manifests that list the data folders of each table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from ledgerloom.sources.files import FileStore


@dataclass(frozen=True)
class StoredTable:
    """Storage metadata for a table: base data in `parts`, with later `upserts` merged on read.

    `changed_in` is the snapshot version that last modified the table. `row_counts` caches the row
    count of each folder that has been counted so far.
    """

    schema: dict
    parts: Sequence[str]
    upserts: Sequence[str] = ()
    file_format: str = "parquet"
    buckets: int = 0
    changed_in: int = 0
    row_counts: dict[str, int] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """All data folders referenced by the table."""
        return [*self.parts, *self.upserts]


@dataclass(frozen=True)
class Snapshot:
    """One version of a table folder. Unlisted tables are looked up in `plain_folder`."""

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)
    plain_folder: str = "."

    @classmethod
    def current(cls, file_store: FileStore) -> Snapshot:
        """Load the latest snapshot, or return an empty version 0 snapshot if there is none."""
        latest_file = file_store.last_match("snapshots/*.json")
        if latest_file is None:
            return cls()
        manifest = json.loads(file_store.read_text(f"snapshots/{latest_file}"))
        tables = {
            name: StoredTable(**table) for name, table in manifest.pop("tables").items()
        }
        return cls(tables=tables, **manifest)

    def commit(self, file_store: FileStore) -> None:
        """Atomically commit this snapshot. Raise `FileExistsError` if its version already exists."""
        file_store.create_text(
            f"snapshots/{self.version:08d}.json", json.dumps(asdict(self))
        )

    def with_full_paths(self, file_store: FileStore) -> Snapshot:
        """Return a copy with fully qualified paths, so it can be used from another folder."""
        tables = {
            name: replace(
                table,
                parts=[file_store.path(folder) for folder in table.parts],
                upserts=[file_store.path(folder) for folder in table.upserts],
                row_counts={
                    file_store.path(folder): count
                    for folder, count in table.row_counts.items()
                },
            )
            for name, table in self.tables.items()
        }
        return replace(
            self, tables=tables, plain_folder=file_store.path(self.plain_folder)
        )

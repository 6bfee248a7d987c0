"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a job that fails midway loses data, and no job can read
the table it is overwriting. Instead, each change is written to a new folder under ``data/``, then committed by
a numbered manifest under ``versions/`` that lists the table's folders. Data files are immutable.
A table supports one writer at a time and any number of readers.

Merges are merge-on-read: they only write delta rows, which are applied on every read until the table is compacted.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tariffmill.schemas import LONG, build_schema
from tariffmill.storage.folder import Folder

LAYER_COLUMN = "layer"

_SET_ASIDE = -1
_WRITES_PER_TIER = 32


class Part(NamedTuple):
    """The data folder for one partition of one write. ``tier`` counts the tiered compactions of its rows."""

    path: str
    partition: int | None = None
    label: str | None = None
    on_top: bool = False
    tier: int = 0


@dataclass(frozen=True)
class StagedWrite:
    """Uncommitted data written by :meth:`Table.stage` under a table's ``folder``, not yet visible to its readers."""

    folder: Folder
    schema: StructType
    parts: list[Part]

    @property
    def kept_parts(self) -> list[Part]:
        return [part for part in self.parts if part.partition != _SET_ASIDE]

    def kept(self) -> DataFrame:
        """Return the rows to be committed to the table."""
        return _read_parts(self.folder, self.kept_parts, self.schema)

    def set_aside(self) -> DataFrame:
        """Return the rows excluded from the commit."""
        return _read_parts(
            self.folder,
            [part for part in self.parts if part.partition == _SET_ASIDE],
            self.schema,
        )

    def all_rows(self) -> DataFrame:
        return _read_parts(self.folder, self.parts, self.schema)


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table stored in ``folder``.

    ``partition_of`` maps each row to a low-cardinality, non-negative partition number. ``lineage`` declares optional
    columns that are stored when a writer supplies them and read only on request. ``resolve`` combines the base
    rows with the delta rows, where deltas from later merges have a higher ``layer``.
    """

    folder: Folder
    schema: StructType
    partition_of: Callable[[], Column] | None = None
    lineage: StructType = field(default_factory=StructType)
    resolve: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    _last_seen: dict[int, list[Part]] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which increases with every commit, or 0 if the table does not exist."""
        return self._current()[0]

    def read(
        self, partitions: Collection[int] | None = None, with_lineage: bool = False
    ) -> DataFrame:
        """Read the current snapshot, unaffected by later writes. The result is empty if the table does not exist."""
        parts = self._current()[1]
        read_schema = self._all_columns() if with_lineage else self.schema
        if not _has_merges(parts):
            return _read_parts(
                self.folder,
                [p for p in parts if partitions is None or p.partition in partitions],
                read_schema,
            )
        rows = self._resolved(parts)
        return (
            rows
            if partitions is None
            else rows.filter(self._partition().isin([*partitions]))
        ).to(read_schema)

    def stage(self, rows: DataFrame, keep: Column | None = None) -> StagedWrite:
        """Write ``rows`` with all their columns, without committing. Any write method can commit the result as is.

        Rows that fail the ``keep`` predicate are written separately in the same pass, so a costly split runs once.
        """
        rows = self._with_declared_types(rows)
        path = f"data/{uuid4().hex}"
        if self.partition_of is None and keep is None:
            rows.write.parquet((self.folder / path).path)
            return StagedWrite(self.folder, rows.schema, [Part(path)])
        partition = (
            self._partition()
            if keep is None
            else when(keep, self._partition()).otherwise(_SET_ASIDE)
        )
        rows.withColumn("part", partition).write.parquet(
            (self.folder / path).path, partitionBy="part"
        )
        return StagedWrite(self.folder, rows.schema, self._partitions_of(path))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.truncate()

    def truncate(self) -> None:
        self._change([], drop=lambda part: True)

    def replace(self, rows: DataFrame | StagedWrite) -> None:
        self._change([rows], drop=lambda part: True)

    def replace_partitions(
        self, partitions: Collection[int], *rows: DataFrame | StagedWrite
    ) -> None:
        """Drop the given partitions and append ``rows``, which may also belong to other partitions."""
        if _has_merges(self._current()[1]):
            retained_rows = self.read(with_lineage=True).filter(
                ~self._partition().isin([*partitions])
            )
            self._change([*rows, retained_rows], drop=lambda part: True)
        else:
            self._change(rows, drop=lambda part: part.partition in partitions)

    def append(self, rows: DataFrame | StagedWrite, label: str | None = None) -> None:
        """Append ``rows``, replacing any earlier write with the same ``label`` so that retries are idempotent."""
        self._change(
            [rows],
            drop=lambda part: label is not None and part.label == label,
            label=label,
        )

    def merge(self, staged: StagedWrite, label: str | None = None) -> None:
        """Commit a staged write with a ``layer`` column as a delta, without reading or rewriting existing rows."""
        self.append(
            StagedWrite(
                staged.folder,
                staged.schema,
                [part._replace(on_top=True) for part in staged.parts],
            ),
            label,
        )

    def withdraw(self, label: str) -> None:
        """Drop any rows that were appended under ``label``."""
        if any(part.label == label for part in self._current()[1]):
            self._change([], drop=lambda part: part.label == label)

    def compact(self) -> None:
        """Apply all deltas permanently and compact small appends into well-sized files."""
        parts = self._current()[1]
        eligible_parts = parts if _has_merges(parts) else _get_finalized_parts(parts)
        if _has_merges(parts) or len(eligible_parts) > len(
            {part.partition for part in eligible_parts}
        ):
            self._change(
                [self._evened(self._resolved(eligible_parts))],
                drop=set(eligible_parts).__contains__,
            )

    def tidy(self) -> None:
        """Compact in tiers to limit a stream's part count: combine every 32 labelled writes, then every 32 of those."""
        parts_by_tier = defaultdict(list)
        for part in _get_finalized_parts(self._current()[1]):
            if part.label or part.tier:
                parts_by_tier[part.tier, part.on_top].append(part)
        for (tier, on_top), parts in parts_by_tier.items():
            if (
                max(Counter(part.partition for part in parts).values())
                >= _WRITES_PER_TIER
            ):
                staged = self.stage(self._evened(self._stored(parts, on_top)))
                compacted_parts = [
                    part._replace(on_top=on_top, tier=tier + 1) for part in staged.parts
                ]
                self._change(
                    [StagedWrite(self.folder, staged.schema, compacted_parts)],
                    drop=set(parts).__contains__,
                )

    def unused_paths(self) -> list[str]:
        """List the paths orphaned by superseded or failed writes. Delete them only while no job is running."""
        active_paths = {part.path for part in self._current()[1]}
        orphaned_paths = [
            f"versions/{name}"
            for name in (self.folder / "versions").names("*.json")[:-1]
        ]
        for write_path in (f"data/{name}" for name in (self.folder / "data").names()):
            part_paths = {part.path for part in self._partitions_of(write_path)} or {
                write_path
            }
            orphaned_paths += (
                sorted(part_paths - active_paths)
                if part_paths & active_paths
                else [write_path]
            )
        return [(self.folder / path).path for path in orphaned_paths]

    def _all_columns(self) -> StructType:
        return build_schema(self.schema, self.lineage)

    def _stored(self, parts: list[Part], on_top: bool) -> DataFrame:
        read_schema = (
            build_schema(self._all_columns(), **{LAYER_COLUMN: LONG})
            if on_top
            else self._all_columns()
        )
        return _read_parts(
            self.folder, [part for part in parts if part.on_top == on_top], read_schema
        )

    def _resolved(self, parts: list[Part]) -> DataFrame:
        base_rows = self._stored(parts, on_top=False)
        return (
            self.resolve(base_rows, self._stored(parts, on_top=True))
            if _has_merges(parts)
            else base_rows
        )

    def _evened(self, rows: DataFrame) -> DataFrame:
        if self.partition_of is None:
            return rows.hint("rebalance")
        return rows.withColumn("part", self._partition()).hint("rebalance", "part")

    def _partition(self) -> Column:
        return self.partition_of() if self.partition_of else lit(0)

    def _with_declared_types(self, rows: DataFrame) -> DataFrame:
        input_types = {column.name: column.dataType for column in rows.schema}
        missing = [name for name in self.schema.names if name not in input_types]
        if missing:
            raise ValueError(
                f"rows for {self.folder.path} lack the columns: {', '.join(missing)}"
            )
        casts = {
            column.name: col(column.name).cast(column.dataType)
            for column in self._all_columns()
            if input_types.get(column.name, column.dataType) != column.dataType
        }
        return rows.withColumns(casts) if casts else rows

    def _current(self) -> tuple[int, list[Part]]:
        """Return the latest version number (0 if there is none) and its parts.

        The result is cached, so manifests are listed again only if another writer has committed since.
        """
        versions = self.folder / "versions"
        for version, parts in list(self._last_seen.items()):
            if (
                not (versions / _version_file_name(version + 1)).exists()
                and (versions / _version_file_name(version)).exists()
            ):
                return version, parts
        latest_manifest = versions.last_name("*.json")
        if latest_manifest is None:
            return 0, []
        parts = [
            Part(**part)
            for part in json.loads(versions.read_text(latest_manifest))["parts"]
        ]
        return self._remember(int(latest_manifest.removesuffix(".json")), parts)

    def _remember(self, version: int, parts: list[Part]) -> tuple[int, list[Part]]:
        self._last_seen.clear()
        self._last_seen[version] = parts
        return version, parts

    def _change(
        self,
        additions: Sequence[DataFrame | StagedWrite],
        drop: Callable[[Part], bool],
        label: str | None = None,
    ) -> None:
        """Write ``additions``, then commit the next version. Fails if a concurrent writer commits it first."""
        version, parts = self._current()
        parts = [part for part in parts if not drop(part)]
        for addition in additions:
            if isinstance(addition, DataFrame):
                declared_columns = [
                    name
                    for name in self._all_columns().names
                    if name in addition.columns
                ]
                addition = self.stage(addition.selectExpr(*declared_columns))
            parts += [part._replace(label=label) for part in addition.kept_parts]

        columns = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        versions = self.folder / "versions"
        temp_manifest = f"_{uuid4().hex}"
        versions.write_text(
            temp_manifest,
            json.dumps(
                {"columns": columns, "parts": [part._asdict() for part in parts]}
            ),
        )
        (versions / temp_manifest).move_to(versions / _version_file_name(version + 1))
        self._remember(version + 1, parts)

    def _partitions_of(self, path: str) -> list[Part]:
        names = (self.folder / path).names("part=*")
        return [
            Part(f"{path}/{name}", int(name.removeprefix("part="))) for name in names
        ]


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _has_merges(parts: list[Part]) -> bool:
    return any(part.on_top for part in parts)


def _get_finalized_parts(parts: list[Part]) -> list[Part]:
    """Return all parts except those of the latest labelled write, which may still be retried."""
    retryable_labels = [part.label for part in parts if part.label][-1:]
    return [part for part in parts if part.label not in retryable_labels]


def _read_parts(folder: Folder, parts: list[Part], schema: StructType) -> DataFrame:
    if not parts:
        null_columns = (
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return folder.spark.range(0).select(*null_columns).limit(0)
    return folder.spark.read.schema(schema).parquet(
        *((folder / part.path).path for part in parts)
    )

"""Parquet tables with exactly-once appends and upserts."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lookalike.functions.columns import quoted
from lookalike.sources.folders import list_committed_subfolders, read_json, write_json
from lookalike.sources.schemas import Schema, to_ddl
from lookalike.sources.tables import conform, create_empty_df, save_table


class _Part(NamedTuple):
    """A committed folder and the inclusive range of batch IDs it covers. A snapshot's range starts at -1."""

    name: str
    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> "_Part":
        kind, *batch_ids = name.split("-")
        return cls(
            name, -1 if kind == "snapshot" else int(batch_ids[0]), int(batch_ids[-1])
        )


@dataclass(frozen=True)
class BatchTable:
    """A table stored as numbered ``batch-N`` folders, each visible only once its write has committed.

    Committed folders are immutable, so an interrupted write leaves the table unchanged, and a replayed
    batch ID is ignored. Assumes a single writer at a time and increasing batch IDs.

    With ``keys`` and ``merge``, batches are upserts, and ``merge`` reduces rows to one per key. It runs at
    read time (merge-on-read) for the changed keys only, so the cost of an upsert depends on the rows it
    changes, not on the table size. After ``compact_after`` batches the merged rows are compacted into
    ``snapshot-N``, which covers all batches up to N.

    Without them, batches are appends with size-tiered compaction: ``compact_after`` folders that cover a
    similar number of batches are rewritten as one ``span-M-N``. The number of folders to read and the write
    amplification therefore grow only logarithmically.

    The ``contents.json`` manifest lists the active folders, which avoids a directory listing; the other
    folders can be archived. Filters on the ``partition_by`` columns benefit from partition pruning.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 32
    partition_by: Sequence[str] = ()

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 for a new table."""
        return max((part.last for part in self._parts()), default=-1)

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        """Write ``rows`` under a batch ID, by default the next one; do nothing if it is already committed."""
        parts = self._parts()
        last_committed = parts[-1].last if parts else -1
        batch = last_committed + 1 if batch is None else batch
        if batch <= last_committed:
            return
        parts = self._add(parts, rows, f"batch-{batch}")
        if self.merge and sum(part.first >= 0 for part in parts) >= self.compact_after:
            self._add([], self.read(), f"snapshot-{batch}")
        while not self.merge and self._ends_in_full_tier(parts):
            older_parts = parts[: -self.compact_after]
            tier_parts = parts[-self.compact_after :]
            parts = self._add(
                older_parts,
                self._scan(tier_parts),
                f"span-{tier_parts[0].first}-{batch}",
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents.

        This consumes the next batch ID, so it must not be called on a table that a streaming query writes to.
        """
        self._add([], rows, f"snapshot-{self.last_batch() + 1}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state before the given batch ID."""
        parts = self._parts(before)
        batch_parts = [part for part in parts if part.first >= 0]
        if not self.merge or not batch_parts:
            return self._scan(parts)
        snapshot_df = self._scan(parts[: -len(batch_parts)])
        updates_df = self._scan(batch_parts)
        changed_keys_df = updates_df.select(*self.keys).distinct()
        join_condition = [
            snapshot_df[key].eqNullSafe(changed_keys_df[key]) for key in self.keys
        ]
        merged_df = self.merge(
            snapshot_df.join(changed_keys_df, join_condition, "left_semi").union(
                updates_df
            )
        )
        return snapshot_df.join(changed_keys_df, join_condition, "left_anti").union(
            conform(merged_df, self.schema)
        )

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([_Part.named(f"batch-{batch}")])

    def _add(
        self, retained_parts: list[_Part], rows: DataFrame, name: str
    ) -> list[_Part]:
        """Write a new folder, then update the manifest to list ``retained_parts`` and that folder."""
        save_table(conform(rows, self.schema), f"{self.path}/{name}", self.partition_by)
        write_json(
            self.spark,
            f"{self.path}/contents.json",
            {"folders": [*(part.name for part in retained_parts), name]},
        )
        return [*retained_parts, _Part.named(name)]

    def _ends_in_full_tier(self, parts: list[_Part]) -> bool:
        batch_counts = [
            part.last - part.first + 1
            for part in parts[-self.compact_after :]
            if part.first >= 0
        ]
        return len(batch_counts) == self.compact_after and max(
            batch_counts
        ) < self.compact_after * min(batch_counts)

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        # ignoreInvalidPartitionPaths allows the same partition value to appear under several base folders.
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(
            *(f"{self.path}/{part.name}" for part in parts)
        ).selectExpr(*map(quoted, self.schema))

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the fewest folders that cover all batches, or those with IDs below ``before``, oldest first."""
        manifest = read_json(self.spark, f"{self.path}/contents.json")
        available_parts = (
            list(map(_Part.named, manifest["folders"])) if manifest else []
        )
        if not manifest or (
            before is not None
            and any(part.first < before <= part.last for part in available_parts)
        ):
            names = list_committed_subfolders(self.spark, self.path)
            available_parts = [
                _Part.named(name)
                for name in names
                if re.fullmatch(r"(batch|snapshot|span-\d+)-\d+", name)
            ]
        parts = []
        for part in sorted(available_parts, key=lambda part: (-part.last, part.first)):
            if before is None or part.last < before:
                parts.insert(0, part)
                before = part.first
        return parts

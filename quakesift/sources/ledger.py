"""Append-only batch logs, compacted into snapshots for efficient lookups by later batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quakesift.sources.store import Store

_COMPACTION_FACTOR = 4


def cluster_by(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows so that a filter on the leading column can skip whole files and pages."""
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def _snapshot_span(version: int) -> int:
    """Return the number of batches in the snapshot ending at ``version``: the highest power of four dividing it."""
    return (
        _COMPACTION_FACTOR * _snapshot_span(version // _COMPACTION_FACTOR)
        if version and version % _COMPACTION_FACTOR == 0
        else 1
    )


@dataclass(frozen=True)
class BatchLog:
    """A log of batches sorted by ``order``, with tiered compaction of every four batches or snapshots into a snapshot.

    Reading n batches opens at most three directories per tier, with about log4(n) tiers, and a row is rewritten once
    per tier. ``fold`` may drop superseded rows during compaction. If a snapshot is missing after an interrupted run,
    the underlying batches and snapshots are read instead.
    """

    store: Store
    name: str
    schema: StructType
    order: Sequence[str]
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def _snapshots(self) -> str:
        return f"{self.name}_snapshots"

    def folders(self, end_version: int, after: int = 0) -> list[str]:
        """Return the fewest directories that cover the batches in the range ``(after, end_version]``."""
        paths = []
        while end_version > after:
            snapshot_path = _snapshot_span(end_version) > 1 and self.store.find(
                self._snapshots, end_version
            )
            paths.append(snapshot_path or self.store.find(self.name, end_version))
            end_version -= _snapshot_span(end_version) if snapshot_path else 1
        return [path for path in paths if path]

    def read(self, end_version: int | None = None, after: int = 0) -> DataFrame:
        """Read the batches in the range ``(after, end_version]``, or all batches by default."""
        end_version = (
            self.store.last_version(self.name) if end_version is None else end_version
        )
        return self.store.spark.read.schema(self.schema).parquet(
            *self.folders(end_version, after)
        )

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write a batch as ``version`` (default: the next) and return the stored rows. An existing batch is kept."""
        version = self.store.last_version(self.name) + 1 if version is None else version
        stored_df = self.store.write(
            self.name, df.sortWithinPartitions(*self.order), version
        )
        if _snapshot_span(version) > 1:
            batches_df = self.read(version, after=version - _snapshot_span(version))
            compacted_df = self.fold(batches_df) if self.fold else batches_df
            self.store.write(
                self._snapshots, cluster_by(compacted_df, self.order), version
            )
        return stored_df

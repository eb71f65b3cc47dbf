"""A merge-on-read table whose write cost scales with the upsert size, not the table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.storage import files
from farehouse.storage.table import Batch, Table

_SETTLED, _RECENT = "settled", "recent"
_MOST_RECENT_SHARE = 0.2
_MAX_DELTA_WRITES = 32


class UpsertTable:
    """Stores upserts as deltas and compacts them into the base once they exceed 20% of its size.

    Args:
        resolve: merges any mix of older and newer row versions into the current rows. Readers get
            its result, so compaction is transparent to them.
    """

    def __init__(
        self, spark: SparkSession, path: str, resolve: Callable[[DataFrame], DataFrame]
    ):
        self.table = Table(spark, path, partition_by="tier")
        self._resolve = resolve

    def read(self) -> DataFrame:
        """Return the current rows, merging in any uncompacted deltas."""
        snapshot = self.table.current()
        df = self.table.read_files(snapshot).drop("tier")
        return self._resolve(df) if snapshot.only([_RECENT]).folders else df

    def upsert(self, resolved_df: DataFrame, batch: Batch) -> None:
        """Idempotently upsert a batch. Row versions within the batch must already be resolved."""
        tier = _RECENT if self.table.partitions() else _SETTLED
        self.table.append(
            resolved_df.withColumn("tier", lit(tier)), batch, rebalance=False
        )
        if self._bytes(_RECENT) > _MOST_RECENT_SHARE * self._bytes(_SETTLED):
            self._fold([_SETTLED, _RECENT], into=_SETTLED)
        elif len(self.table.folders([_RECENT])) > _MAX_DELTA_WRITES:
            self._fold([_RECENT], into=_RECENT)

    def _bytes(self, tier: str) -> int:
        folders = self.table.folders([tier])
        return sum(
            files.get_folder_size(self.table.spark, folder) for folder in folders
        )

    def _fold(self, tiers: list[str], into: str) -> None:
        self.table.sweep()
        old_files = self.table.current(tiers)
        merged_df = self._resolve(self.table.read_files(old_files).drop("tier"))
        new_files = self.table.write_files(
            merged_df.withColumn("tier", lit(into)), rebalance=False
        )
        self.table.commit(new_files, replacing=old_files)

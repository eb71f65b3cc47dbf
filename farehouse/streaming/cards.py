"""Maintain the current state of each card from the change data capture (CDC) stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators import rules
from farehouse.session import run_concurrently
from farehouse.settings import Settings
from farehouse.silver import registry
from farehouse.silver.quality import quarantine
from farehouse.silver.staging import stage_registry_log
from farehouse.sources.specs import REGISTRY
from farehouse.storage.scratch import cached
from farehouse.storage.table import Batch, Table
from farehouse.storage.upserts import UpsertTable
from farehouse.streaming.job import StreamJob


class CardStateStore:
    """Stores the state of each card and quarantines rejected changes.

    Each value is stored with the log position of the change that set it. A late-arriving change
    therefore never overwrites a newer one, and the result is independent of arrival order.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self._spark = spark
        self._root = root
        self._settings = settings
        self._cards = UpsertTable(spark, f"{root}/cards", resolve=registry.merge_stamps)
        self.quarantine = Table(spark, f"{root}/quarantine")

    def read(self) -> DataFrame:
        """Return one row per card with its current state, including deleted cards."""
        return registry.extract_card_states(self._cards.read())

    def job(self, raw_changes_df: DataFrame) -> StreamJob:
        """Build the streaming job that applies raw change events."""
        staged_df = stage_registry_log(raw_changes_df, self._settings)
        self._cards.table.create(registry.stamp_changes(staged_df).schema)
        return StreamJob(staged_df, self._store, f"{self._root}/progress")

    def _store(self, staged_df: DataFrame, batch: Batch) -> None:
        with cached(staged_df):
            rejected_df = quarantine({REGISTRY.name: staged_df}, self._settings)
            upserts_df = registry.merge_stamps(
                registry.stamp_changes(rules.filter_accepted(staged_df))
            )
            run_concurrently(
                self._spark,
                lambda: self.quarantine.append(rejected_df, batch),
                lambda: self._cards.upsert(upserts_df, batch),
            )

"""Compute warehouse tables on demand from Bronze."""

from __future__ import annotations

import threading
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.joins import is_broadcastable
from farehouse.plans.models import MODELS, SHARED_STEPS, STAGED_FEEDS, Recipe
from farehouse.plans.warehouse import Warehouse
from farehouse.settings import Settings
from farehouse.sources.tables import Tables, read_tables


def apply_recipe(
    spark: SparkSession, recipe: Recipe, tables: Tables, settings: Settings
) -> DataFrame:
    """Resolve a recipe's input tables and options, and call its build function."""
    args = [
        (
            tables[item]
            if isinstance(item, str)
            else {key: tables[name] for key, name in item.items()}
        )
        for item in recipe.inputs
    ]
    available_options = {**vars(settings), "settings": settings, "spark": spark}
    return recipe.build(
        *args, **{name: available_options[name] for name in recipe.options}
    )


class Views:
    """Provide Bronze and warehouse tables by name, building each model at most once.

    Without a warehouse, every table is a lazy plan over Bronze, which suits ad hoc queries. With
    one, the tables in ``stored`` are materialized on first access, and downstream models read the
    materialized copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze: Tables,
        settings: Settings | None = None,
        warehouse: Warehouse | None = None,
        stored: Collection[str] = (),
    ):
        self.spark = spark
        self.settings = settings or Settings()
        self.warehouse = warehouse
        self._bronze = bronze
        self._stored = set(stored)
        self._frames: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in MODELS}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self._bronze[name]
        with self._locks[name]:
            if name not in self._frames:
                self._frames[name] = self._derive(name)
            return self._frames[name]

    def many(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Resolve several tables in parallel and return them by name."""
        return read_tables(self.spark, self, names)

    def _derive(self, name: str) -> DataFrame:
        model = MODELS[name]
        has_staging = self._stored.issuperset(STAGED_FEEDS.values())
        recipe = model.shortcut if model.shortcut and not has_staging else model.recipe
        for optimized_recipe in (model.by_person, model.by_hour):
            if optimized_recipe and self._adds_no_step(optimized_recipe):
                recipe = optimized_recipe
        if name not in self._stored:
            return self._apply(recipe)
        if model.by_day and self._days_stay_together():
            return self.warehouse.table(name).replace(
                self._apply(model.by_day), rebalance=False
            )
        return self.warehouse.table(name).replace(self._apply(recipe))

    def _apply(self, recipe: Recipe) -> DataFrame:
        return apply_recipe(
            self.spark, recipe, self.many(recipe.input_names), self.settings
        )

    def _adds_no_step(self, recipe: Recipe) -> bool:
        """Return whether all the recipe's shared steps are already computed for stored tables."""
        shared_steps = SHARED_STEPS.keys() & recipe.input_names
        return all(SHARED_STEPS[step] in self._stored for step in shared_steps)

    def _days_stay_together(self) -> bool:
        """Return whether events are read from date partitions and stations can be broadcast."""
        return "unified_events" in self._stored and is_broadcastable(self["stations"])

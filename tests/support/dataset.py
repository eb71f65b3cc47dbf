"""Test dataset backed by a folder of input tables, with results cached so each query runs at most once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import assert_same_rows, read_input_tables, run_sql

Query = Callable[[SparkSession, str], DataFrame]

# Planning dominates query time on small tables, so running queries concurrently is much faster.
_pool = ThreadPoolExecutor(6)


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._results: dict[Query, Future] = {}

    @cached_property
    def tables(self) -> dict[str, list[dict]]:
        return read_input_tables(self.folder)

    def start(self, queries: Iterable[Query]) -> None:
        """Submit queries in the background to prefetch their results."""
        for query in queries:
            if query not in self._results:
                self._results[query] = _pool.submit(self._run, query)

    def table(self, query: Query) -> pa.Table:
        self.start([query])
        return self._results[query].result()

    def rows(self, query: Query) -> list[dict]:
        return self.table(query).to_pylist()

    def assert_result(self, query: Query, expected: list[dict]) -> None:
        """Assert that the query returns the expected rows, ignoring extra fields in ``expected``."""
        actual = self.table(query)
        assert expected
        assert_same_rows(
            actual.to_pylist(),
            [{name: row[name] for name in actual.column_names} for row in expected],
        )

    def sql(self, name: str) -> list[dict]:
        return run_sql(self.folder, name).to_pylist()

    def _run(self, query: Query) -> pa.Table:
        return query(self.spark, self.folder).toArrow()

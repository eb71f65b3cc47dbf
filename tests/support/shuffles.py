"""Extract shuffle metrics from a DataFrame's executed plan."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Shuffle(NamedTuple):
    rows: int
    columns: dict[str, str]


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(n) for n in range(scala_seq.size())]


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute the DataFrame and return the row count and column types of each shuffle."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += _seq_to_list(node.children())
        if name == "Exchange":
            columns = {
                c.name(): c.dataType().simpleString()
                for c in _seq_to_list(node.output())
            }
            shuffles.append(
                Shuffle(node.metrics().apply("shuffleRecordsWritten").value(), columns)
            )
    return shuffles

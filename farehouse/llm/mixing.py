"""Mix sources to target weights by hash-based sampling, using only DataFrame operations.

Each document has a deterministic hash. A source's target is a number of full passes plus a
remainder, which is filled by the documents whose hash is below a threshold. The threshold is found
from a histogram of word counts by hash bucket. Only the boundary bucket is refined, so documents
are never sorted or shuffled. A larger target only raises the threshold, so smaller mixes are
subsets of larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from farehouse.functions.columns import alias_columns
from farehouse.llm.frames import join_auto_broadcast, sanitize_text
from farehouse.operators.frames import get_unique_column_name
from farehouse.operators.ordered import OrderedGroups, row_number
from farehouse.storage.scratch import materialize, delete_materialized

_HASH_BITS = 56
_BITS_PER_LEVEL = 8

WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source's weight by name."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_cases = [
            when(col("source").eqNullSafe(k), float(v)) for k, v in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default)))
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("the cycle needs weights that are not negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", col("source").isNull())
        ranked = OrderedGroups(flagged, [], ["is_null", "source"]).annotate(
            flagged, n=row_number()
        )
        weight_idx = pmod(col("n") - 1, lit(len(weights))).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_idx)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


@dataclass(frozen=True)
class SourceMix:
    """A sampling spec that allocates ``budget`` times the corpus word count to sources by weight.

    Each source is capped at ``most_passes`` times its own word count, and any excess is
    redistributed to the other sources by weight. Documents are sampled whole, so a source misses
    its target by at most half a document. Sampling order depends only on the ids and the seed, so
    reruns are deterministic.

    A null text has zero words, and the null source is treated like any other source. A source with
    zero words or zero weight contributes nothing. Rows with the same id get the same number of
    copies, and rows with a null id are hashed by their text. Other columns do not affect sampling,
    and empty input produces empty output.
    """

    weigh: WeightFunction
    budget: float = 1.0
    most_passes: int = 1
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        Columns are the id, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and source.
        """
        doc_sizes = self._sizes(docs)
        copies = _copies(col("place"), col("quota"))
        return join_auto_broadcast(
            doc_sizes, self._quotas(doc_sizes), ["source"], "inner"
        ).select(
            col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            *alias_columns(taken=copies * col("size"), copies=copies),
            col("source").alias(self.source_col),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` with all their columns, repeated once per copy."""
        doc_sizes = self._sizes(docs)
        join_key, quota_col, copy_col = (
            get_unique_column_name(docs, name) for name in ("from", "quota", "copy")
        )
        quotas = (
            self._quotas(doc_sizes).select("source", "quota").toDF(join_key, quota_col)
        )
        delete_materialized(doc_sizes)
        copies = _copies(self._place(), col(quota_col))
        return (
            join_auto_broadcast(
                docs.withColumn(join_key, self._source()), quotas, [join_key], "inner"
            )
            .withColumn(copy_col, explode(array_repeat(lit(0), copies)))
            .drop(join_key, quota_col, copy_col)
        )

    def _source(self) -> Column:
        return col(self.source_col).cast("string")

    def _place(self) -> Column:
        fallback_key = when(col(self.id_col).isNull(), col(self.text_col))
        return shiftrightunsigned(
            xxhash64(lit(self.seed), self.id_col, fallback_key), 64 - _HASH_BITS
        )

    def _sizes(self, docs: DataFrame) -> DataFrame:
        size = word_count(sanitize_text(self.text_col))
        columns = alias_columns(source=self._source(), size=size, place=self._place())
        return materialize(docs.select(col(self.id_col).alias("id"), *columns))

    def _quotas(self, doc_sizes: DataFrame) -> DataFrame:
        """Return each source's ``source_size``, ``target`` and ``quota`` (passes and threshold)."""
        source_sizes = materialize(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = self._targets(materialize(self.weigh(source_sizes)))
        passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remainder = col("target") - passes * col("source_size")
        initial_state = {
            "passes": passes,
            "missing": remainder,
            "threshold": lit(0).cast("long"),
        }
        search_state = materialize(targets.withColumns(initial_state))
        candidates = doc_sizes.where("size > 0")
        for level, shift in enumerate(reversed(range(0, _HASH_BITS, _BITS_PER_LEVEL))):
            pending_sources = search_state.where("missing > 0").select(
                "source", "missing", "threshold"
            )
            if pending_sources.isEmpty():
                break
            boundary_docs = _filter_to_boundary_buckets(
                candidates, pending_sources, shift + _BITS_PER_LEVEL
            )
            # The first bucket spans the full hash range. Later ones are small and feed the next level.
            if level:
                candidates = boundary_docs = materialize(boundary_docs)
            previous_state = search_state
            search_state = materialize(
                _refine_thresholds(search_state, boundary_docs, shift)
            )
            delete_materialized(previous_state)
        quota = struct("passes", "threshold").alias("quota")
        return search_state.select("source", "source_size", "target", quota)

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by raising the words per unit weight until no more sources are capped."""
        cap = col("source_size") * self.most_passes
        weight = col("weight")
        rate = 0.0
        previous_n_capped = None
        while True:
            is_capped = weight * rate >= cap
            total_words, n_capped, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                count_if(is_capped),
                F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if n_capped == previous_n_capped or not uncapped_weight:
                return sources.withColumn("target", least(weight * rate, cap)).drop(
                    "weight"
                )
            rate = max(
                rate, (self.budget * total_words - capped_words) / uncapped_weight
            )
            previous_n_capped = n_capped


def _copies(doc_hash: Column, quota: Column) -> Column:
    return (quota["passes"] + (doc_hash < quota["threshold"]).cast("int")).cast("int")


def _filter_to_boundary_buckets(
    doc_sizes: DataFrame, pending_sources: DataFrame, bits: int
) -> DataFrame:
    """Keep documents in the hash bucket of width ``2**bits`` starting at their source's threshold."""
    joined = join_auto_broadcast(
        doc_sizes.select("source", "size", "place"),
        pending_sources,
        ["source"],
        "inner",
    )
    return joined.where(shiftright("place", bits) == shiftright("threshold", bits))


def _refine_thresholds(
    search_state: DataFrame, candidates: DataFrame, shift: int
) -> DataFrame:
    """Split each source's boundary bucket and advance its threshold past the sub-buckets that fit.

    The search stops at a sub-bucket with a single hash value, which is included if that brings the
    word count at least as close to the target.
    """
    buckets = candidates.groupBy(
        "source", "missing", shiftright("place", shift).alias("bucket")
    )
    histogram = buckets.agg(
        *alias_columns(words="sum(size)", first="min(place)", last="max(place)")
    )
    source_window = Window.partitionBy("source").orderBy("bucket")
    remaining_words = col("missing") - (
        F.sum("words").over(source_window) - col("words")
    )
    is_single_hash = col("first") == col("last")
    should_include = 2 * col("left") >= col("words")
    threshold = when(is_single_hash, col("first") + should_include.cast("long"))
    boundaries = (
        histogram.withColumn("left", remaining_words)
        .where("left > 0 AND left <= words")
        .select(
            "source",
            threshold.otherwise(shiftleft("bucket", shift)).alias("boundary"),
            when(~is_single_hash, col("left")).alias("left"),
        )
    )
    updates = {
        "threshold": coalesce("boundary", "threshold"),
        "missing": expr("nvl(left, 0D)"),
    }
    join_condition = col("source").eqNullSafe(col("of"))
    return (
        search_state.join(
            boundaries.withColumnRenamed("source", "of"), join_condition, "left"
        )
        .withColumns(updates)
        .select(*search_state.columns)
    )

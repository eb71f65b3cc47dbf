"""Score texts with a hidden Markov language model trained on the corpus itself.

Every training word has its own emission probability in each state, regardless of its frequency or
length. The expected counts of the most frequent words are broadcast. The rest stay in a distributed
table and are joined to the texts in each iteration. The model is a proper distribution over the
same vocabulary as the unigram baseline, so the two scores are comparable.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, monotonically_increasing_id
from pyspark.sql.types import StructType

from farehouse.functions.columns import alias_columns, total
from farehouse.llm import word_table
from farehouse.llm.batches import (
    RaggedArray,
    scatter_add_rows,
    ragged_from_binary,
    find_group_starts,
    map_slices,
    rebatch_by_key,
)
from farehouse.llm.frames import sanitize_text
from farehouse.llm.hmm import Hmm, expected_counts, log10_likelihoods, unstack_hmm
from farehouse.llm.vocabulary import get_most_frequent_words, count_words
from farehouse.llm.words import TokenizedBatch, mix_hashes, split_at_whitespace
from farehouse.storage.scratch import materialize, delete_materialized

_END, _FIRST_WORD = 0, 1
# Slightly larger than an Arrow batch, so that a batch does not produce a tiny second block.
_BLOCK_BYTES = 5 << 20
_TOKENS_PER_TASK = 1 << 23
# Pseudocount used to smooth each word's distribution over states.
_EMISSION_SMOOTHING = 0.3
_INITIAL_SELF_TRANSITION_PROB = 0.98
# These settings do not affect results. The first stops shuffle files accumulating over iterations.
_SESSION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@dataclass(frozen=True)
class _Vocabulary:
    """Training corpus statistics and the bounded set of common words to broadcast."""

    common: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int

    def common_tokens(self) -> pa.Array:
        """Return the end token (an empty string, so no word collides) and the common words."""
        return pa.concat_arrays([pa.array([""]), self.common["word"].combine_chunks()])

    def common_counts(self) -> np.ndarray:
        return np.append(self.n_texts, self.common["n"].to_numpy())

    def total_mass(self) -> float:
        return self.n_tokens + 0.5 * (self.n_distinct + 1)


class _Block(NamedTuple):
    """A few megabytes of texts, with their tokens dictionary-encoded as block-local symbols.

    Attributes:
        ranks: each symbol's index in the common tokens, or -1 for a rare word.
        requests: the distributed table's lookup results for the rare symbols in ``texts``.
    """

    texts: pa.RecordBatch
    ranks: np.ndarray
    requests: pa.RecordBatch

    def symbols(self) -> RaggedArray:
        low, high = (
            ragged_from_binary(self.texts[name], np.uint16) for name in ("low", "high")
        )
        return RaggedArray(high.values.astype(np.int32) << 16 | low.values, low.offsets)

    def by_symbol(
        self, common_values: np.ndarray, rare_values: np.ndarray
    ) -> np.ndarray:
        values = common_values.take(self.ranks, axis=0)
        values[ragged_from_binary(self.requests["slots"], np.int32).values] = (
            rare_values
        )
        return values


@dataclass(frozen=True)
class _Model:
    """The model parameters that are broadcast to every task.

    Attributes:
        common: the expected emission counts of the common tokens, by token and state.
        occupancy: the fraction of all tokens emitted by each state.
        state_masses: each state's normalizing constant, the sum of ``_smooth_emission_counts``
            over all tokens plus one out-of-vocabulary token.
    """

    start: np.ndarray
    transition: np.ndarray
    common: np.ndarray
    occupancy: np.ndarray
    state_masses: np.ndarray

    def over(self, block: _Block) -> Hmm:
        """Build an HMM with the emission probabilities of the block's symbols."""
        rare_counts = word_table.unpack_vectors(
            block.requests["vectors"], len(self.start)
        )
        emission = _smooth_emission_counts(
            block.by_symbol(self.common, rare_counts), self.occupancy
        )
        emission /= self.state_masses
        return Hmm(self.start, self.transition, emission)


def score_with_hmm(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    states: int = 8,
    iterations: int = 5,
    broadcast_words: int = 1 << 19,
    seed: int = 0,
) -> DataFrame:
    """Train on every row for which ``held_out`` is not true, then score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns
    the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (the log10 probability under a unigram model with add-0.5 smoothing) and
    ``score`` (the exact log10 probability under the hidden Markov model).

    Baum-Welch runs for ``iterations`` passes, each scanning all training texts. ``broadcast_words``
    only controls how many words have their emissions broadcast rather than joined.

    Null and empty texts consist of just the end token. Rows are treated independently in training
    and scoring, even with null or duplicate ids. With no training rows, all tokens are out of
    vocabulary. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        *alias_columns(
            id=col(id_col),
            held_out=held_out.eqNullSafe(True),
            text=sanitize_text(text_col),
        )
    )
    texts = _rebind_to_session(texts, _create_isolated_session(docs.sparkSession))
    vocabulary = _build_vocabulary(texts.where("NOT held_out"), broadcast_words)
    encoded = materialize(_encode(texts, vocabulary))
    init_counts = partial(_init_emission_counts, states=states, seed=seed)
    requests, table = word_table.build_table(
        encoded.select("block", inline("rare")), init_counts
    )
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    common_counts = init_counts(vocabulary.common_tokens(), vocabulary.common_counts())
    model = _build_model(np.full(states, 1 / states), transition, common_counts, table)

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, encoded.agg(total("n_tokens")).first()[0] // _TOKENS_PER_TASK
    )

    def colocate_by_block(df: DataFrame, lookup_results: DataFrame) -> DataFrame:
        for other_df in (encoded.select("block", "ranks").dropna(), lookup_results):
            df = df.unionByName(other_df, allowMissingColumns=True)
        return df.repartition(n_partitions, "block").sortWithinPartitions("block")

    encoded_texts = encoded.drop("ranks", "rare")
    training_texts = encoded_texts.where("NOT held_out").select("block", "low", "high")
    training_requests = requests.where("counted").drop("counted", "counts")
    for _ in range(iterations):
        lookup_results = word_table.lookup_vectors(training_requests, table, states)
        previous_table = table
        table = _compute_expected_counts(
            colocate_by_block(training_texts, lookup_results), model
        )
        delete_materialized(previous_table)
        model = _reestimate(table, model)
    lookup_results = word_table.lookup_vectors(requests, table, states).drop("places")
    scores = _score_blocks(
        colocate_by_block(encoded_texts, lookup_results), vocabulary, model
    )
    delete_materialized(encoded, requests, table)
    return _rebind_to_session(scores, docs.sparkSession).withColumnRenamed("id", id_col)


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in (spark.conf.getAll | _SESSION_CONF).items():
        is_modifiable = key == "spark.checkpoint.dir" or session.conf.isModifiable(key)
        if is_modifiable and session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session of the same Spark application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    return split_at_whitespace(pc.ascii_lower(texts))


def _build_vocabulary(texts: DataFrame, broadcast_words: int) -> _Vocabulary:
    counts = count_words(texts, _tokenize)
    n_words, n_distinct = counts.agg(total("n"), count("*")).first()
    common_words = get_most_frequent_words(counts, broadcast_words).toArrow()
    delete_materialized(counts)
    n_texts = texts.count()
    return _Vocabulary(
        common=common_words.sort_by([("n", "descending"), ("word", "ascending")]),
        n_texts=n_texts,
        n_tokens=n_texts + n_words,
        n_distinct=(n_texts > 0) + n_distinct,
    )


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as a sequence of block-local symbols.

    Symbols are split into 16-bit halves because the high halves compress well. A block's first row
    also stores its ``ranks`` and, in ``rare``, the words that are not broadcast, with their symbols
    and their counts in the block's training texts.
    """
    tokens_bc = texts.sparkSession.sparkContext.broadcast(vocabulary.common_tokens())

    def encode_batch(batch: pa.RecordBatch) -> list:
        tokenized = _tokenize(batch["text"])
        codes, offsets = tokenized.texts
        symbols = np.insert(codes + _FIRST_WORD, offsets[1:], _END)
        symbol_offsets = offsets + np.arange(len(offsets))
        ranks = tokenized.places_in(tokens_bc.value)
        is_training = np.repeat(
            ~batch["held_out"].to_numpy(False), tokenized.texts.lengths
        )
        counts = np.bincount(codes[is_training], minlength=len(ranks))
        rare_codes = np.flatnonzero(ranks < 0)
        rare_words = pa.StructArray.from_arrays(
            [
                rare_codes + _FIRST_WORD,
                tokenized.vocabulary.take(rare_codes),
                counts[rare_codes],
            ],
            ["slot", "word", "n"],
        )
        return [
            np.arange(batch.num_rows),
            np.diff(symbol_offsets),
            RaggedArray(symbols.astype(np.uint16), symbol_offsets).to_binary(),
            RaggedArray((symbols >> 16).astype(np.uint16), symbol_offsets).to_binary(),
            [np.insert(ranks, _END, _END).tobytes()] + [None] * (batch.num_rows - 1),
            pa.ListArray.from_arrays(
                [0] + [len(rare_codes)] * batch.num_rows, rare_words
            ),
        ]

    output_schema = (
        "place long, n_tokens long, low binary, high binary, ranks binary,"
        " rare array<struct<slot: int, word: string, n: long>>"
    )
    encoded = map_slices(
        texts, encode_batch, output_schema, keep=["id", "held_out"], limit=_BLOCK_BYTES
    )
    return encoded.withColumn(
        "block", monotonically_increasing_id() - col("place")
    ).drop("place")


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    """Yield each block that contains texts. The input must be sorted by block."""
    for batch in rebatch_by_key(batches, ["block"]):
        for start, stop in pairwise(
            [*find_group_starts(batch, ["block"]).tolist(), batch.num_rows]
        ):
            rows = batch[start:stop]
            texts, requests = (
                rows.filter(rows[name].is_valid()) for name in ("low", "slots")
            )
            if texts.num_rows:
                ranks = ragged_from_binary(rows["ranks"].drop_null(), np.int32).values
                yield _Block(texts, ranks, requests)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _init_emission_counts(
    words: pa.Array, counts: np.ndarray, states: int, seed: int
) -> np.ndarray:
    """Split word counts randomly across states, so each state can specialize in one kind of text.

    The log-normal weights are derived from the word's hash, so they do not depend on partitioning
    or on whether the word is broadcast.
    """
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word, seed) for word in word_bytes], np.uint64
    )
    bits = mix_hashes(hashes[:, None] + np.arange(states, dtype=np.uint64))
    radius = np.sqrt(-2 * np.log(((bits >> 32) + 0.5) / 2**32))
    normal = radius * np.cos(2 * np.pi / 2**32 * bits.astype(np.uint32))
    return counts[:, None] * _normalize_counts(np.exp(normal))


def _compute_smoothing_scale(emission_counts: np.ndarray) -> np.ndarray:
    token_counts = emission_counts @ np.ones(emission_counts.shape[1])
    return (token_counts + 0.5) / (token_counts + _EMISSION_SMOOTHING)


def _smooth_emission_counts(
    emission_counts: np.ndarray, occupancy: np.ndarray
) -> np.ndarray:
    """Distribute each token's smoothed count across states according to its expected emissions."""
    smoothed = emission_counts + _EMISSION_SMOOTHING * occupancy
    smoothed *= _compute_smoothing_scale(emission_counts)[:, None]
    return smoothed


def _build_model(
    start: np.ndarray,
    transition: np.ndarray,
    common_counts: np.ndarray,
    table: DataFrame,
) -> _Model:
    """Build a model whose emissions are normalized over the full vocabulary.

    ``_smooth_emission_counts`` is linear in the occupancy, so one table scan is enough.
    """
    states = len(start)

    def compute_partial_sums(batch: pa.RecordBatch) -> list:
        counts = word_table.unpack_vectors(batch["vectors"], states).astype(float)
        scales = _compute_smoothing_scale(counts) * counts.any(axis=1)
        sums = np.concatenate([counts.sum(axis=0), scales @ counts, [scales.sum()]])
        return [np.arange(len(sums)), sums]

    shards = word_table.filter_word_shards(table)
    partial_sums = map_slices(
        shards, compute_partial_sums, "line long, part double", sized_by="vectors"
    )
    totals = np.zeros(2 * states + 1)
    for idx, value in partial_sums.groupBy("line").sum("part").collect():
        totals[idx] = value
    rare_totals, scaled_totals, scale_sum = np.split(totals, [states, 2 * states])
    occupancy = _normalize_counts(common_counts.sum(axis=0) + rare_totals + 1)
    rare_mass = scaled_totals + scale_sum * _EMISSION_SMOOTHING * occupancy
    oov_mass = 0.5 * occupancy
    state_masses = (
        _smooth_emission_counts(common_counts, occupancy).sum(axis=0)
        + rare_mass
        + oov_mass
    )
    return _Model(start, transition, common_counts, occupancy, state_masses)


def _compute_expected_counts(blocks: DataFrame, model: _Model) -> DataFrame:
    """Run the Baum-Welch E-step and return the materialized table of expected counts."""
    model_bc = blocks.sparkSession.sparkContext.broadcast(model)
    n_common, states = model.common.shape

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stacked = np.zeros((1 + states + n_common, states))
        totals = unstack_hmm(stacked)
        for block in _iter_blocks(batches):
            counts = expected_counts(model_bc.value.over(block), block.symbols())
            common_symbols = np.flatnonzero(block.ranks >= 0)
            totals.start[:] += counts.start
            totals.transition[:] += counts.transition
            scatter_add_rows(
                totals.emission,
                block.ranks[common_symbols],
                counts.emission.take(common_symbols, axis=0),
            )
            if block.requests.num_rows:
                yield word_table.build_word_updates(block.requests, counts.emission)
        if totals.start.any():
            yield word_table.build_matrix_updates(stacked)

    table = word_table.sum_updates(
        blocks.mapInArrow(accumulate_counts, word_table.UPDATES_SCHEMA), states
    )
    model_bc.destroy()
    return table


def _reestimate(table: DataFrame, model: _Model) -> _Model:
    n_common, states = model.common.shape
    counts = unstack_hmm(
        word_table.collect_matrix(table, (1 + states + n_common, states))
    )
    start = _normalize_counts(counts.start + 0.1)
    transition = _normalize_counts(counts.transition + 0.1)
    return _build_model(start, transition, counts.emission, table)


def _score_blocks(
    blocks: DataFrame, vocabulary: _Vocabulary, model: _Model
) -> DataFrame:
    params_bc = blocks.sparkSession.sparkContext.broadcast(
        (model, vocabulary.common_counts())
    )
    train_tokens = vocabulary.n_tokens
    log_total = math.log10(vocabulary.total_mass())
    passthrough_cols = ["id", "held_out", "n_tokens"]
    score_schema = StructType.fromDDL(
        "n_known long, train_tokens long, base_score double, score double"
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            trained_model, common_counts = params_bc.value
            rare_counts = ragged_from_binary(block.requests["counts"], np.int64).values
            counts = block.by_symbol(common_counts, rare_counts)
            symbols = block.symbols()
            score_arrays = [
                symbols.mapped(counts > 0).sums().astype(np.int64),
                np.full(block.texts.num_rows, train_tokens),
                symbols.mapped(np.log10(counts + 0.5) - log_total).sums(),
                log10_likelihoods(trained_model.over(block), symbols),
            ]
            yield pa.record_batch(
                [*block.texts.select(passthrough_cols).columns, *score_arrays],
                [*passthrough_cols, *score_schema.names],
            )

    output_schema = StructType(
        [*(blocks.schema[name] for name in passthrough_cols), *score_schema]
    )
    scores = materialize(blocks.mapInArrow(score_partition, output_schema))
    params_bc.destroy()
    return scores

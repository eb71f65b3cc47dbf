"""A toxicity classifier trained by weak supervision (data programming; Ratner et al., 2016).

1. Labeling functions (voters) vote on every document in the corpus. They use hand-written lexicons
   and regexes, plus lexicons mined from labeled examples.
2. A generative label model estimates voter accuracies and correlations from the vote pattern
   counts, and assigns every document a posterior label.
3. A logistic regression over words and stems is fitted to those posteriors. It generalizes to
   abusive terms that only co-occur with lexicon terms, and is the only model used for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    length,
    log,
    struct,
    when,
    xxhash64,
)

from farehouse.functions.columns import alias_columns
from farehouse.llm.batches import (
    RaggedArray,
    ragged_from_lists,
    map_slices,
    score_slices,
)
from farehouse.llm.frames import (
    get_consistent_targets,
    sample_examples,
    sanitize_text,
    with_texts,
)
from farehouse.llm.label_model import LabelModel, fit_label_model, sigmoid
from farehouse.llm.toxicity_voters import (
    BUILT_IN_VOTERS,
    STEM_MARKER,
    Terms,
    Voter,
    build_mined_voters,
    get_toxic_terms,
)
from farehouse.operators.frames import create_literal_table
from farehouse.storage.scratch import materialize, delete_materialized

# The label model gets one row per vote pattern, and n labeling functions give up to 2**n patterns.
_MAX_LABELING_FUNCTIONS = 20
# Thresholds for selecting a toxic term: minimum lift (frequency in toxic vs. clean documents) and
# minimum log-likelihood ratio against chance.
_LEAST_LIFT, _LEAST_EVIDENCE = 15.0, 8.0
# A stem counts once per distinct word sharing it in a text, up to this cap. A root with many
# inflections can then be learned from a few texts, but never from a single one.
_MAX_WORDS_PER_STEM = 3
_TOP_TERMS_PER_DOC = 2
# Targets are quantized to this step so that their sums do not depend on summation order.
_TARGET_STEP = 2.0**-16
_RIDGE, _DESCENT_STEPS, _STEP_SIZE = 0.2, 400, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear text classifier and the label model that produced its training labels.

    Attributes:
        weights: one for the presence of each of ``terms``, then one each for the log count of term
            matches and the log word count, then the bias.
    """

    terms: list[str]
    weights: np.ndarray
    voters: list[str]
    label_model: LabelModel

    def probability(self, text_col: str = "text") -> Column:
        """Return the probability that a text is toxic. Null is treated as empty text."""
        terms = pa.array(self.terms, pa.string())
        weights = self.weights

        def score(texts: pa.Array) -> np.ndarray:
            return sigmoid(
                _DesignMatrix(*_extract_features(texts, terms), len(terms)).times(
                    weights
                )
            )

        return score_slices(sanitize_text(text_col), score)

    def drop_toxic(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all columns."""
        return docs.where(self.probability(text_col) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    max_examples: int = 20_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs``, given 0/1 ``labels`` for zero or more of them.

    The voters and the label model cover every document. Lexicon mining and classifier fitting each
    use a hash sample of at most ``max_examples`` documents per class and select at most
    ``max_terms`` terms. The classifier also includes lexicon terms the data does not contradict.

    Null texts are treated as empty. Labels that are null, conflict or match no document are
    ignored. Duplicate rows count once per occurrence, but duplicate texts under other ids add no
    terms, and rows with a null id only contribute votes. Other columns are ignored. If trained on
    empty input, the model rejects texts with several lexicon terms.
    """
    known_labels = materialize(
        _sample_per_class(
            get_consistent_targets(labels, id_col, label_col), max_examples
        )
    )
    labeled_df = materialize(with_texts(known_labels, docs, id_col, text_col))
    all_voters = [
        *voters,
        *build_mined_voters(
            _select_discriminative_terms(labeled_df, max_terms), voters
        ),
    ]
    delete_materialized(labeled_df)
    if len(all_voters) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {_MAX_LABELING_FUNCTIONS} voters, mined ones included, can be combined"
        )

    votes = materialize(
        _apply_labeling_functions(
            docs.select(col(id_col), sanitize_text(text_col)), all_voters
        )
    )
    label_model, posteriors = _infer_posterior_labels(votes, known_labels, all_voters)
    sampled_targets = _sample_per_class(posteriors, max_examples)
    examples = materialize(with_texts(sampled_targets, docs, id_col, text_col))
    terms = _select_discriminative_terms(
        examples, max_terms, presumed=get_toxic_terms(voters)
    )
    weights = _fit_classifier(examples, terms)
    delete_materialized(known_labels, votes, examples)
    return ToxicityModel(
        terms, weights, [voter.name for voter in all_voters], label_model
    )


def _sample_per_class(targets: DataFrame, max_per_class: int) -> DataFrame:
    toxic_df = targets.where("target >= 0.5")
    clean_df = targets.where("target < 0.5")
    return sample_examples(toxic_df, max_per_class).union(
        sample_examples(clean_df, max_per_class)
    )


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int, presumed: frozenset[str] = frozenset()
) -> list[str]:
    """Select the terms most significantly associated with a high ``target``.

    The ``presumed`` terms are also included, unless the examples show too little lift for them.
    """

    def count_terms(batch: pa.RecordBatch) -> list:
        batch_terms = Terms(batch["text"])
        row_indices, term_ids, word_counts = batch_terms.variety()
        capped_counts = np.minimum(word_counts, _MAX_WORDS_PER_STEM)
        targets = batch["target"].to_numpy()[row_indices]
        toxic, clean = (
            np.bincount(
                term_ids, capped_counts * class_prob, len(batch_terms.vocabulary)
            ).astype(float)
            for class_prob in (targets, 1 - targets)
        )
        return [batch_terms.vocabulary, toxic, clean]

    examples = _deduplicate_examples(examples)
    partial_counts = map_slices(
        examples, count_terms, "term string, toxic double, clean double"
    )
    sums = alias_columns(toxic="sum(toxic)", clean="sum(clean)")
    counts = materialize(partial_counts.groupBy("term").agg(*sums))
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    terms = []
    if total_toxic and total_clean:
        toxic = col("toxic")
        clean = col("clean") + 1e-9
        pooled_rate = (toxic + clean) / (total_toxic + total_clean)
        llr = toxic * log(toxic / pooled_rate / total_toxic)
        llr += clean * log(clean / pooled_rate / total_clean)
        has_min_lift = toxic / total_toxic >= _LEAST_LIFT * clean / total_clean
        rejected_df = counts.where(col("term").isin(*presumed) & ~has_min_lift)
        presumed -= {row["term"] for row in rejected_df.collect()}
        is_significant = (llr >= _LEAST_EVIDENCE) & (toxic > _MAX_WORDS_PER_STEM)
        candidates_df = counts.where(has_min_lift & is_significant)
        ranked_df = candidates_df.orderBy(desc(llr * _specificity(col("term"))), "term")
        terms = [row["term"] for row in ranked_df.limit(max_terms).collect()]
    delete_materialized(counts)
    top_terms = (
        _select_top_terms(examples.where("target >= 0.5"), terms) if terms else []
    )
    return sorted(
        presumed.union(top_terms),
        key=lambda term: (STEM_MARKER in term, -len(term), term),
    )


def _specificity(term: Column) -> Column:
    """Return a weight that penalizes stems, especially short ones, as they match benign words too."""
    return when(term.endswith(STEM_MARKER), 1 - 1 / length(term)).otherwise(1.0)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep only the lowest id for each text. The sample is bounded, so its ids can be broadcast."""
    min_ids = examples.groupBy(xxhash64("text")).agg(F.min("id").alias("id"))
    return examples.join(broadcast(min_ids.select("id")), "id", "left_semi")


def _select_top_terms(toxic_df: DataFrame, ranked_terms: list[str]) -> list[str]:
    """Select the terms that are among the top ranked in more than one toxic text.

    A toxic text with many near-duplicates makes all its rare words look significant. They add no
    signal beyond its abusive terms and would only cause false positives.
    """
    term_array = pa.array(ranked_terms, pa.string())

    def get_top_ranks(batch: pa.RecordBatch) -> list:
        ranks = Terms(batch["text"]).occurrences(term_array).distinct()
        return [ranks.values[ranks.positions() < _TOP_TERMS_PER_DOC]]

    rank_counts = (
        map_slices(toxic_df.select("text"), get_top_ranks, "rank int")
        .groupBy("rank")
        .count()
    )
    return [ranked_terms[rank] for rank, _ in rank_counts.where("count > 1").collect()]


def _apply_labeling_functions(texts: DataFrame, voters: Sequence[Voter]) -> DataFrame:
    """Return ``(id, pattern)``, where bit ``i`` of the pattern is set if voter ``i`` fired."""

    def encode_votes(batch: pa.RecordBatch) -> list:
        batch_terms = Terms(batch["text"])
        return [
            sum(
                voter.fires(batch_terms).astype(np.int64) << i
                for i, voter in enumerate(voters)
            )
        ]

    return map_slices(
        texts.toDF("id", "text"), encode_votes, "pattern long", keep=["id"]
    )


def _infer_posterior_labels(
    votes: DataFrame, known_labels: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and ``(id, target)``, preferring known labels to posteriors."""
    votes = votes.join(broadcast(known_labels), "id", "left")
    counts = votes.groupBy("pattern", "target").count().toArrow()
    counts = counts.sort_by([("pattern", "ascending"), ("target", "ascending")])
    patterns = counts["pattern"].to_numpy()
    vote_matrix = (patterns[:, None] >> np.arange(len(voters)) & 1).astype(bool)
    polarities = np.array([voter.side for voter in voters])
    model = fit_label_model(
        vote_matrix, counts["count"].to_numpy(), counts["target"].to_numpy(), polarities
    )

    posteriors = np.round(model.posterior(vote_matrix) / _TARGET_STEP) * _TARGET_STEP
    posterior_rows = dict(zip(patterns.tolist(), posteriors.tolist())).items()
    posterior_df = create_literal_table(
        votes.sparkSession, posterior_rows, "pattern long, posterior double"
    )
    labeled_df = votes.where("id IS NOT NULL").join(broadcast(posterior_df), "pattern")
    return model, labeled_df.selectExpr("id", "nvl(target, posterior) AS target")


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's distinct matched term indices, total match count and word count."""
    batch_terms = Terms(texts)
    hits = batch_terms.occurrences(terms)
    return hits.distinct(), hits.lengths, batch_terms.lengths


class _DesignMatrix:
    """A sparse feature matrix with one row per text."""

    def __init__(
        self,
        term_ids: RaggedArray,
        n_hits: np.ndarray,
        n_words: np.ndarray,
        n_terms: int,
    ):
        self._rows = term_ids.owners()
        self._terms = term_ids.values
        self._n_terms = n_terms
        self._dense = np.vstack([np.log1p([n_hits, n_words]), np.ones(len(n_words))]).T

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self._rows, weights[self._terms], len(self._dense))
        return sparse + (self._dense * weights[self._n_terms :]).sum(axis=1)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self._terms, errors[self._rows], self._n_terms)
        return np.concatenate([sparse, errors @ self._dense])


def _fit_classifier(examples: DataFrame, terms: list[str]) -> np.ndarray:
    """Fit an L2-regularized logistic regression on soft targets using AdaGrad with momentum."""
    term_array = pa.array(terms, pa.string())

    def featurize(batch: pa.RecordBatch) -> list:
        term_ids, *counts = _extract_features(batch["text"], term_array)
        return [term_ids.to_lists(), *counts]

    schema = "present array<int>, n_hits long, n_words long"
    features_df = map_slices(examples, featurize, schema, keep=["id", "target"])
    deduplicated_df = features_df.groupBy("id").agg(F.max(struct("*")).alias("row"))
    table = deduplicated_df.select("row.*").toArrow().sort_by("id")
    targets, *counts = (
        table[name].to_numpy() for name in ("target", "n_hits", "n_words")
    )
    design = _DesignMatrix(
        ragged_from_lists(table["present"].combine_chunks()), *counts, len(terms)
    )

    # Regularize towards a prior where term matches indicate toxicity and other texts are clean.
    prior = np.concatenate([np.zeros(len(terms)), [3.0, 0.0, -3.0]])
    weights = prior.copy()
    velocity = 0.0
    squared_grad_sum = 1e-12
    for _ in range(_DESCENT_STEPS):
        errors = sigmoid(design.times(weights)) - targets
        gradient = design.transposed_times(errors) + _RIDGE * (weights - prior)
        squared_grad_sum = squared_grad_sum + gradient**2
        velocity = 0.9 * velocity + gradient / np.sqrt(squared_grad_sum)
        weights -= _STEP_SIZE * velocity
        # Clip the length weight and bias so that no text is toxic just for being long or short.
        weights[-2:] = np.minimum(weights[-2:], [0.0, -1.0])
    return weights

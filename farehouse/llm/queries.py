"""Entry points that run each corpus operator on Parquet tables with production parameters.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label). Each query returns one row per document or
vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from farehouse.errors import SetupError
from farehouse.functions.columns import alias_columns
from farehouse.llm.embedding_dedup import find_embedding_near_duplicates
from farehouse.llm.exact_dedup import ExactDeduplicator
from farehouse.llm.license_scan import scan_licenses
from farehouse.llm.license_templates import LICENSE_TEMPLATES, Template
from farehouse.llm.lm_scoring import score_with_hmm
from farehouse.llm.mixing import SourceMix, round_robin_weights
from farehouse.llm.ngram_join import ngram_jaccard_join
from farehouse.llm.pieces import SentencePieceCodec
from farehouse.llm.quality import train_quality
from farehouse.llm.secret_scan import INFERRED_KIND, RULES, scan_secrets
from farehouse.llm.toxicity import train_toxicity
from farehouse.storage.scratch import create_scratch_dir

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TRAINING_MIX = SourceMix(round_robin_weights([5, 2, 1]), budget=1.5, most_passes=2)
# Phrases that identify a licence regardless of their position or context.
BASE_PHRASES = (
    Template("mit", "[under the mit license]"),
    Template("apache-2", "[apache license version 2]"),
    Template("cc-by-nc", "[cc by nc]"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_sentencepiece_codec(tokenizer_dir: str | None = None) -> SentencePieceCodec:
    """Load the 32,000-piece model from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not model_dir:
        raise SetupError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {SENTENCEPIECE_MODEL_FILE}"
        )
    return SentencePieceCodec(os.path.join(model_dir, SENTENCEPIECE_MODEL_FILE))


def encode_documents(docs_df: DataFrame) -> DataFrame:
    """Return each row's EOS-terminated ``ids``, token count, and digests of the ids and decoded text."""
    summary_cols = alias_columns(
        n_tokens=size("ids").cast("long"),
        ids_sha256=sha2(concat_ws(" ", col("ids").cast("array<string>")), 256),
        decoded_sha256=sha2("decoded", 256),
    )
    encoded_df = load_sentencepiece_codec().encode(
        docs_df, add_end=True, round_trip=True
    )
    return encoded_df.select("doc_id", *summary_cols, "ids")


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _classify_documents(
    docs_df: DataFrame, held_out: Column, score: Column, cut: float
) -> DataFrame:
    scored_df = docs_df.select("doc_id", *alias_columns(held_out=held_out, score=score))
    return scored_df.withColumn("predicted", (col("score") >= cut).cast("int"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component.

    Near-duplicates share a label and have a cosine similarity of at least 0.93.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_embedding_near_duplicates(
        embeddings_df, threshold=0.93, scope_col="label"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of rule matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    rule_spans = F.filter("spans", lambda span: span["kind"] != INFERRED_KIND)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        *alias_columns(
            base_sha256=sha2(format_spans(rule_spans), 256),
            spans=format_spans(col("spans")),
        ),
        *alias_columns(
            n_inferred=count_spans(INFERRED_KIND), format_bits=array_max("spans.bits")
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = train_toxicity(
        docs_df, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _classify_documents(docs_df, held_out, model.probability(), cut=0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a quarter of the documents."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = train_quality(
        docs_df, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _classify_documents(docs_df, held_out, model.probability(), cut=0.7)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return TRAINING_MIX.plan(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, and map each document to the retained copy."""
    scratch_dir = create_scratch_dir(spark, "exact-dedup")
    deduplicator = ExactDeduplicator(
        spark, f"{data_dir}/documents.parquet", scratch_dir
    )
    return (
        deduplicator.catch_up().decisions().withColumnRenamed("digest", "text_sha256")
    )


def ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count and connected component.

    Near-duplicates have a Jaccard similarity of at least 0.8 on five-word shingles.
    """
    return ngram_jaccard_join(read_table(spark, data_dir, "documents"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with an EOS id, decode it, and return the token count and both digests."""
    return encode_documents(read_table(spark, data_dir, "documents")).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding a fifth of the documents out of training."""
    return score_with_hmm(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(5, 1)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, reporting base phrase positions and labels separately."""
    docs_df = read_table(spark, data_dir, "documents")
    scanned_df = scan_licenses(docs_df, [*BASE_PHRASES, *LICENSE_TEMPLATES])
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=size("base").cast("long"),
            first_word=array_min("base.start"),
            last_word=array_max("base.start"),
            base_labels=concat_ws(",", sort_array(array_distinct("base.label"))),
            labels=concat_ws(",", "labels"),
        ),
        "score",
    )

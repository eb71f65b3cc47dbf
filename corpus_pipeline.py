"""Five-stage pipeline that turns raw documents into token IDs for a training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve every column. Handling of null, empty and duplicate rows is
documented on the operator that each stage calls. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.exact_dedup import drop_exact_duplicates
from farehouse.llm.ngram_join import drop_near_duplicates
from farehouse.llm.queries import TRAINING_MIX, encode_documents, read_table
from farehouse.llm.toxicity import train_toxicity
from farehouse.storage.scratch import materialize, delete_materialized

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already configures it.

    This is the only config the job sets, and it does not affect results. Executors are reused
    across all stages, and Spark's default of 64 MB per batch leaves the JVM and its Python workers
    holding native memory that they never release.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "2m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and the labels table, then drop flagged documents."""
    _set_default_arrow_batch_size(spark)
    return train_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by five-word shingle similarity and keep each cluster's lowest ID."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix."""
    return TRAINING_MIX.apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into EOS-terminated IDs, with hashes of the IDs and decoded text."""
    _set_default_arrow_batch_size(spark)
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
